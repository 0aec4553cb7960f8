"""Jobs that import a published sentiment lexicon and put it to use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import lexicon as published
from tidings.operators import sentiment as scoring
from tidings.operators import word_ratings
from tidings.operators.sentiment_reports import compound_units
from tidings.plans.headlines import clean_table
from tidings.plans.sql_parts import CLEAN_CTES, WHITESPACE_SQL, title_score_ctes
from tidings.schemas import LEXICON_DDL
from tidings.session import cut_lineage, new_work_dir
from tidings.sources.files import write_scored_table
from tidings.sources.tables import read_lexicon, read_modifiers, read_table, stop_words


def import_lexicon(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Turn landed lexicon lines into the token table that the scorer reads.

    Writes ``<target>/lexicon``, and lines without a usable rating to
    ``<target>/quarantine``. Returns the lexicon read back.
    """
    target = target or new_work_dir(spark, "lexicon")
    parsed = published.parse_lexicon_lines(read_table(spark, folder, "lexicon_lines"))
    published.unusable_lines(parsed).write.mode("overwrite").parquet(f"{target}/quarantine")
    published.lexicon_from_lines(parsed).write.mode("overwrite").parquet(f"{target}/lexicon")
    return spark.read.schema(LEXICON_DDL).parquet(f"{target}/lexicon")


_IMPORTED_CTES = f"""lexicon_fields AS (
  SELECT line_no, lower(trim(split_part(line, chr(9), 1), {WHITESPACE_SQL})) AS token,
         trim(split_part(line, chr(9), 2), {WHITESPACE_SQL}) AS rating FROM lexicon_lines
),
lexicon_ratings AS (
  SELECT line_no, token, CAST(rating AS DOUBLE) AS valence FROM lexicon_fields
  WHERE token <> '' AND regexp_full_match(rating, '[+-]?[0-9]+(\\.[0-9]+)?')
),
imported AS (
  SELECT token, arg_max(valence, line_no) AS valence FROM lexicon_ratings
  WHERE valence BETWEEN -4 AND 4 AND valence <> 0 GROUP BY token
)"""
IMPORT_LEXICON_SQL = f"WITH {_IMPORTED_CTES}\nSELECT * FROM imported"


def switch_lexicon(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score the whole history with a newly published lexicon; per topic, what that changes.

    Overwrites ``<target>/scored`` with the new scores. The old lexicon's scores are
    worked out again from the stored titles, so the history is cleaned once.
    """
    target = target or new_work_dir(spark, "lexicon")
    modifiers = read_modifiers(spark, folder)
    new = import_lexicon(spark, folder, target)
    write_scored_table(scoring.score_headlines(clean_table(spark, folder), new, modifiers), f"{target}/scored")
    stored = spark.read.parquet(f"{target}/scored").select("topic", "title", "compound", "sentiment_label")
    both = scoring.polarity_scores(stored, read_lexicon(spark, folder), modifiers, "title", "_old")
    both = both.select("topic", "compound", "sentiment_label", F.col("_old.compound").alias("old_compound"))
    both = scoring.label_sentiment(both, score_col="old_compound", out_col="old_label")
    mean = lambda c: F.sum(compound_units(c)) / (F.count(F.lit(1)) * F.lit(10000.0))
    return both.groupBy("topic").agg(
        F.count(F.lit(1)).alias("articles"),
        mean("old_compound").alias("old_avg_compound"), mean("compound").alias("new_avg_compound"),
        F.count_if(F.col("old_label") == "Negative").alias("old_negative"),
        F.count_if(F.col("sentiment_label") == "Negative").alias("new_negative"),
        F.count_if(F.col("old_label") != F.col("sentiment_label")).alias("changed_labels"),
    )


def extend_lexicon(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Learn ratings for words that the lexicon lacks, and label the headlines it could not judge.

    Writes ``<target>/lexicon``, the given rows with the learnt ones;
    ``<target>/labels``, the headlines without a lexicon word, scored with it; and
    ``<target>/report``, how often learnt ratings alone are right about held-back
    headlines, beside always Neutral. Returns the learnt ratings.
    """
    target = target or new_work_dir(spark, "extended-lexicon")
    lexicon, modifiers = read_lexicon(spark, folder), read_modifiers(spark, folder)
    titles = cut_lineage(clean_table(spark, folder).select("title").distinct())
    rated = cut_lineage(word_ratings.score_titles(word_ratings.rated_titles(titles, lexicon), lexicon, modifiers).select("title", "compound"))
    known = reduce(DataFrame.union, [
        scoring.keyed_tokens(lexicon, "valence").select("lw"), scoring.keyed_tokens(modifiers, "role").select("lw"),
        stop_words(spark, folder, "in_report").select(F.lower("word")),
    ]).select(F.col("lw").alias("token")).distinct()

    learnt = cut_lineage(word_ratings.learn_ratings(rated, known))
    lexicon.unionByName(learnt.select("token", "valence")).write.mode("overwrite").parquet(f"{target}/lexicon")
    extended = spark.read.schema(LEXICON_DDL).parquet(f"{target}/lexicon")
    missed = titles.join(rated, "title", "left_anti")
    word_ratings.score_titles(missed, extended, modifiers).write.mode("overwrite").parquet(f"{target}/labels")
    word_ratings.compare_with_neutral(rated, known, modifiers).write.mode("overwrite").parquet(f"{target}/report")
    return learnt


EXTEND_LEXICON_SQL = f"""WITH {CLEAN_CTES},{title_score_ctes()},
rated AS (SELECT title FROM score_toks2 GROUP BY title HAVING count(val) > 0),
held AS (SELECT DISTINCT title, lw AS token FROM score_toks2 JOIN rated USING (title))
SELECT token, count(*) AS titles,
       4.0 * sum(CAST(round(compound * 10000) AS BIGINT)) / (10000 * (count(*) + {word_ratings.PRIOR})) AS valence
FROM held JOIN title_scores USING (title)
WHERE regexp_matches(token, '\\p{{L}}')
  AND token NOT IN (SELECT lower(token) FROM lexicon) AND token NOT IN (SELECT lower(token) FROM modifiers)
  AND token NOT IN (SELECT lower(word) FROM stop_words WHERE in_report)
GROUP BY token"""
