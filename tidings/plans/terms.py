"""Jobs that count headline terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import terms
from tidings.plans.headlines import clean_table
from tidings.plans.sql_parts import CLEAN_CTES
from tidings.sources.tables import stop_words


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 most frequent report words of all clean headlines."""
    return terms.top_words(clean_table(spark, folder), stop_words(spark, folder, "in_report"), n=30)


_REPORT_TOKENS = """report_tokens AS (
  SELECT {keep} unnest(regexp_split_to_array(lower(title), '[^A-Za-z0-9_]+')) AS word FROM {src}
),
report_words AS (
  SELECT * FROM report_tokens
  WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stop_words WHERE in_report)
)"""


def report_word_ctes(keep: str = "", src: str = "clean") -> str:
    return _REPORT_TOKENS.format(keep=keep, src=src)


TOP_WORDS_SQL = f"""WITH {CLEAN_CTES}, {report_word_ctes()}
SELECT word, count(*) AS frequency FROM report_words GROUP BY word
ORDER BY frequency DESC, word LIMIT 30"""

def topic_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent report words within each topic."""
    return terms.topic_top_words(clean_table(spark, folder), stop_words(spark, folder, "in_report"), n=10)


TOPIC_TOP_WORDS_SQL = f"""WITH {CLEAN_CTES}, {report_word_ctes(keep="topic,")},
c AS (SELECT topic, word, count(*) AS frequency FROM report_words GROUP BY topic, word),
r AS (SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY frequency DESC, word) AS INTEGER) AS rank,
             word, frequency FROM c)
SELECT * FROM r WHERE rank <= 10"""


def weekly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and titles of every report word per publication week."""
    return terms.weekly_word_counts(clean_table(spark, folder), stop_words(spark, folder, "in_report"))


WEEKLY_WORD_COUNTS_SQL = f"""WITH {CLEAN_CTES},
numbered AS (SELECT row_number() OVER () AS rid, CAST(date - CAST((isodow(date) - 1) AS INTEGER) AS DATE) AS week_start, title FROM clean),
{report_word_ctes(keep="rid, week_start,", src="numbered")}
SELECT week_start, word, count(*) AS frequency, count(DISTINCT rid) AS titles
FROM report_words GROUP BY week_start, word"""


def term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 heaviest word-cloud terms and their relative weights."""
    return terms.term_weights(clean_table(spark, folder), stop_words(spark, folder, "in_cloud"), n=100)


TERM_WEIGHTS_SQL = f"""WITH {CLEAN_CTES},
toks AS (
  SELECT regexp_replace(unnest(regexp_extract_all(title, '[\\pL\\pN_][\\pL\\pN_'']*')), '''[sS]$', '') AS w
  FROM clean WHERE title IS NOT NULL AND title <> ''
),
kept AS (
  SELECT w FROM toks
  WHERE w <> '' AND NOT regexp_full_match(w, '\\p{{Nd}}+')
    AND lower(w) NOT IN (SELECT lower(word) FROM stop_words WHERE in_cloud)
),
sp AS (SELECT w, lower(w) AS key, count(*) AS n FROM kept GROUP BY w),
k AS (SELECT DISTINCT key FROM sp),
folded AS (
  SELECT CASE WHEN k.key IS NOT NULL THEN k.key ELSE sp.key END AS key,
         CASE WHEN k.key IS NOT NULL THEN substr(sp.w, 1, length(sp.w) - 1) ELSE sp.w END AS w,
         sp.n, CASE WHEN k.key IS NULL THEN sp.n ELSE 0 END AS own
  FROM sp LEFT JOIN k
    ON sp.key LIKE '%s' AND sp.key NOT LIKE '%ss' AND k.key = substr(sp.key, 1, length(sp.key) - 1)
),
g AS (SELECT key, w, sum(n) AS n, sum(own) AS own FROM folded GROUP BY key, w),
groups AS (
  SELECT key, CAST(sum(n) AS BIGINT) AS frequency, arg_min(w, (-own, w)) AS term FROM g GROUP BY key
),
top AS (SELECT term, frequency FROM groups ORDER BY frequency DESC, term LIMIT 100)
SELECT term, frequency, frequency / max(frequency) OVER () AS weight FROM top
ORDER BY frequency DESC, term"""


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words of each week whose share of headlines rose most."""
    return terms.trending_words(clean_table(spark, folder), stop_words(spark, folder, "in_report"))


TRENDING_WORDS_SQL = f"""{WEEKLY_WORD_COUNTS_SQL.replace("SELECT week_start, word, count(*)", ", counts AS (SELECT week_start, word, count(*)", 1)}),
weeks AS (SELECT week_start, count(*) AS n FROM numbered GROUP BY week_start),
base AS (SELECT a.week_start, a.n, sum(b.n) AS n0 FROM weeks a
         JOIN weeks b ON b.week_start BETWEEN a.week_start - 28 AND a.week_start - 7 GROUP BY a.week_start, a.n),
found AS (
  SELECT c.week_start, c.word, c.titles, base.n, base.n0, coalesce(sum(p.titles), 0) AS titles0
  FROM counts c JOIN base USING (week_start)
  LEFT JOIN counts p ON p.word = c.word AND p.week_start BETWEEN c.week_start - 28 AND c.week_start - 7
  GROUP BY c.week_start, c.word, c.titles, base.n, base.n0
),
risen AS (
  SELECT week_start, word, titles / n AS share, titles0 / n0 AS previous_share,
         ((2000000 * (titles * n0 - titles0 * n) + n * n0) // (2 * n * n0)) / 1000000 AS rise
  FROM found WHERE titles * n0 > titles0 * n
),
ranked AS (SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, word) AS INTEGER) AS rank,
                  word, share, previous_share, rise FROM risen WHERE rise > 0)
SELECT * FROM ranked WHERE rank <= 20"""
