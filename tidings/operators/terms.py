"""Headline term counts: the report's word list and the word-cloud weights.

The two use different token rules and stay separate. Both explode titles
into one row per token and count with a grouped aggregation that Spark
combines on each task before the exchange, so a word that makes up a
large share of all tokens costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import NON_WORD_RUN, report_words
from tidings.functions.timestamps import week_start

# Word-cloud token: a letter, digit or underscore of any script, then any
# run of those or apostrophes.
CLOUD_TOKEN = "[\\p{L}\\p{N}_][\\p{L}\\p{N}_']*"
ALL_DIGITS = "^\\p{Nd}+$"


def tokenize_titles(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ``word`` row per piece of each lower-cased title split at runs of
    characters other than ASCII letters, digits and underscore."""
    keep = keep or []
    return df.select(*keep, F.explode(F.split(F.lower(F.col("title")), NON_WORD_RUN)).alias("word"))


def filter_tokens(words: DataFrame, stop_words: DataFrame, min_length: int = 3) -> DataFrame:
    """Drop words shorter than ``min_length`` and those on the stop list, of any length."""
    long_enough = words.filter(F.length("word") >= F.lit(min_length))
    return long_enough.join(stop_words.select("word"), "word", "left_anti").select(*words.columns)


def report_word_rows(df: DataFrame, min_length: int = 3, keep: list[str] | None = None) -> DataFrame:
    """One ``word`` row per report word, stop words included.

    The reports count words first and drop stop words from the counts, so the
    join with the stop list meets each word once.
    """
    keep = keep or []
    return df.select(*keep, F.explode(report_words(F.col("title"), min_length)).alias("word"))


def top_words(df: DataFrame, stop_words: DataFrame, n: int = 30, min_length: int = 3) -> DataFrame:
    """``word, frequency`` of the ``n`` most frequent report words; ties by word."""
    counts = report_word_rows(df, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    return filter_tokens(counts, stop_words, min_length).orderBy(F.desc("frequency"), F.asc("word")).limit(n)


def topic_top_words(df: DataFrame, stop_words: DataFrame, n: int = 10) -> DataFrame:
    """``topic, rank, word, frequency``: the ``n`` most frequent words within each topic.

    Filtering on ``row_number`` lets Spark keep only ``n`` words per topic on
    each task before the final ranking exchange.
    """
    counts = (
        report_word_rows(df, keep=["topic"])
        .groupBy("topic", "word").agg(F.count(F.lit(1)).alias("frequency"))
    )
    w = Window.partitionBy("topic").orderBy(F.desc("frequency"), F.asc("word"))
    ranked = filter_tokens(counts, stop_words).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("topic", "rank", "word", "frequency")


def weekly_word_counts(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``week_start, word, frequency, titles`` for every word of every week.

    Each title contributes one struct per distinct word with its number of
    occurrences, so a single aggregation gives both counts.
    """
    titles = df.select(week_start(F.col("date")).alias("week_start"), report_words(F.col("title")).alias("words"))
    per_title = F.transform(
        F.array_distinct("words"),
        lambda w: F.struct(w.alias("word"), F.size(F.filter("words", lambda x: x == w)).alias("occ")),
    )
    counts = titles.select("week_start", F.explode(per_title).alias("t")).groupBy("week_start", F.col("t.word").alias("word")).agg(
        F.sum("t.occ").cast("bigint").alias("frequency"),
        F.count(F.lit(1)).alias("titles"),
    )
    return filter_tokens(counts, stop_words)


def trending_words(df: DataFrame, stop_words: DataFrame, n: int = 20, weeks: int = 4) -> DataFrame:
    """``week_start, rank, word, share, previous_share, rise``: the words that rose most each week.

    ``share`` is the part of a week's titles that hold the word, ``previous_share``
    the same over the ``weeks`` calendar weeks before, taken together. ``rise`` has
    six decimals, worked out in whole numbers so that ties do not depend on rounding.
    Weeks without any title in those weeks before, and words that did not rise, are
    left out.
    """
    day = F.datediff("week_start", F.lit("1970-01-05").cast("date"))
    before = Window.orderBy("day").rangeBetween(-7 * weeks, -7)
    totals = (
        df.groupBy(week_start(F.col("date")).alias("week_start")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("day", day)
        # One row per calendar week: the table stays small however many titles there are.
        .withColumn("rows_before", F.sum("rows").over(before.partitionBy()))
        .filter("rows_before > 0").select("week_start", "rows", "rows_before")
    )
    counts = weekly_word_counts(df, stop_words).withColumn("day", day)
    counts = counts.withColumn("titles_before", F.coalesce(F.sum("titles").over(before.partitionBy("word")), F.lit(0)))
    found = counts.join(F.broadcast(totals), "week_start").selectExpr(
        "week_start", "word", "titles / rows AS share", "titles_before / rows_before AS previous_share",
        "CAST(titles AS DECIMAL(18,0)) * rows_before - CAST(titles_before AS DECIMAL(18,0)) * rows AS gain",
        "CAST(rows AS DECIMAL(18,0)) * rows_before AS base",
    )
    risen = found.withColumn("rise", F.expr("CAST((2000000 * gain + base) div (2 * base) AS BIGINT) / 1000000D")).filter("gain > 0 AND rise > 0")
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("rise"), "word"))
    return risen.withColumn("rank", rank).filter(F.col("rank") <= n).select("week_start", "rank", "word", "share", "previous_share", "rise")


def term_weights(df: DataFrame, stop_words: DataFrame, n: int = 100) -> DataFrame:
    """``term, frequency, weight``: the ``n`` heaviest word-cloud terms.

    Tokens drop a trailing 's, all-digit tokens and stop words; spellings
    that differ only in case count together; a plural ``xs`` joins ``x``
    when ``x`` occurs and ``xs`` does not end in ``ss``. A group shows its
    commonest spelling. Weight is frequency over the top frequency.
    """
    tokens = (
        df.filter(F.col("title").isNotNull() & (F.col("title") != ""))
        .select(F.explode(F.regexp_extract_all(F.col("title"), F.lit(CLOUD_TOKEN), 0)).alias("w"))
        .select(F.regexp_replace("w", "(?i)'s$", "").alias("w"))
        .filter(~F.col("w").rlike(ALL_DIGITS) & (F.col("w") != ""))
    )
    stops = stop_words.select(F.lower("word").alias("stop"))
    spellings = tokens.groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.join(stops, F.lower("w") == F.col("stop"), "left_anti")
    key = F.lower("w")
    plural = key.endswith("s") & ~key.endswith("ss")
    # A plural form folds onto its singular; every other form onto itself. A
    # fold group holds the case variants of one word and of its plural.
    forms = spellings.select(
        "w", "n", plural.alias("plural"),
        F.when(plural, F.expr("substring(lower(w), 1, length(w) - 1)")).otherwise(key).alias("fold"),
    )
    singular_seen = F.max(~F.col("plural")).over(Window.partitionBy("fold"))
    merged = forms.withColumn("_merge", F.col("plural") & singular_seen)
    spelled = F.when(F.col("_merge"), F.expr("substring(w, 1, length(w) - 1)")).otherwise(F.col("w"))
    # A fold group without its singular holds only the variants of one plural,
    # so the fold key names the group either way, and the aggregations below
    # reuse the window's partitioning on it.
    own = F.when(F.col("_merge"), 0).otherwise(F.col("n"))
    regrouped = merged.select(F.col("fold").alias("key"), spelled.alias("w"), "n", own.alias("own")).groupBy("key", "w").agg(
        F.sum("n").alias("n"), F.sum("own").alias("own"))
    groups = regrouped.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("frequency"),
        # Only spellings that occur can name a group, not a plural's with its s cut off.
        F.min_by("w", F.struct(-F.col("own"), F.col("w"))).alias("term"),
    )
    top = groups.orderBy(F.desc("frequency"), F.asc("term")).limit(n)
    # At most n rows: the top frequency is taken over the kept terms only.
    weight = F.col("frequency") / F.max("frequency").over(Window.partitionBy())
    return top.select("term", "frequency", weight.alias("weight")).orderBy(
        F.desc("frequency"), F.asc("term")
    )
