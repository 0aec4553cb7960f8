"""Approximate and sampled reports with bounded memory per task.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  sketches merge map-side like any partial aggregate.
- Quantiles use Greenwald-Khanna sketches (``percentile_approx``).
- Frequent words use a frequent-items sketch (``approx_top_k``), merged the same way.
- Sampling keeps a row when a seeded hash of its raw values falls under the
  fraction: reproducible, and independent of how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.terms import filter_tokens, report_word_rows

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_unique_sources_daily(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``date, articles, approx_sources`` (null publishers never count)."""
    return clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.approx_count_distinct("source_name", rsd).alias("approx_sources"),
    )


def approx_distinct_articles_per_topic(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``topic, rows, approx_urls``."""
    return clean.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("url", rsd).alias("approx_urls"),
    )


def approx_title_length_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``topic, n, p50, p90, p99`` of non-empty title lengths (code points)."""
    lengths = clean.select("topic", F.length(F.nullif(F.col("title"), F.lit(""))).alias("n_chars"))
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], accuracy)
    agg = lengths.filter(F.col("n_chars").isNotNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("topic", "n", *[F.col("q")[i].cast("int").alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def approx_compound_quantiles(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``topic, n, p10, p50, p90`` of compound scores per non-null topic."""
    q = F.percentile_approx("compound", [0.1, 0.5, 0.9], accuracy)
    agg = scored.filter(F.col("topic").isNotNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("topic", "n", *[F.col("q")[i].alias(c) for i, c in enumerate(("p10", "p50", "p90"))])


def approx_top_words(df: DataFrame, stop_words: DataFrame, n: int = 30, tracked: int = 10_000) -> DataFrame:
    """``word, est_frequency`` of about the ``n`` most frequent report words.

    One pass with Spark's frequent-items sketch: each task keeps about ``tracked``
    words, and the sketches are merged. Estimates are off by at most 3.5 / ``tracked``
    of all tokens. Without words there are no rows.
    """
    words = filter_tokens(report_word_rows(df), stop_words)
    top = words.agg(F.call_function("approx_top_k", "word", F.lit(n), F.lit(tracked)).alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("est_frequency"))
    return found.orderBy(F.desc("est_frequency"), F.asc("word"))


_UNIT = 1 << 53


def sample_rows(df: DataFrame, fraction: float, seed: int, key_col: str = "_row_key") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a seeded 64-bit hash of the row's key mapped onto [0, 1),
    so the same seed and input always give the same sample.
    """
    u = (F.xxhash64(F.lit(seed), F.col(key_col)).bitwiseAND(F.lit(_UNIT - 1)) / F.lit(float(_UNIT)))
    return df.filter(u < F.lit(fraction)).drop(key_col)
