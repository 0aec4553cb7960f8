"""Approximate reports, sampling and story grouping over the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import approx, cleaning, period_counts, stories
from tidings.plans.headlines import clean_table
from tidings.plans.sentiment import scored_table
from tidings.session import cut_lineage, new_work_dir, use_utc
from tidings.sources.tables import read_headline_snapshots, stop_words

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260101


def approx_unique_sources_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct publishers per publication date (HyperLogLog++)."""
    return approx.approx_unique_sources_daily(clean_table(spark, folder))


def approx_distinct_articles_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct links per topic (HyperLogLog++)."""
    return approx.approx_distinct_articles_per_topic(clean_table(spark, folder))


def approx_title_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of title length per topic."""
    return approx.approx_title_length_quantiles(clean_table(spark, folder))


def approx_compound_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of compound per topic."""
    return approx.approx_compound_quantiles(scored_table(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """About the 30 most frequent report words, in one bounded-memory pass."""
    return approx.approx_top_words(clean_table(spark, folder), stop_words(spark, folder, "in_report"), n=30)


def sample_headlines_per_topic(spark: SparkSession, folder: str,
                               fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of clean rows (independent per row,
    hence within every topic)."""
    use_utc(spark)
    clean = cleaning.clean_headlines(read_headline_snapshots(spark, folder), row_key=True)
    return approx.sample_rows(clean, fraction, seed)


def _link_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Each headline of a link once, with its first date: all that grouping and following stories need."""
    return clean_table(spark, folder).groupBy("url", "title", "source_name").agg(F.min("publishedAt").alias("publishedAt"))


def syndicated_story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links grouped transitively through shared normalised headlines."""
    return stories.syndicated_story_groups(_link_headlines(spark, folder))


def distinct_counts_by_period(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct articles and publishers of the 30 days up to each date, from stored daily summaries."""
    target = target or new_work_dir(spark, "date-summaries")
    period_counts.summarize_dates(clean_table(spark, folder)).write.mode("overwrite").parquet(target)
    summaries = spark.read.schema(period_counts.SUMMARY_DDL).parquet(target)
    counts = period_counts.count_periods(summaries, period_counts.trailing_periods(summaries))
    return counts.drop("first_date")


def story_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Which site ran each story first, how many took it up, and how soon."""
    headlines = cut_lineage(_link_headlines(spark, folder))
    return stories.story_spread(headlines, stories.syndicated_story_groups(headlines))
