"""Distinct articles and publishers of any period, from one small summary per date.

A summary holds HyperLogLog sketches, which can be merged: an article of several dates
counts once in their union. New rows change only the summaries of their own dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch of 2**14 registers is off by about 0.8 % (standard error), and holds 16 KB at most.
SKETCH_BITS = 14
SUMMARY_DDL = "date DATE, articles BIGINT, urls BINARY, sources BINARY"


def summarize_dates(clean: DataFrame) -> DataFrame:
    """(date, articles, urls, sources): the row count and the two sketches of each date."""
    return clean.groupBy("date").agg(
        F.count("*").alias("articles"),
        F.hll_sketch_agg("url", SKETCH_BITS).alias("urls"),
        F.hll_sketch_agg("source_name", SKETCH_BITS).alias("sources"),
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """One summary per date from those of separate rows, such as a table's and its new snapshot's."""
    every = summaries[0]
    for more in summaries[1:]:
        every = every.unionByName(more)
    return every.groupBy("date").agg(*_merged())


def _merged() -> list:
    return [F.sum("articles").alias("articles"), F.hll_union_agg("urls").alias("urls"), F.hll_union_agg("sources").alias("sources")]


def count_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Add articles, approx_urls and approx_sources to periods given by ``first_date`` and ``end_date``.

    Each period is looked up by its dates, so nothing but the summaries is read. Periods
    without articles are left out.
    """
    days = periods.select("first_date", "end_date", F.explode(F.sequence("first_date", "end_date")).alias("date"))
    found = days.join(summaries, "date").groupBy("first_date", "end_date").agg(*_merged())
    return found.select(
        "first_date", "end_date", "articles",
        F.hll_sketch_estimate("urls").alias("approx_urls"), F.hll_sketch_estimate("sources").alias("approx_sources"))


def trailing_periods(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each date that has a summary, the period of ``days`` calendar days that ends on it."""
    return summaries.select(F.date_sub("date", days - 1).alias("first_date"), F.col("date").alias("end_date"))
