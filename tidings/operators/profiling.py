"""Profiles of the raw headline table: shape, missing values, repeats, drops.

Exact distinct counts are computed as two aggregation levels (group by the
whole row, then count the groups) so that Spark combines repeated rows on
each task before shuffling; no single task ever receives a whole group of
copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import null_if_marker, strip_whitespace
from tidings.functions.timestamps import parse_iso_instant
from tidings.operators.cleaning import REMOVED_PLACEHOLDER, mark_nulls
from tidings.schemas import RAW_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows, n_columns, column_names`` (names in table order)."""
    names = F.array(*[F.lit(c) for c in df.columns])
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        names.alias("column_names"),
    )


def null_counts(df: DataFrame, markers: bool = True) -> DataFrame:
    """``column_name, null_count`` for every column, markers counted as null."""
    def missing(c: str):
        col = null_if_marker(c) if markers else F.col(c)
        return F.count_if(col.isNull()).alias(c)

    wide = df.agg(*[missing(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "null_count")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows``, the copies beyond the first of identical rows."""
    groups = mark_nulls(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows")
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """``step_no, step, rows_dropped, rows_left`` for each dropping rule, in order.

    One pass: rows are grouped by their raw values (duplicates counted), and
    each distinct row is tested against the later rules in order.
    """
    base = mark_nulls(raw.select(*RAW_COLUMNS))
    groups = base.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    has_title = F.col("title").isNotNull()
    good_date = parse_iso_instant(F.col("publishedAt")).isNotNull()
    removed = strip_whitespace(F.col("title")) == F.lit(REMOVED_PLACEHOLDER)
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(~has_title).alias("no_title"),
        F.count_if(has_title & ~good_date).alias("bad_date"),
        F.count_if(has_title & good_date & removed).alias("removed"),
    )
    def step(no: int, name: str, dropped):
        return F.struct(
            F.lit(no).alias("step_no"), F.lit(name).alias("step"),
            dropped.cast("bigint").alias("rows_dropped"),
        )

    steps = totals.select(
        F.inline(F.array(
            step(1, "duplicates", F.col("raw") - F.col("distinct_rows")),
            step(2, "missing_title", F.col("no_title")),
            step(3, "bad_date", F.col("bad_date")),
            step(4, "removed_title", F.col("removed")),
        )),
        F.col("raw"),
    )
    left = F.col("raw") - F.sum("rows_dropped").over(
        _running_steps()
    )
    return steps.select(
        F.col("step_no").cast("int").alias("step_no"),
        "step",
        F.col("rows_dropped").cast("bigint").alias("rows_dropped"),
        left.cast("bigint").alias("rows_left"),
    ).orderBy("step_no")


def _running_steps():
    from pyspark.sql import Window

    # Four rows in total: a running sum over the ordered steps.
    return Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def snapshot_volume(raw: DataFrame) -> DataFrame:
    """Per ``(snapshot, topic)`` as stored: rows, distinct urls, repeats, null titles.

    Three aggregation levels, each combined map-side: whole rows, then
    (snapshot, topic, url), then (snapshot, topic).
    """
    cols = raw.columns
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_url = rows.groupBy("snapshot", "topic", "url").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("title").isNull(), F.col("n")).otherwise(0)).alias("null_titles"),
    )
    return per_url.groupBy("snapshot", "topic").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("url").alias("distinct_urls"),
        (F.sum("n") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.sum("null_titles").cast("bigint").alias("null_titles"),
    )


def previous_stamp(stamps: DataFrame, col: str = "snapshot", bucket_chars: int = 6) -> DataFrame:
    """Attach ``previous_<col>``, the greatest smaller stamp, to distinct stamps.

    Stamps sort as time. The ordering window runs inside each month bucket
    (the first ``bucket_chars`` characters, YYYYMM) and only the month
    maxima take part in a window over all months, so no task ever holds the
    whole stamp history.
    """
    from pyspark.sql import Window

    bucket = F.substring(F.col(col), 1, bucket_chars)
    s = stamps.select(col).distinct().withColumn("_bucket", bucket)
    inner = s.withColumn(
        "_prev_in", F.lag(col).over(Window.partitionBy("_bucket").orderBy(col))
    )
    months = s.groupBy("_bucket").agg(F.max(col).alias("_bucket_max"))
    months = months.withColumn(
        "_prev_bucket_max", F.lag("_bucket_max").over(Window.orderBy("_bucket"))
    ).select("_bucket", "_prev_bucket_max")
    return inner.join(months, "_bucket").select(
        col, F.coalesce("_prev_in", "_prev_bucket_max").alias(f"previous_{col}")
    )


def snapshot_diff(raw: DataFrame) -> DataFrame:
    """``snapshot, previous_snapshot, new_urls, dropped_urls, kept_urls``.

    Each snapshot's distinct links are matched with the previous snapshot's
    by one equi-join on (snapshot, url); both sides are already distinct, so
    no key is hot.
    """
    links = raw.select("snapshot", "url").filter(F.col("url").isNotNull()).distinct()
    prev = previous_stamp(raw.select("snapshot"))
    nxt = prev.filter(F.col("previous_snapshot").isNotNull()).select(
        F.col("previous_snapshot").alias("snapshot"), F.col("snapshot").alias("_next")
    )
    carried = links.join(nxt, "snapshot").select(F.col("_next").alias("snapshot"), "url",
                                                  F.lit(True).alias("_was"))
    cur = links.withColumn("_is", F.lit(True))
    both = cur.join(carried, ["snapshot", "url"], "full_outer")
    per = both.groupBy("snapshot").agg(
        F.count_if(F.col("_is").isNotNull() & F.col("_was").isNull()).alias("new_urls"),
        F.count_if(F.col("_is").isNull() & F.col("_was").isNotNull()).alias("dropped_urls"),
        F.count_if(F.col("_is").isNotNull() & F.col("_was").isNotNull()).alias("kept_urls"),
    )
    return prev.join(per, "snapshot", "left").select(
        "snapshot", "previous_snapshot",
        F.coalesce("new_urls", F.lit(0)).cast("bigint").alias("new_urls"),
        F.coalesce("dropped_urls", F.lit(0)).cast("bigint").alias("dropped_urls"),
        F.coalesce("kept_urls", F.lit(0)).cast("bigint").alias("kept_urls"),
    )
