"""Articles across collection runs: revisions, label changes, lag, the article store.

All of these start from the snapshot-partitioned clean table (each
snapshot cleaned alone). Per-link figures are built from several small
aggregations joined on the link, never from a window over a link's whole
history: the placeholder link returns in every snapshot, and a window
would gather all of its rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.timestamps import stamp_to_instant
from tidings.schemas import CLEAN_COLUMNS

SECONDS_PER_DAY = 86_400


def title_revisions(snap_clean: DataFrame) -> DataFrame:
    """Links with two or more distinct clean titles: versions, snapshots, first and last title."""
    per_snap = snap_clean.groupBy("url", "snapshot").agg(F.min("title").alias("t"))
    per_url = per_snap.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("snapshots"),
        F.min_by("t", "snapshot").alias("first_title"),
        F.max_by("t", "snapshot").alias("last_title"),
    )
    versions = (
        snap_clean.select("url", "title").distinct()
        .groupBy("url").agg(F.count("title").cast("int").alias("versions"))
    )
    return (
        versions.filter(F.col("versions") >= 2)
        .join(per_url, "url")
        .select("url", "versions", "snapshots", "first_title", "last_title")
    )


def sentiment_label_changes(snap_scored: DataFrame) -> DataFrame:
    """Links whose rows carry two or more sentiment labels across runs.

    One pass over the scored rows: a link's labels (at most three) are
    collected, and its distinct titles and snapshots are counted by Spark's
    distinct-aggregate rewrite, which aggregates partially per (link, title)
    and (link, snapshot) before the exchange.
    """
    per_url = snap_scored.groupBy("url").agg(
        F.array_sort(F.collect_set("sentiment_label")).alias("labels"),
        F.count_distinct("title").cast("int").alias("versions"),
        F.count_distinct("snapshot").cast("int").alias("snapshots"),
    )
    return per_url.filter(F.size("labels") >= 2).select("url", "labels", "versions", "snapshots")


def publication_lag(snap_clean: DataFrame, late_hours: int = 48, utc_offset_hours: int = 2) -> DataFrame:
    """Per topic: rows, rows fetched over ``late_hours`` after publication,
    rows published after their fetch, and the greatest lag in days."""
    fetched = stamp_to_instant(F.col("snapshot"), utc_offset_hours)
    lag_us = F.unix_micros(fetched) - F.unix_micros(F.col("publishedAt"))
    rows = snap_clean.select("topic", lag_us.alias("lag_us"))
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_us") > F.lit(late_hours * 3_600_000_000)).alias("late_rows"),
        F.count_if(F.col("lag_us") < 0).alias("future_rows"),
        (F.max("lag_us") / F.lit(SECONDS_PER_DAY * 1_000_000.0)).alias("max_lag_days"),
    )


ARTICLE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("url", "topic")]
STORE_COLUMNS = ["url", "topic", *ARTICLE_COLUMNS, "first_snapshot", "last_snapshot", "times_seen"]


def summarize_articles(snap_clean: DataFrame) -> DataFrame:
    """One row per (url, topic): the latest snapshot's article, first and last
    snapshot and the number of distinct snapshots.

    Two aggregation levels (per snapshot, then per article), both combined
    map-side, so an article seen in every snapshot is never gathered whole.
    """
    art = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS])
    per_snap = snap_clean.groupBy("url", "topic", "snapshot").agg(F.max(art).alias("a"))
    return per_snap.groupBy("url", "topic").agg(
        F.max_by("a", "snapshot").alias("a"),
        F.min("snapshot").alias("first_snapshot"),
        F.max("snapshot").alias("last_snapshot"),
        F.count(F.lit(1)).alias("times_seen"),
    ).select("url", "topic", *[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS],
             "first_snapshot", "last_snapshot", "times_seen")


def article_history(snap_clean: DataFrame) -> DataFrame:
    """Every version of each article's text, with the snapshots between which it held.

    An article is a link and topic. Of several texts in one snapshot the least counts,
    so a window holds one row per snapshot, also for a link that returns in all.
    """
    told = F.struct("title", "description", "content")
    seen = snap_clean.groupBy("url", "topic", "snapshot").agg(F.min(told).alias("text"))
    order = Window.partitionBy("url", "topic").orderBy("snapshot")
    changed = ~F.col("text").eqNullSafe(F.lag("text").over(order))
    numbered = seen.withColumn("_new", changed.cast("int")).withColumn("version_no", F.sum("_new").over(order).cast("int"))
    versions = numbered.groupBy("url", "topic", "version_no").agg(
        F.first("text").alias("text"), F.min("snapshot").alias("valid_from"), F.count("*").alias("times_seen"))
    after = F.lead("valid_from").over(Window.partitionBy("url", "topic").orderBy("version_no"))
    return versions.select("url", "topic", "version_no", "text.*", "valid_from", after.alias("valid_to"), "times_seen")
