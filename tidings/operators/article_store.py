"""A mergeable store of current articles, one row per (url, topic).

Layout under the store folder:

- ``deltas/merge=<n>/``: one row per snapshot, url and topic of merge ``n``. Only
  the newest merge of a snapshot counts, so a snapshot merged again, late or
  after more of its files have landed, counts once and with all its rows.
- ``merged/merge=<n>/``: which snapshots merge ``n`` wrote. It is written last and
  makes them count.
- ``base/upto=<n>/``: optional compacted versions over the merges up to ``n``.

Reading folds the newest base with the deltas of later merges in one grouped
aggregation. If a later merge rewrote a snapshot that the base covers, the base
is left aside and all deltas are folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.history import ARTICLE_COLUMNS, STORE_COLUMNS
from tidings.schemas import CLEAN_DDL
from tidings.session import cut_lineage
from tidings.sources.tables import newest_versions, read_if_present


def ledger(spark: SparkSession, store: str) -> DataFrame | None:
    return read_if_present(spark, f"{store}/merged")


def next_merge_number(spark: SparkSession, store: str) -> int:
    led = ledger(spark, store)
    if led is None:
        return 0
    top = led.agg(F.max("merge_no")).collect()[0][0]
    return 0 if top is None else int(top) + 1


def _fold(rows: DataFrame) -> DataFrame:
    """Fold summary rows over disjoint snapshot sets into one row per (url, topic)."""
    art = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS])
    folded = rows.groupBy("url", "topic").agg(
        F.max_by(art, "last_snapshot").alias("a"),
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
        F.sum("times_seen").cast("bigint").alias("times_seen"),
    )
    return folded.select(
        "url", "topic", *[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS],
        "first_snapshot", "last_snapshot", "times_seen",
    )


def _parts(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    """Newest base (or None) and the merge number it covers (-1 without a base)."""
    base = read_if_present(spark, f"{store}/base")
    if base is None:
        return None, -1
    upto = base.agg(F.max("upto")).collect()[0][0]
    return base.filter(F.col("upto") == F.lit(upto)).select(*STORE_COLUMNS), int(upto)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current store rows, in the store's column order."""
    base, upto = _parts(spark, store)
    deltas, led = read_if_present(spark, f"{store}/deltas"), ledger(spark, store)
    if deltas is None or led is None:
        ddl = CLEAN_DDL.replace("url STRING, ", "").replace("topic STRING, ", "")
        empty = spark.createDataFrame([], f"url STRING, topic STRING, {ddl}, first_snapshot STRING, "
                                          "last_snapshot STRING, times_seen BIGINT")
        return empty.select(*STORE_COLUMNS)
    if base is not None:
        covered = led.filter(F.col("merge") <= F.lit(upto)).select("snapshot")
        later = led.filter(F.col("merge") > F.lit(upto)).select("snapshot").distinct()
        if later.join(covered, "snapshot", "left_semi").isEmpty():
            rest = newest_versions(deltas.filter(F.col("merge") > F.lit(upto)), led, "merge")
            return _fold(base.unionByName(rest.select(*STORE_COLUMNS)))
    return _fold(newest_versions(deltas, led, "merge").select(*STORE_COLUMNS))


def merge_snapshots(snap_clean: DataFrame, store: str, merge_no: int | None = None) -> int:
    """Merge snapshot-cleaned rows into the store; returns how many snapshots were new.

    The rows must hold each of their snapshots whole. ``merge_no`` numbers the
    merge in the ledger; by default it is the next number.
    """
    spark = snap_clean.sparkSession
    number = next_merge_number(spark, store) if merge_no is None else merge_no
    led = ledger(spark, store)
    article = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS])
    rows = snap_clean.groupBy("snapshot", "url", "topic").agg(F.max(article).alias("a")).select(
        "snapshot", "url", "topic", *[F.col(f"a.{c}").alias(c) for c in ARTICLE_COLUMNS],
        F.col("snapshot").alias("first_snapshot"), F.col("snapshot").alias("last_snapshot"),
        F.lit(1).cast("bigint").alias("times_seen"),
    )
    delta = f"{store}/deltas/merge={number}"
    rows.write.mode("overwrite").parquet(delta)
    touched = cut_lineage(spark.read.schema("snapshot STRING").parquet(delta).distinct())
    if touched.isEmpty():
        return 0
    known = touched.limit(0) if led is None else led.filter(F.col("merge") != F.lit(number)).select("snapshot")
    new = touched.join(known, "snapshot", "left_anti").count()
    touched.withColumn("merge_no", F.lit(number)).write.mode("overwrite").parquet(f"{store}/merged/merge={number}")
    return new


def compact(spark: SparkSession, store: str) -> int:
    """Write a new base version holding the whole store; returns the merge number it covers.

    Reads then start from that version. Older bases and deltas stay where
    they are and are simply no longer read.
    """
    top = next_merge_number(spark, store) - 1
    _, upto = _parts(spark, store)
    if top < 0 or top == upto:
        return upto
    read_store(spark, store).write.mode("overwrite").parquet(f"{store}/base/upto={top}")
    return top
