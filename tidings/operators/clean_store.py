"""A clean table that grows by snapshots and remembers every raw row it has seen.

Layout under the store folder:

- ``clean/batch=<n>/``: the clean rows that run ``n`` added.
- ``seen/batch=<n>/``: SHA-256 digests of the raw rows that run ``n`` saw first, in a
  fixed number of buckets by digest.
- ``done/batch=<n>/``: the snapshots of run ``n``. It is written last, as one file, and
  nothing of a run counts before: a stopped run is done again under its number.

A new snapshot is checked against the digests alone. Its own rows are dealt to the
same buckets, so the history is neither read as text nor shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.cleaning import clean_headlines, mark_nulls
from tidings.schemas import CLEAN_COLUMNS, CLEAN_DDL, RAW_COLUMNS
from tidings.sources.tables import read_if_present

STORED_COLUMNS = [*CLEAN_COLUMNS, "added_snapshot"]
STORED_DDL = f"{CLEAN_DDL}, added_snapshot STRING"


def row_digest() -> Column:
    """SHA-256 of a row's raw values; nulls are left out, so they differ from every text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)).cast("binary"), 256))


def _last_run(spark: SparkSession, store: str) -> tuple[DataFrame | None, int, int | None]:
    """The ledger, the number of its last run (-1 without one) and the bucket count of the store."""
    done = read_if_present(spark, f"{store}/done")
    if done is None:
        return None, -1, None
    last = done.agg(F.max("batch").alias("batch"), F.max("buckets").alias("buckets")).collect()[0]
    return done, last.batch, last.buckets


def _seen_table(spark: SparkSession, store: str, last: int, buckets: int) -> str:
    """Make the digests up to run ``last`` known to the session as a bucketed table; the store holds its files."""
    name = f"seen_rows_{hashlib.sha256(store.encode()).hexdigest()[:16]}"
    location = store.replace("\\", "\\\\").replace("'", "\\'")
    for old in (name, f"{name}_new"):
        spark.sql(f"DROP TABLE IF EXISTS {old}")
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, batch INT) USING parquet PARTITIONED BY (batch) "
        f"CLUSTERED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}/seen'"
    )
    if last >= 0:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def unseen(rows: DataFrame, seen: DataFrame, buckets: int) -> DataFrame:
    """The rows whose ``digest`` is not among the seen ones; only ``rows`` is shuffled."""
    return rows.repartition(buckets, "digest").join(seen.hint("merge"), "digest", "left_anti")


def _settle(snapshots: DataFrame, path: str) -> None:
    """Write a run's ledger as one file; from then on the run counts."""
    snapshots.coalesce(1).write.mode("overwrite").parquet(path)


def add_snapshots(raw: DataFrame, store: str, buckets: int = 64) -> int:
    """Add the snapshots that the store lacks; returns their number.

    ``raw`` holds each of its snapshots whole. Of raw rows that are equal in all
    columns but ``snapshot``, the first ever seen is kept, in the least snapshot of
    its run; rows that differ in any raw column all stay. ``buckets`` is settled by the first run:
    choose it so that a bucket of all digests to come, 32 bytes a row, fits a task.
    """
    spark = raw.sparkSession
    done, last, settled = _last_run(spark, store)
    buckets = settled or buckets
    stamps = raw.select("snapshot").distinct()
    if done is not None:
        stamps = stamps.join(done.select("snapshot"), "snapshot", "left_anti")
    span = stamps.agg(F.min("snapshot").alias("first"), F.max("snapshot").alias("last"), F.count("*").alias("n")).collect()[0]
    if not span.n:
        return 0
    # The range lets the scan skip the files and row groups of older snapshots.
    new = raw.filter(F.col("snapshot").between(span.first, span["last"])).join(F.broadcast(stamps), "snapshot", "left_semi")
    new = mark_nulls(new.select("snapshot", *RAW_COLUMNS), RAW_COLUMNS)
    table = _seen_table(spark, store, last, buckets)
    seen = spark.table(table).filter(F.col("batch") <= last).select("digest")

    first = new.groupBy(*RAW_COLUMNS).agg(F.min("snapshot").alias("added_snapshot")).withColumn("digest", row_digest())
    # The first run has no history to be checked against, so its text is not dealt to buckets.
    fresh = first if last < 0 else unseen(first, seen, buckets)
    clean = clean_headlines(fresh, keep=["added_snapshot"], dedup=False)
    clean.select(*STORED_COLUMNS).write.mode("overwrite").parquet(f"{store}/clean/batch={last + 1}")

    digests = unseen(new.select(row_digest().alias("digest")).distinct(), seen, buckets)
    writer = digests.write.mode("overwrite").bucketBy(buckets, "digest").sortBy("digest")
    writer.option("path", f"{store}/seen/batch={last + 1}").saveAsTable(f"{table}_new")

    _settle(stamps.withColumn("buckets", F.lit(buckets)), f"{store}/done/batch={last + 1}")
    for name in (table, f"{table}_new"):
        spark.sql(f"DROP TABLE {name}")
    return span.n


def last_run(spark: SparkSession, store: str) -> int:
    """The number of the store's last finished run, -1 if there is none."""
    return _last_run(spark, store)[1]


def read_clean(spark: SparkSession, store: str, after: int = -1) -> DataFrame:
    """The clean table, with the snapshot that added each row; with ``after``, only what later runs added."""
    last = last_run(spark, store)
    if last < 0:
        return spark.createDataFrame([], STORED_DDL)
    rows = spark.read.schema(f"{STORED_DDL}, batch INT").parquet(f"{store}/clean")
    return rows.filter(F.col("batch").between(after + 1, last)).select(*STORED_COLUMNS)
