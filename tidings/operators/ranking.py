"""Distributed global ranking without gathering rows on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based position ``name`` under ``order`` (which must be a total order).

    A window without partitioning would pull every row into one task. Here
    the rows are range-partitioned and sorted by ``order``; each row's
    position is its partition's offset (a running sum over one count per
    partition) plus its position inside the partition.
    """
    # Sorted once and kept: a second sort could cut its ranges elsewhere.
    ordered = cut_lineage(df.orderBy(*order)).withColumn("_gr_part", F.spark_partition_id())
    ordered = ordered.withColumn("_gr_id", F.monotonically_increasing_id())
    sizes = ordered.groupBy("_gr_part").agg(
        F.count(F.lit(1)).alias("_gr_n"), F.min("_gr_id").alias("_gr_first")
    )
    # One row per partition: the running total is tiny and safe to compute in one task.
    offsets = sizes.withColumn(
        "_gr_offset",
        F.coalesce(F.sum("_gr_n").over(Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_gr_part", "_gr_first", "_gr_offset")
    ranked = ordered.join(F.broadcast(offsets), "_gr_part")
    pos = F.col("_gr_offset") + (F.col("_gr_id") - F.col("_gr_first")) + F.lit(1)
    return ranked.withColumn(name, pos.cast("int")).drop("_gr_part", "_gr_id", "_gr_first", "_gr_offset")
