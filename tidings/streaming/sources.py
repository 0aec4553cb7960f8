"""Streaming reads of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.schemas import RESPONSE_DDL, SNAPSHOT_DDL


def stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``<folder>/<name>.parquet`` (one file or a folder of files).

    The path is given as a one-name glob so the file source's base path is
    the folder itself, which works for a single file as well as a folder of
    landed files. Files are taken oldest first.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def stream_snapshots(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "headline_snapshots", SNAPSHOT_DDL, max_files_per_trigger)


def stream_responses(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "api_responses", RESPONSE_DDL, max_files_per_trigger)
