"""File sources and sinks: landed JSON responses, raw snapshot CSVs, exports.

CSV is used only at the edges (landing and dashboard exports); every
reader declares its schema, so nothing is inferred and no extra pass is
made over the data.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import NULL_MARKERS, null_if_marker
from tidings.schemas import CLEAN_DDL, RAW_COLUMNS, RAW_DDL, RESPONSE_DDL, SNAPSHOT_COLUMNS, SNAPSHOT_DDL

# CSV dialect of every export: a header, doubled quotes, fields kept exactly
# (no trimming), empty strings written as empty fields, instants with
# microseconds and an explicit UTC offset.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def read_api_responses_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed search responses (JSON, one object per response, any line layout)."""
    return spark.read.schema(RESPONSE_DDL).option("multiLine", "true").json(path)


def write_api_responses_json(responses: DataFrame, path: str) -> str:
    responses.write.mode("overwrite").json(path)
    return path


def write_raw_snapshot(df: DataFrame, folder: str, stamp: str | None = None) -> str:
    """Save raw rows as CSV partitioned by ``snapshot``.

    With ``stamp`` every row belongs to that run. Writing a stamp again
    replaces only that snapshot (dynamic partition overwrite).
    """
    rows = df.withColumn("snapshot", F.lit(stamp)) if stamp is not None else df
    (
        rows.select("snapshot", *RAW_COLUMNS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS).partitionBy("snapshot").csv(folder)
    )
    return folder


def read_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All raw snapshot CSVs under ``folder`` with their ``snapshot`` column."""
    df = (
        spark.read.schema(RAW_DDL + ", snapshot STRING")
        .options(**CSV_READ_OPTIONS).option("enforceSchema", "true").csv(folder)
    )
    return df.select("snapshot", *RAW_COLUMNS)


SNAPSHOT_FILE = r"(?:headlines_|snapshot=)([0-9A-Za-z_-]+)(?:\.csv\z|/)"


def snapshot_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``path, snapshot, content`` of the snapshot CSV files under a folder.

    The stamp is part of the path: ``headlines_<stamp>.csv`` or ``snapshot=<stamp>/``.
    Files are only read if ``content`` is used.
    """
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no raw snapshot under {folder}") from error
    return files.select("path", F.regexp_extract("path", SNAPSHOT_FILE, 1).alias("snapshot"), "content").filter("snapshot <> ''")


def read_latest_snapshot(spark: SparkSession, folder: str, na_values: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Raw rows of the newest snapshot under ``folder``, markers read as null.

    The newest stamp comes from the file names; only its files are parsed, and
    their columns are matched by header name. Raises FileNotFoundError when the
    folder holds no snapshot.
    """
    files = snapshot_files(spark, folder).select("path", "snapshot")
    latest = files.agg(F.max("snapshot")).first()[0]
    if latest is None:
        raise FileNotFoundError(f"no raw snapshot under {folder}")
    paths = [row.path for row in files.filter(F.col("snapshot") == latest).select("path").collect()]
    rows = spark.read.options(**CSV_READ_OPTIONS).csv(paths)
    markers = list(na_values)
    kept = [F.when(~F.col(c).isin(*markers), F.col(c)) if c in rows.columns else F.lit(None).cast("string") for c in RAW_COLUMNS]
    return rows.select(*[value.alias(c) for c, value in zip(RAW_COLUMNS, kept)])


def _csv_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of whole CSV files, their columns matched by header name."""
    csv.field_size_limit(1 << 30)
    for batch in batches:
        for stamp, content in zip(batch["snapshot"], batch["content"]):
            reader = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline=""))
            place = {name: i for i, name in enumerate(next(reader, []))}
            wanted = [place.get(c, -1) for c in RAW_COLUMNS]
            while rows := list(islice(reader, 10_000)):
                cells = [[stamp, *(row[i] if 0 <= i < len(row) else None for i in wanted)] for row in rows if row]
                yield pd.DataFrame(cells, columns=["snapshot", *RAW_COLUMNS], dtype=object)


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of loose ``headlines_<stamp>.csv`` files, missing-value markers as null.

    Each file holds one collection run and may order its columns differently; one
    that it lacks is null and unknown ones are ignored. Text stays as it is, line
    breaks included. Raises FileNotFoundError when there is no such file.
    """
    files = snapshot_files(spark, folder, "headlines_*.csv")
    if files.select("path").first() is None:
        raise FileNotFoundError(f"no headlines_<stamp>.csv under {folder}")
    rows = files.select("snapshot", "content").mapInPandas(_csv_rows, SNAPSHOT_DDL)
    return rows.select("snapshot", *[null_if_marker(c).alias(c) for c in RAW_COLUMNS])


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies of landed responses, stored as ``run_stamp=…/query=…/response_id=…/<file>``."""
    schema = "value STRING, run_stamp STRING, query STRING, response_id BIGINT"
    return spark.read.schema(schema).option("wholetext", "true").text(folder)


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a lexicon file; numbers grow down the file."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def write_snapshot_table(raw: DataFrame, folder: str, gathered: bool = False) -> DataFrame:
    """Write raw rows by snapshot and read the table back; a stamp written again is replaced.

    The rows of a snapshot are brought together first, so that it gets few files.
    ``gathered`` says that they are together already and can stay where they are.
    """
    rows = raw if gathered else raw.hint("rebalance", "snapshot")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(folder)
    return raw.sparkSession.read.schema(SNAPSHOT_DDL).parquet(folder).select(*SNAPSHOT_COLUMNS)


def write_csv_table(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as header-carrying CSV files."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed read of an exported clean table; fails if ``path`` is absent."""
    return spark.read.schema(CLEAN_DDL).options(**CSV_READ_OPTIONS).csv(path)


def write_clean_table(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Overwrite the clean table in ``folder`` as Parquet or CSV."""
    if fmt == "csv":
        return write_csv_table(df, folder)
    df.write.mode("overwrite").parquet(folder)
    return folder


def write_scored_table(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Overwrite the scored table; Parquet output is partitioned by date."""
    if fmt == "csv":
        return write_csv_table(df, folder)
    # Rows of a date meet first, so a date gets few files however many tasks there are.
    df.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(folder)
    return folder


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", name)


def write_report_tables(reports: dict[str, tuple[DataFrame, list]], folder: str) -> dict[str, str]:
    """Write small report results as one CSV file each, rows in their stated order.

    ``reports`` maps a file name to (result, ordering columns). Results are a
    handful of rows, so each is brought into one partition and sorted there.
    """
    paths = {}
    for name, (df, order) in reports.items():
        path = f"{folder.rstrip('/')}/{_safe(name)}"
        write_csv_table(df.coalesce(1).sortWithinPartitions(*order), path)
        paths[name] = path
    return paths


def read_report_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).options(**CSV_READ_OPTIONS).csv(path)
