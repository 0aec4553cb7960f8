"""Named Parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.schemas import LEXICON_DDL, MODIFIERS_DDL, RESPONSE_DDL, SNAPSHOT_DDL

# Declared schemas of the input tables: readers skip schema inference and
# fail early when a table does not have the promised columns.
TABLE_DDL = {
    "headline_snapshots": SNAPSHOT_DDL,
    "api_responses": RESPONSE_DDL,
    "lexicon": LEXICON_DDL,
    "modifiers": MODIFIERS_DDL,
    "stop_words": "word STRING, in_report BOOLEAN, in_cloud BOOLEAN",
    "phrases": "phrase STRING, valence DOUBLE",
    "search_topics": "topic STRING, language STRING, page_size INT, sort_by STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one named Parquet table; filters and projections push into the scan."""
    ddl = TABLE_DDL.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(table_path(folder, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None if it does not exist or holds no data yet.

    Every other error is raised: a store that cannot be read is not a new one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def newest_versions(rows: DataFrame, written: DataFrame, number: str) -> DataFrame:
    """Of each snapshot, the rows of its highest ``number`` in ``written``: they replaced all before them.

    Only the list of snapshots is sent to every task; the rows stay where they are.
    """
    newest = written.groupBy("snapshot").agg(F.max(number).alias(number))
    return rows.join(F.broadcast(newest), ["snapshot", number], "left_semi").select(*rows.columns)


def read_headline_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "headline_snapshots")


def read_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon").select("token", "valence")


def read_modifiers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "modifiers").select("token", "role")


def read_search_topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_topics")


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_words")


def stop_words(spark: SparkSession, folder: str, flag: str) -> DataFrame:
    """The words of one stop list (``in_report`` or ``in_cloud``)."""
    return read_stop_words(spark, folder).filter(F.col(flag)).select("word")
