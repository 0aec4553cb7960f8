"""Raw headline rows to the typed clean table.

The steps run in a fixed order: exact-duplicate removal over the raw
values first, then the row filters and normalisations. Only the duplicate
removal shuffles; Spark combines duplicates map-side before the exchange,
so a heavily repeated row never lands whole on one task. Row-level filters
on raw values are pushed below the aggregation by the optimizer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import null_if_marker, strip_whitespace
from tidings.functions.timestamps import day_name, parse_iso_instant, utc_date, utc_hour
from tidings.schemas import CLEAN_COLUMNS, RAW_COLUMNS

REMOVED_PLACEHOLDER = "[Removed]"


def mark_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn missing-value markers ('', 'NA', 'null', 'None', ...) into nulls."""
    targets = set(columns if columns is not None else df.columns)
    return df.select(
        *[null_if_marker(c).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def drop_duplicate_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one row of each set equal in every column; nulls compare equal."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def drop_missing_titles(df: DataFrame) -> DataFrame:
    return df.filter(F.col("title").isNotNull())


def fill_text_defaults(df: DataFrame) -> DataFrame:
    """Null description and content become '', a null author 'Unknown'."""
    return df.fillna({"description": "", "content": "", "author": "Unknown"})


def parse_published_at(df: DataFrame) -> DataFrame:
    """publishedAt text to a UTC TIMESTAMP; values that do not parse become null."""
    return df.withColumn("publishedAt", parse_iso_instant(F.col("publishedAt")))


def drop_bad_timestamps(df: DataFrame) -> DataFrame:
    return df.filter(F.col("publishedAt").isNotNull())


def add_date_parts(df: DataFrame) -> DataFrame:
    """Adds date, hour, month and day_of_week of publishedAt, in UTC."""
    d = utc_date(F.col("publishedAt"))
    return (
        df.withColumn("date", d)
        .withColumn("hour", utc_hour(F.col("publishedAt")))
        .withColumn("month", F.month(F.col("date")).cast("int"))
        .withColumn("day_of_week", day_name(F.col("date")))
    )


def strip_titles(df: DataFrame) -> DataFrame:
    return df.withColumn("title", strip_whitespace(F.col("title")))


def drop_removed_titles(df: DataFrame) -> DataFrame:
    """Drops titles equal to the '[Removed]' placeholder (exact, case-sensitive)."""
    return df.filter(F.col("title") != F.lit(REMOVED_PLACEHOLDER))


def normalize_topic(df: DataFrame) -> DataFrame:
    """Lower-cases and strips topic, when the column exists."""
    if "topic" not in df.columns:
        return df
    return df.withColumn("topic", strip_whitespace(F.lower(F.col("topic"))))


def clean_headlines(raw: DataFrame, keep: list[str] | None = None, row_key: bool = False,
                    dedup: bool = True) -> DataFrame:
    """Raw headline rows to the clean table.

    ``keep`` names extra columns (such as ``snapshot``) that take part in the
    duplicate removal and are carried to the output in front of the clean
    columns; cleaning each snapshot alone is ``keep=["snapshot"]``.
    Identical clean rows may remain: duplicates are judged on raw values.

    With ``row_key`` the output ends with ``_row_key``, a 64-bit hash of the
    row's raw values: distinct for every surviving row even where two clean
    rows are equal, since duplicates are removed on raw values.
    """
    keep = list(keep or [])
    marked = mark_nulls(raw.select(*keep, *RAW_COLUMNS), RAW_COLUMNS)
    deduped = drop_duplicate_rows(marked) if dedup else marked
    if row_key:
        raw_json = F.to_json(F.struct(*[F.col(c) for c in [*keep, *RAW_COLUMNS]]))
        deduped = deduped.withColumn("_row_key", F.xxhash64(raw_json))
    steps = (drop_missing_titles, fill_text_defaults, parse_published_at, drop_bad_timestamps,
             strip_titles, drop_removed_titles, normalize_topic, add_date_parts)
    clean = reduce(DataFrame.transform, steps, deduped)
    return clean.select(*keep, *CLEAN_COLUMNS, *(["_row_key"] if row_key else []))


def clean_each_snapshot(raw: DataFrame) -> DataFrame:
    """Clean every snapshot on its own, keeping the ``snapshot`` column first."""
    return clean_headlines(raw, keep=["snapshot"])
