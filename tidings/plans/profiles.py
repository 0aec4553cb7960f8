"""Profiles of the raw snapshot table, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import profiling
from tidings.plans.sql_parts import MARKERS_SQL, clean_ctes
from tidings.schemas import SNAPSHOT_COLUMNS
from tidings.session import use_utc
from tidings.sources.tables import read_headline_snapshots


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_headline_snapshots(spark, folder).select(*SNAPSHOT_COLUMNS)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of the raw table."""
    return profiling.table_shape(_raw(spark, folder))


TABLE_SHAPE_SQL = """SELECT count(*) AS n_rows, CAST(9 AS INTEGER) AS n_columns,
  ['snapshot', 'title', 'description', 'content', 'author', 'publishedAt', 'url', 'topic', 'source_name'] AS column_names
FROM headline_snapshots"""


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (nulls and markers) per raw column."""
    return profiling.null_counts(_raw(spark, folder))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} IN {MARKERS_SQL}) AS null_count "
    f"FROM headline_snapshots"
    for c in SNAPSHOT_COLUMNS
)


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that are copies of an earlier identical row."""
    return profiling.duplicate_row_count(_raw(spark, folder))


DUPLICATE_ROW_COUNT_SQL = "WITH marked AS (SELECT " + ", ".join(
    f"CASE WHEN {c} IN {MARKERS_SQL} THEN NULL ELSE {c} END AS {c}" for c in SNAPSHOT_COLUMNS
) + """ FROM headline_snapshots)
SELECT (SELECT count(*) FROM marked) - (SELECT count(*) FROM (SELECT DISTINCT * FROM marked)) AS duplicate_rows"""


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning rule, in order, and rows left after it."""
    return profiling.cleaning_audit(_raw(spark, folder))


CLEANING_AUDIT_SQL = f"""WITH {clean_ctes()},
n AS (
  SELECT (SELECT count(*) FROM headline_snapshots) AS raw,
         (SELECT count(*) FROM deduped) AS d,
         (SELECT count(*) FROM deduped WHERE title IS NOT NULL) AS t,
         (SELECT count(*) FROM with_ts WHERE ts IS NOT NULL) AS p,
         (SELECT count(*) FROM clean) AS c
)
SELECT CAST(1 AS INTEGER) AS step_no, 'duplicates' AS step, raw - d AS rows_dropped, d AS rows_left FROM n
UNION ALL SELECT 2, 'missing_title', d - t, t FROM n
UNION ALL SELECT 3, 'bad_date', t - p, p FROM n
UNION ALL SELECT 4, 'removed_title', p - c, c FROM n
ORDER BY step_no"""


def snapshot_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, distinct links, repeats and null titles per snapshot and stored topic."""
    return profiling.snapshot_volume(_raw(spark, folder))


SNAPSHOT_VOLUME_SQL = """WITH d AS (
  SELECT snapshot, topic, count(*) AS n FROM (SELECT DISTINCT * FROM headline_snapshots) GROUP BY snapshot, topic
)
SELECT h.snapshot, h.topic, count(*) AS rows, count(DISTINCT h.url) AS distinct_urls,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE h.title IS NULL) AS null_titles
FROM headline_snapshots h JOIN d ON h.snapshot = d.snapshot AND h.topic IS NOT DISTINCT FROM d.topic
GROUP BY h.snapshot, h.topic"""


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """New, dropped and carried-over links of each snapshot against the one before."""
    return profiling.snapshot_diff(_raw(spark, folder))


SNAPSHOT_DIFF_SQL = """WITH s AS (
  SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
  FROM (SELECT DISTINCT snapshot FROM headline_snapshots)
),
u AS (SELECT DISTINCT snapshot, url FROM headline_snapshots)
SELECT s.snapshot, s.previous_snapshot,
  (SELECT count(*) FROM u a WHERE a.snapshot = s.snapshot
     AND NOT EXISTS (SELECT 1 FROM u b WHERE b.snapshot = s.previous_snapshot AND b.url = a.url)) AS new_urls,
  (SELECT count(*) FROM u b WHERE b.snapshot = s.previous_snapshot
     AND NOT EXISTS (SELECT 1 FROM u a WHERE a.snapshot = s.snapshot AND a.url = b.url)) AS dropped_urls,
  (SELECT count(*) FROM u a JOIN u b ON a.url = b.url
     WHERE a.snapshot = s.snapshot AND b.snapshot = s.previous_snapshot) AS kept_urls
FROM s"""
