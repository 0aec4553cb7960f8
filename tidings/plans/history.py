"""Jobs over the snapshot history: per-snapshot cleaning, revisions, lag, the article store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import article_store, clean_store, cleaning, history, profiling, search_index
from tidings.operators import sentiment as scoring
from tidings.operators import sentiment_reports as tone
from tidings.plans.sql_parts import _marked, clean_ctes, title_score_ctes
from tidings.schemas import CLEAN_COLUMNS, CLEAN_DDL, RAW_COLUMNS
from tidings.session import new_work_dir, use_utc
from tidings.sources.files import read_snapshot_files, write_snapshot_table
from tidings.sources.tables import read_headline_snapshots, read_if_present, read_lexicon, read_modifiers

log = logging.getLogger(__name__)

SNAPSHOT_CLEAN_CTES = clean_ctes(keep="snapshot")


def snapshot_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot cleaned on its own, planned lazily, ``snapshot`` first."""
    use_utc(spark)
    return cleaning.clean_each_snapshot(read_headline_snapshots(spark, folder))


def clean_snapshots_incremental(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean only the snapshots missing from the snapshot-partitioned clean table.

    Each snapshot is cleaned alone and written as one whole partition by
    dynamic partition overwrite: a partition appears only when its job
    commits, so a stopped run leaves no partial snapshot, and a rerun
    (which skips the partitions present) neither repeats nor misses one.
    """
    use_utc(spark)
    target = target or new_work_dir(spark, "clean-by-snapshot")
    raw = read_headline_snapshots(spark, folder)
    done = read_if_present(spark, target)
    if done is not None:
        raw = raw.join(done.select("snapshot").distinct(), "snapshot", "left_anti")
    todo = cleaning.clean_each_snapshot(raw)
    (
        todo.hint("rebalance", "snapshot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot").parquet(target)
    )
    return spark.read.schema("snapshot STRING, " + CLEAN_DDL).parquet(target).select("snapshot", *CLEAN_COLUMNS)


CLEAN_SNAPSHOTS_INCREMENTAL_SQL = f"WITH {SNAPSHOT_CLEAN_CTES}\nSELECT * FROM clean"


def extend_clean_table(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Add the snapshots that the stored clean table lacks; returns the whole table.

    The table always equals a cleaning of the full history, with the snapshot that
    first held each row.
    """
    use_utc(spark)
    store = store or new_work_dir(spark, "clean-store")
    clean_store.add_snapshots(read_headline_snapshots(spark, folder), store)
    return clean_store.read_clean(spark, store)


_FIRST_SEEN = f"""(
  SELECT min(snapshot) AS added_snapshot, {", ".join(RAW_COLUMNS)}
  FROM (SELECT snapshot, {_marked(RAW_COLUMNS)} FROM headline_snapshots)
  GROUP BY {", ".join(RAW_COLUMNS)}
)"""
EXTEND_CLEAN_TABLE_SQL = f"""WITH {clean_ctes(keep="added_snapshot", source=_FIRST_SEEN)}
SELECT {", ".join(CLEAN_COLUMNS)}, added_snapshot FROM clean"""


def build_search_index(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bring the stored clean table and its word index up to date; returns the index.

    Only words of rows that the clean table gained since the last run are counted.
    ``search_index.search`` answers keyword searches from ``<target>/index``.
    """
    target = target or new_work_dir(spark, "search")
    extend_clean_table(spark, folder, f"{target}/clean")
    last, done = clean_store.last_run(spark, f"{target}/clean"), search_index.indexed_run(spark, f"{target}/index")
    if last > done:
        search_index.add_rows(clean_store.read_clean(spark, f"{target}/clean", after=done), f"{target}/index", last)
    return search_index.read_index(spark, f"{target}/index")


BUILD_SEARCH_INDEX_SQL = f"""WITH {clean_ctes()},
words AS (
  SELECT url, list_distinct(list_transform(regexp_extract_all(title || ' ' || description || ' ' || content, '[\\p{{L}}\\p{{Nd}}_]+'), lambda x: lower(x))) AS every,
         list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{Nd}}_]+'), lambda x: lower(x)) AS in_title
  FROM clean
),
held AS (SELECT url, unnest(every) AS word, in_title FROM words)
SELECT word, url, count(*) AS rows, count(*) FILTER (WHERE list_contains(in_title, word)) AS title_rows
FROM held GROUP BY word, url"""


def title_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose headline changed between collection runs."""
    return history.title_revisions(snapshot_clean_table(spark, folder))


TITLE_REVISIONS_SQL = f"""WITH {SNAPSHOT_CLEAN_CTES},
per_snap AS (SELECT url, snapshot, min(title) AS t FROM clean GROUP BY url, snapshot),
u AS (SELECT url, CAST(count(*) AS INTEGER) AS snapshots, arg_min(t, snapshot) AS first_title,
             arg_max(t, snapshot) AS last_title FROM per_snap GROUP BY url),
v AS (SELECT url, CAST(count(DISTINCT title) AS INTEGER) AS versions FROM clean GROUP BY url)
SELECT v.url, v.versions, u.snapshots, u.first_title, u.last_title
FROM v JOIN u USING (url) WHERE v.versions >= 2"""


def article_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every version of each article's text, with the runs between which it held."""
    target = target or new_work_dir(spark, "article-history")
    versions = history.article_history(snapshot_clean_table(spark, folder))
    versions.write.mode("overwrite").parquet(target)
    return spark.read.schema(versions.schema).parquet(target)


ARTICLE_HISTORY_SQL = f"""WITH {SNAPSHOT_CLEAN_CTES},
seen AS (SELECT url, topic, snapshot, min((title, description, content)) AS t FROM clean GROUP BY ALL),
turns AS (SELECT *, (t IS DISTINCT FROM lag(t) OVER w) AS is_new FROM seen WINDOW w AS (PARTITION BY url, topic ORDER BY snapshot)),
numbered AS (SELECT *, CAST(count(*) FILTER (WHERE is_new) OVER (PARTITION BY url, topic ORDER BY snapshot) AS INTEGER) AS version_no FROM turns),
versions AS (SELECT url, topic, version_no, min(t) AS t, min(snapshot) AS valid_from, count(*) AS times_seen FROM numbered GROUP BY ALL)
SELECT url, topic, version_no, t[1] AS title, t[2] AS description, t[3] AS content, valid_from,
       lead(valid_from) OVER (PARTITION BY url, topic ORDER BY version_no) AS valid_to, times_seen
FROM versions"""


def daily_sentiment_revisions(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """How each date's article count and mean sentiment settled as later runs added articles."""
    rows = extend_clean_table(spark, folder, store).select("date", "title", "added_snapshot")
    return tone.daily_sentiment_revisions(scoring.score_headlines(rows, read_lexicon(spark, folder), read_modifiers(spark, folder)))


DAILY_SENTIMENT_REVISIONS_SQL = f"""WITH {clean_ctes(keep="added_snapshot", source=_FIRST_SEEN)},{title_score_ctes()},
added AS (
  SELECT date, added_snapshot AS snapshot, count(*) AS n, sum(CAST(round(coalesce(compound, 0) * 10000) AS BIGINT)) AS total
  FROM clean LEFT JOIN title_scores USING (title) GROUP BY ALL
),
known AS (
  SELECT *, sum(n) OVER w AS articles, sum(total) OVER w AS so_far, sum(n) OVER d AS every, sum(total) OVER d AS at_last
  FROM added WINDOW w AS (PARTITION BY date ORDER BY snapshot), d AS (PARTITION BY date)
)
SELECT date, snapshot, n AS new_articles, CAST(articles AS BIGINT) AS articles, so_far / (articles * 10000.0) AS avg_compound,
       articles / every AS known_share, round(so_far / (articles * 10000.0) - at_last / (every * 10000.0), 6) + 0.0 AS distance
FROM known"""


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long after publication articles were collected, per topic."""
    return history.publication_lag(snapshot_clean_table(spark, folder))


PUBLICATION_LAG_SQL = f"""WITH {SNAPSHOT_CLEAN_CTES},
l AS (
  SELECT topic, epoch_us(strptime(snapshot, '%Y%m%d_%H%M') - INTERVAL 2 HOUR) - epoch_us(publishedAt) AS lag_us
  FROM clean
)
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE lag_us > 48 * 3600000000) AS late_rows,
       count(*) FILTER (WHERE lag_us < 0) AS future_rows, max(lag_us) / 86400000000.0 AS max_lag_days
FROM l GROUP BY topic"""


def sentiment_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose sentiment label changed as their headline was edited."""
    scored = scoring.score_headlines(
        snapshot_clean_table(spark, folder), read_lexicon(spark, folder), read_modifiers(spark, folder)
    )
    return history.sentiment_label_changes(scored)


SENTIMENT_LABEL_CHANGES_SQL = f"""WITH {SNAPSHOT_CLEAN_CTES},{title_score_ctes()},
s AS (
  SELECT c.url, c.title, c.snapshot,
    CASE WHEN coalesce(t.compound, 0.0) >= 0.05 THEN 'Positive'
         WHEN coalesce(t.compound, 0.0) <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS label
  FROM clean c LEFT JOIN title_scores t ON c.title = t.title
)
SELECT url, list_sort(list(DISTINCT label)) AS labels, CAST(count(DISTINCT title) AS INTEGER) AS versions,
       CAST(count(DISTINCT snapshot) AS INTEGER) AS snapshots
FROM s GROUP BY url HAVING count(DISTINCT label) >= 2"""


def upsert_article_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the snapshot history into the article store and return the store.

    Merging is idempotent per snapshot (a ledger records merged snapshots),
    so rerunning after a stop neither loses nor double-counts a snapshot.
    """
    store = store or new_work_dir(spark, "article-store")
    article_store.merge_snapshots(snapshot_clean_table(spark, folder), store)
    return article_store.read_store(spark, store)


UPSERT_ARTICLE_STORE_SQL = f"""WITH {SNAPSHOT_CLEAN_CTES},
per AS (
  SELECT url, topic, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot,
         count(DISTINCT snapshot) AS times_seen FROM clean GROUP BY url, topic
)
SELECT p.url, p.topic, p.first_snapshot, p.last_snapshot, p.times_seen FROM per p"""


def clean_latest_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Profile and clean the newest snapshot, overwriting the clean table with it.

    Fails when there is no snapshot. The raw profile (shape, missing values
    per column, duplicate rows) is written beside the clean table and logged.
    """
    use_utc(spark)
    target = target or new_work_dir(spark, "clean-latest")
    raw = read_headline_snapshots(spark, folder)
    latest = raw.agg(F.max("snapshot").alias("s")).collect()[0].s
    if latest is None:
        raise FileNotFoundError(f"no raw snapshot in {folder}")
    rows = raw.filter(F.col("snapshot") == F.lit(latest)).select(*RAW_COLUMNS)
    shape = profiling.table_shape(rows)
    nulls = profiling.null_counts(rows)
    dups = profiling.duplicate_row_count(rows)
    shape.write.mode("overwrite").parquet(f"{target}/profile/shape")
    nulls.write.mode("overwrite").parquet(f"{target}/profile/null_counts")
    dups.write.mode("overwrite").parquet(f"{target}/profile/duplicates")
    log.info("snapshot %s shape %s", latest, spark.read.parquet(f"{target}/profile/shape").collect())
    cleaning.clean_headlines(rows).write.mode("overwrite").parquet(f"{target}/clean")
    return spark.read.schema(CLEAN_DDL).parquet(f"{target}/clean")


CLEAN_LATEST_SNAPSHOT_SQL = (
    "WITH "
    + clean_ctes(source="(SELECT * FROM headline_snapshots WHERE snapshot = (SELECT max(snapshot) FROM headline_snapshots))")
    + "\nSELECT * FROM clean"
)


def import_snapshot_files(spark: SparkSession, landed: str, target: str | None = None) -> DataFrame:
    """Import loose ``headlines_<stamp>.csv`` files into the raw snapshot table.

    The table is written by snapshot, so importing a file again replaces its rows.
    """
    rows = read_snapshot_files(spark, landed)
    # A file holds a whole run and is read by one task.
    return write_snapshot_table(rows, target or new_work_dir(spark, "snapshots"), gathered=True)
