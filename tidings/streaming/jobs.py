"""The streaming jobs. Each ``start_*`` function wires a streaming DataFrame to
its sink and returns the running query; each ``stream_*`` function runs one
over a table folder until the landed data is drained and returns the result
read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators import article_store, cleaning, ingest
from tidings.operators import sentiment as scoring
from tidings.schemas import CLEAN_COLUMNS, FLAT_ARTICLE_COLUMNS
from tidings.session import new_work_dir, use_utc
from tidings.sources.tables import newest_versions, read_if_present, read_lexicon, read_modifiers
from tidings.streaming.sources import stream_responses, stream_snapshots


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


# --- landed responses ---------------------------------------------------------

def start_ingest_responses(responses: DataFrame, target: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append the articles of 'ok' responses to ``target/articles`` and the other
    responses to ``target/quarantine``, one folder per micro-batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest.flatten_responses(batch).write.mode("overwrite").parquet(f"{target}/articles/batch={batch_id}")
        ingest.response_status_report(batch).write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")

    return _writer(responses, checkpoint, trigger).foreachBatch(each).start()


def stream_ingest_responses(spark: SparkSession, folder: str, target: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landed responses into the raw article table and the quarantine."""
    use_utc(spark)
    target = target or new_work_dir(spark, "stream-ingest")
    _run(start_ingest_responses(stream_responses(spark, folder, max_files_per_trigger), target, f"{target}/_checkpoint"))
    return spark.read.parquet(f"{target}/articles").select(*FLAT_ARTICLE_COLUMNS)


def start_run_monitor(responses: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep ``target/result`` equal to the run health of every response seen so far."""
    ok = ingest.is_ok()
    per_run = responses.groupBy("run_stamp").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok_responses"),
        F.count_if(ok & (ingest.n_articles() == 0)).alias("empty_responses"),
        F.sum(F.when(ok, ingest.n_articles()).otherwise(F.lit(0))).alias("articles"),
        F.collect_set("query").alias("queries"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        failed = (F.col("responses") - F.col("ok_responses"))
        batch.select(
            "run_stamp", "responses", "ok_responses", failed.alias("failed_responses"), "empty_responses",
            F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"),
            F.size("queries").cast("bigint").alias("topics"),
            "first_fetched_at", "last_fetched_at", (failed == 0).alias("accepted"),
        ).write.mode("overwrite").parquet(f"{target}/result")

    return _writer(per_run, checkpoint, trigger, "complete").foreachBatch(each).start()


def stream_run_monitor(spark: SparkSession, folder: str, target: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Live per-run collection health; the final table once the stream is drained."""
    use_utc(spark)
    target = target or new_work_dir(spark, "stream-runs")
    _run(start_run_monitor(stream_responses(spark, folder, max_files_per_trigger), target, f"{target}/_checkpoint"))
    return spark.read.parquet(f"{target}/result")


# --- landed snapshots -----------------------------------------------------------

def _land(batch: DataFrame, batch_id: int, landed: str) -> DataFrame:
    """Keep a micro-batch's raw rows; returns all landed rows of its snapshots.

    A snapshot may land in several files, in any order and months late: whatever
    a batch touches is worked out again from all that has landed. Only batches that
    share a snapshot with this one are read for it. A replayed batch lands its rows
    once more, and cleaning drops them as repeats.
    """
    batch.write.mode("append").parquet(f"{landed}/batch={batch_id}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema.fields)
    rows = batch.sparkSession.read.schema(f"{columns}, batch BIGINT").parquet(landed)
    touched = F.broadcast(batch.select("snapshot").distinct())
    holding = rows.join(touched, "snapshot", "left_semi").select("batch").distinct().collect()
    kept = rows.filter(F.col("batch").isin([row.batch for row in holding]))
    return kept.join(touched, "snapshot", "left_semi").select(*batch.columns)


def start_clean_snapshots(snapshots: DataFrame, target: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Clean each landed snapshot alone and write it as one partition of ``target``.

    A snapshot is cleaned again, with all its rows, whenever more of it lands. Raw
    rows are kept beside the table, in ``<target>-landed``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        (
            cleaning.clean_each_snapshot(_land(batch, batch_id, f"{target}-landed")).hint("rebalance", "snapshot").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(target)
        )

    return _writer(snapshots, checkpoint, trigger).foreachBatch(each).start()


def stream_clean_snapshots(spark: SparkSession, folder: str, target: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landed snapshots into the snapshot-partitioned clean table."""
    use_utc(spark)
    target = target or new_work_dir(spark, "stream-clean")
    _run(start_clean_snapshots(stream_snapshots(spark, folder, max_files_per_trigger), f"{target}/table",
                               f"{target}/_checkpoint"))
    return spark.read.parquet(f"{target}/table").select("snapshot", *CLEAN_COLUMNS)


def start_topic_daily_counts(snapshots: DataFrame, target: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Distinct links per (date, topic), kept in streaming state.

    Only the row-level cleaning rules matter for distinct links, so rows are
    cleaned without a per-snapshot repeat check; the (date, topic, url)
    state then counts each link once however often it is re-fetched.
    """
    rows = cleaning.clean_headlines(snapshots, dedup=False).select("date", "topic", "url")
    counts = rows.dropDuplicates(["date", "topic", "url"]).groupBy("date", "topic").agg(
        F.count(F.lit(1)).alias("articles")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/result")

    return _writer(counts, checkpoint, trigger, "complete").foreachBatch(each).start()


def stream_topic_daily_counts(spark: SparkSession, folder: str, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct articles per publication date and topic, kept current as snapshots land."""
    use_utc(spark)
    target = target or new_work_dir(spark, "stream-daily-counts")
    _run(start_topic_daily_counts(stream_snapshots(spark, folder, max_files_per_trigger), target,
                                  f"{target}/_checkpoint"))
    return spark.read.parquet(f"{target}/result").select("date", "topic", "articles")


def start_topic_daily_sentiment(snapshots: DataFrame, lexicon: DataFrame, modifiers: DataFrame, target: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Articles, mean compound and negative share per (date, topic).

    ``target/parts/version=<n>`` holds the sums of the snapshots that batch touched;
    a snapshot's newest version counts. ``target/result`` adds them up.
    """
    negative = F.col("compound") <= F.lit(-scoring.LABEL_THRESHOLD)
    parts = f"{target}/parts"

    def each(batch: DataFrame, batch_id: int) -> None:
        before = read_if_present(batch.sparkSession, parts)
        last = None if before is None else before.agg(F.max("version")).collect()[0][0]
        clean = cleaning.clean_each_snapshot(_land(batch, batch_id, f"{target}/landed"))
        scored = scoring.score_headlines(clean.filter(F.col("topic").isNotNull()), lexicon, modifiers)
        scored.groupBy("snapshot", "date", "topic").agg(
            F.count(F.lit(1)).alias("articles"),
            F.sum(F.round(F.col("compound") * F.lit(10000)).cast("bigint")).alias("units"),
            F.count_if(negative).alias("negatives"),
        ).write.mode("overwrite").parquet(f"{parts}/version={0 if last is None else last + 1}")
        written = batch.sparkSession.read.parquet(parts)
        sums = newest_versions(written, written, "version").groupBy("date", "topic").agg(
            *[F.sum(c).alias(c) for c in ("articles", "units", "negatives")])
        sums.select(
            "date", "topic", "articles",
            (F.col("units") / (F.col("articles") * F.lit(10000.0))).alias("avg_compound"),
            (F.col("negatives") / F.col("articles")).alias("negative_share"),
        ).write.mode("overwrite").parquet(f"{target}/result")

    return _writer(snapshots, checkpoint, trigger).foreachBatch(each).start()


def stream_topic_daily_sentiment(spark: SparkSession, folder: str, target: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean sentiment per publication date and topic, kept current as snapshots land."""
    use_utc(spark)
    target = target or new_work_dir(spark, "stream-daily-sentiment")
    _run(start_topic_daily_sentiment(stream_snapshots(spark, folder, max_files_per_trigger), read_lexicon(spark, folder),
                                     read_modifiers(spark, folder), target, f"{target}/_checkpoint"))
    return spark.read.parquet(f"{target}/result")


def start_article_upsert(snapshots: DataFrame, store: str, checkpoint: str,
                         trigger: dict | None = None, compact_every: int = 20) -> StreamingQuery:
    """Merge each micro-batch of landed snapshots into the article store.

    Each snapshot that a batch touches is merged with all its landed rows, so the
    store may also be filled by batch merges, before or in between. Every
    ``compact_every`` batches the store is compacted, which keeps reads short.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        article_store.merge_snapshots(cleaning.clean_each_snapshot(_land(batch, batch_id, f"{store}/landed")), store)
        if compact_every and (batch_id + 1) % compact_every == 0:
            article_store.compact(batch.sparkSession, store)

    return _writer(snapshots, checkpoint, trigger).foreachBatch(each).start()


def stream_article_upsert(spark: SparkSession, folder: str, store: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain landed snapshots into the article store and return the store."""
    use_utc(spark)
    store = store or new_work_dir(spark, "stream-store")
    _run(start_article_upsert(stream_snapshots(spark, folder, max_files_per_trigger), store, f"{store}/_checkpoint"))
    return article_store.read_store(spark, store)



def _sql():
    from tidings.plans.history import SNAPSHOT_CLEAN_CTES
    from tidings.plans.responses import FLATTEN_RESPONSES_SQL, RUN_HEALTH_SQL
    from tidings.plans.sql_parts import AVG_COMPOUND_SQL, title_score_ctes

    daily_counts = f"""WITH {SNAPSHOT_CLEAN_CTES}
SELECT date, topic, count(DISTINCT url) AS articles FROM clean GROUP BY date, topic"""
    daily_sentiment = f"""WITH {SNAPSHOT_CLEAN_CTES},{title_score_ctes()},
s AS (SELECT c.date, c.topic, coalesce(t.compound, 0.0) AS compound
      FROM clean c LEFT JOIN title_scores t ON c.title = t.title WHERE c.topic IS NOT NULL)
SELECT date, topic, count(*) AS articles, {AVG_COMPOUND_SQL} AS avg_compound,
       count(*) FILTER (WHERE compound <= -0.05) / count(*) AS negative_share
FROM s GROUP BY date, topic"""
    clean = f"WITH {SNAPSHOT_CLEAN_CTES}\nSELECT * FROM clean"
    return FLATTEN_RESPONSES_SQL, RUN_HEALTH_SQL, clean, daily_counts, daily_sentiment


(
    STREAM_INGEST_RESPONSES_SQL,
    STREAM_RUN_MONITOR_SQL,
    STREAM_CLEAN_SNAPSHOTS_SQL,
    STREAM_TOPIC_DAILY_COUNTS_SQL,
    STREAM_TOPIC_DAILY_SENTIMENT_SQL,
) = _sql()
