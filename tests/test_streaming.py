"""Streaming jobs against their batch definitions, split into many micro-batches and restarted."""

import pytest
from pyspark.sql import functions as F

from tidings.operators import article_store
from tidings.plans import headlines, history, sentiment
from tidings.operators import sentiment_reports as tone
from tidings.session import new_work_dir
from tidings.streaming import jobs


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(table_path, out_dir, key):
    """Write one Parquet file per value of ``key`` into ``out_dir``, oldest first."""
    import os
    import time

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    t = pq.read_table(table_path)
    os.makedirs(out_dir, exist_ok=True)
    names = []
    for i, v in enumerate(sorted(set(t.column(key).to_pylist()))):
        name = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(t.filter(pc.equal(t.column(key), v)), name)
        stamp = time.time() - 10_000 + i
        os.utime(name, (stamp, stamp))
        names.append(name)
    return names


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The small tables re-landed as many files: one per snapshot, and one per run."""
    import shutil

    root = str(tmp_path_factory.mktemp("landing"))
    _land(f"{sf001}/headline_snapshots.parquet", f"{root}/headline_snapshots.parquet", "snapshot")
    _land(f"{sf001}/api_responses.parquet", f"{root}/api_responses.parquet", "run_stamp")
    for t in ("lexicon", "modifiers", "stop_words", "search_topics"):
        shutil.copy(f"{sf001}/{t}.parquet", f"{root}/{t}.parquet")
    return root


def test_clean_snapshots_equals_batch_and_restarts(spark, sf001, landed, tmp_path):
    import os
    import shutil

    target = new_work_dir(spark, "stream-clean-test")
    folder = str(tmp_path)
    src = f"{landed}/headline_snapshots.parquet"
    files = sorted(os.listdir(src))
    os.makedirs(f"{folder}/headline_snapshots.parquet")
    # The first run sees only the first landed snapshot; the restart picks up the rest.
    shutil.copy2(f"{src}/{files[0]}", f"{folder}/headline_snapshots.parquet/{files[0]}")
    q = jobs.start_clean_snapshots(jobs.stream_snapshots(spark, folder), f"{target}/table", f"{target}/_checkpoint")
    q.awaitTermination()
    for f in files[1:]:
        shutil.copy2(f"{src}/{f}", f"{folder}/headline_snapshots.parquet/{f}")
    got = jobs.stream_clean_snapshots(spark, folder, target=target, max_files_per_trigger=1)
    _same(got, history.snapshot_clean_table(spark, sf001))


def test_topic_daily_counts_equals_batch(spark, sf001, landed):
    got = jobs.stream_topic_daily_counts(spark, landed, max_files_per_trigger=1)
    clean = history.snapshot_clean_table(spark, sf001)
    expected = clean.groupBy("date", "topic").agg(F.countDistinct("url").alias("articles"))
    _same(got, expected)


def test_topic_daily_sentiment_equals_batch(spark, sf001, landed):
    got = jobs.stream_topic_daily_sentiment(spark, landed, max_files_per_trigger=1)
    from tidings.operators import sentiment as scoring
    from tidings.sources.tables import read_lexicon, read_modifiers

    scored = scoring.score_headlines(history.snapshot_clean_table(spark, sf001),
                                     read_lexicon(spark, sf001), read_modifiers(spark, sf001))
    _same(got, tone.topic_daily_sentiment(scored))


def test_article_upsert_equals_batch_store(spark, sf001, landed):
    got = jobs.stream_article_upsert(spark, landed, max_files_per_trigger=1)
    expected = history.upsert_article_store(spark, sf001)
    keys = ["url", "topic", "first_snapshot", "last_snapshot", "times_seen"]
    _same(got.select(keys), expected.select(keys))


def test_article_upsert_with_compaction_every_batch(spark, sf001, landed):
    store = new_work_dir(spark, "stream-store-compact")
    q = jobs.start_article_upsert(jobs.stream_snapshots(spark, landed, 1), store, f"{store}/_checkpoint",
                                  compact_every=1)
    q.awaitTermination()
    got = article_store.read_store(spark, store)
    expected = history.upsert_article_store(spark, sf001)
    keys = ["url", "topic", "first_snapshot", "last_snapshot", "times_seen"]
    _same(got.select(keys), expected.select(keys))


@pytest.fixture(scope="module")
def split_and_late(landed, sf001, tmp_path_factory):
    """Each snapshot in two files, the oldest snapshot landing last."""
    import os
    import shutil

    import pyarrow.parquet as pq

    root = str(tmp_path_factory.mktemp("split"))
    for t in ("lexicon", "modifiers"):
        shutil.copy(f"{sf001}/{t}.parquet", f"{root}/{t}.parquet")
    os.makedirs(f"{root}/headline_snapshots.parquet")
    source = f"{landed}/headline_snapshots.parquet"
    names = sorted(os.listdir(source))
    halves = [(name, part) for part in (0, 1) for name in names[1:]] + [(names[0], 0), (names[0], 1)]
    for i, (name, part) in enumerate(halves):
        rows = pq.read_table(f"{source}/{name}")
        half = rows.num_rows // 2
        path = f"{root}/headline_snapshots.parquet/part-{i:04d}.parquet"
        pq.write_table(rows.slice(0, half) if part == 0 else rows.slice(half), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def test_split_and_late_snapshots_lose_no_rows(spark, sf001, split_and_late):
    _same(jobs.stream_clean_snapshots(spark, split_and_late, max_files_per_trigger=1),
          history.snapshot_clean_table(spark, sf001))
    _same(jobs.stream_topic_daily_sentiment(spark, split_and_late, max_files_per_trigger=1),
          jobs.stream_topic_daily_sentiment(spark, sf001))


def test_backfill_then_split_stream_equals_batch_store(spark, sf001, split_and_late):
    store = new_work_dir(spark, "stream-store-backfill")
    snaps = history.snapshot_clean_table(spark, sf001)
    first = snaps.agg(F.min("snapshot")).first()[0]
    article_store.merge_snapshots(snaps.filter(F.col("snapshot") == first), store)
    article_store.compact(spark, store)
    got = jobs.stream_article_upsert(spark, split_and_late, store=store, max_files_per_trigger=1)
    _same(got, history.upsert_article_store(spark, sf001))


@pytest.fixture(scope="module")
def many_snapshots(spark, tmp_path_factory):
    """300 snapshots of one row each, about 100 articles."""
    root = str(tmp_path_factory.mktemp("many"))
    rows = spark.range(300).select(
        F.concat(F.lit("20260101_"), F.lpad("id", 4, "0")).alias("snapshot"), F.concat(F.lit("Calm day "), "id").alias("title"),
        *[F.lit("x").alias(c) for c in ("description", "content", "author")], F.lit("2026-01-01T08:00:00Z").alias("publishedAt"),
        F.concat(F.lit("u"), F.col("id") % 100).alias("url"), F.lit("health").alias("topic"), F.lit("s").alias("source_name"))
    rows.coalesce(1).write.parquet(f"{root}/headline_snapshots.parquet")
    spark.createDataFrame([("calm", 1.3)], "token string, valence double").write.parquet(f"{root}/lexicon.parquet")
    spark.createDataFrame([("not", "negator")], "token string, role string").write.parquet(f"{root}/modifiers.parquet")
    return root


def _files(folder):
    return len(list(folder.rglob("*.parquet")))


def test_landed_rows_lie_in_few_files(spark, many_snapshots, tmp_path):
    assert jobs.stream_clean_snapshots(spark, many_snapshots, str(tmp_path)).count() == 300
    assert len(list((tmp_path / "table").glob("snapshot=*"))) == 300
    assert _files(tmp_path / "table-landed") < 50


def test_daily_sums_lie_in_few_files(spark, many_snapshots, tmp_path):
    found = jobs.stream_topic_daily_sentiment(spark, many_snapshots, str(tmp_path))
    assert [row.articles for row in found.collect()] == [300]
    assert _files(tmp_path) < 50


def test_article_store_lies_in_few_files(spark, many_snapshots, tmp_path):
    store = jobs.stream_article_upsert(spark, many_snapshots, str(tmp_path))
    assert [tuple(row) for row in store.groupBy("times_seen").count().collect()] == [(3, 100)]
    assert _files(tmp_path) < 50
