import pytest
from pyspark.sql import functions as F

from tidings.operators import article_store, cleaning
from tidings.plans import exports, history
from tidings.session import new_work_dir
from tests.oracle import assert_matches


def test_incremental_skips_done_snapshots(spark, sf001):
    target = new_work_dir(spark, "incr-test")
    raw = spark.read.parquet(f"{sf001}/headline_snapshots.parquet")
    first = sorted(r.snapshot for r in raw.select("snapshot").distinct().collect())[:1]
    # A first run that only saw the first snapshot, then a full run.
    partial = cleaning.clean_each_snapshot(raw.filter(F.col("snapshot").isin(first)))
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(target)
    out = history.clean_snapshots_incremental(spark, sf001, target)
    again = history.clean_snapshots_incremental(spark, sf001, target)
    full = history.snapshot_clean_table(spark, sf001)
    assert out.count() == full.count() == again.count()
    assert out.exceptAll(full.select(*out.columns)).count() == 0


def test_article_store_merge_order_and_replay(spark, sf001):
    snaps = history.snapshot_clean_table(spark, sf001)
    stamps = sorted(r.snapshot for r in snaps.select("snapshot").distinct().collect())
    one_go = new_work_dir(spark, "store-a")
    article_store.merge_snapshots(snaps, one_go)
    expected = article_store.read_store(spark, one_go)

    pieces = new_work_dir(spark, "store-b")
    for s in reversed(stamps):  # newest first: older snapshots must not overwrite newer values
        article_store.merge_snapshots(snaps.filter(F.col("snapshot") == s), pieces)
    assert article_store.merge_snapshots(snaps, pieces) == 0  # merging again changes nothing
    got = article_store.read_store(spark, pieces)
    keys = ["url", "topic", "first_snapshot", "last_snapshot", "times_seen"]
    assert got.select(keys).exceptAll(expected.select(keys)).count() == 0
    assert got.count() == expected.count()


def test_article_store_matches_sql(spark, sf001):
    store = history.upsert_article_store(spark, sf001)
    assert_matches(store.select("url", "topic", "first_snapshot", "last_snapshot", "times_seen"),
                   sf001, history.UPSERT_ARTICLE_STORE_SQL)


def test_report_tables_are_written(spark, sf001):
    from tidings.sources.files import read_report_csv

    target = new_work_dir(spark, "reports-test")
    counts = exports.spark_report_tables(spark, sf001, target)
    back = read_report_csv(spark, f"{target}/spark_topic_counts", "topic STRING, article_count BIGINT")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in counts.collect()]
    words = read_report_csv(spark, f"{target}/spark_word_freq", "word STRING, frequency BIGINT")
    assert words.count() == 30


def test_csv_round_trip_keeps_awkward_text(spark):
    import datetime as dt

    from tidings.sources.files import read_clean_csv, write_csv_table

    # Made-up rows with commas, quotes, line breaks, backslashes and edge spaces.
    rows = [(' a, "b"\n c\\ ', "", "x\r\ny", "  pad  ", dt.datetime(2024, 1, 15, 10, 30, 0, 123456),
             "u", "t", None, dt.date(2024, 1, 15), 10, 1, "Monday")]
    from tidings.schemas import CLEAN_DDL
    df = spark.createDataFrame(rows, CLEAN_DDL)
    path = new_work_dir(spark, "csv-test")
    write_csv_table(df, path)
    back = read_clean_csv(spark, path).collect()[0]
    assert back.title == ' a, "b"\n c\\ '
    assert back.description is None
    assert back.content == "x\r\ny" and back.author == "  pad  "
    assert back.publishedAt == dt.datetime(2024, 1, 15, 10, 30, 0, 123456)


def test_article_store_compaction_and_replay(spark, sf001):
    snaps = history.snapshot_clean_table(spark, sf001)
    stamps = sorted(r.snapshot for r in snaps.select("snapshot").distinct().collect())
    expected = article_store.read_store(spark, _store_of(spark, snaps))
    store = new_work_dir(spark, "store-c")
    article_store.merge_snapshots(snaps.filter(F.col("snapshot") == stamps[0]), store)
    assert article_store.compact(spark, store) == 0
    assert article_store.compact(spark, store) == 0  # nothing new: no new version
    rest = snaps.filter(F.col("snapshot") != stamps[0])
    article_store.merge_snapshots(rest, store, merge_no=1)
    article_store.merge_snapshots(rest, store, merge_no=1)  # the same merge replayed
    keys = ["url", "topic", "first_snapshot", "last_snapshot", "times_seen"]
    got = article_store.read_store(spark, store)
    assert got.select(keys).exceptAll(expected.select(keys)).count() == 0
    assert got.count() == expected.count()
    assert article_store.compact(spark, store) == 1
    again = article_store.read_store(spark, store)
    assert again.select(keys).exceptAll(expected.select(keys)).count() == 0


def _store_of(spark, snaps):
    store = new_work_dir(spark, "store-ref")
    article_store.merge_snapshots(snaps, store)
    return store


def test_clean_latest_snapshot_fails_without_rows(spark, tmp_path):
    from tidings.schemas import SNAPSHOT_DDL

    folder = str(tmp_path)
    spark.createDataFrame([], SNAPSHOT_DDL).write.parquet(f"{folder}/headline_snapshots.parquet")
    with pytest.raises(FileNotFoundError):
        history.clean_latest_snapshot(spark, folder)


def test_export_replaces_an_existing_export(spark, sf001):
    target = new_work_dir(spark, "csv-twice")
    first = exports.export_clean_csv(spark, sf001, target).count()
    second = exports.export_clean_csv(spark, sf001, target).count()
    assert first == second > 0


def test_unreadable_store_is_not_taken_for_a_new_one(spark, tmp_path):
    from tidings.sources.tables import read_if_present

    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, str(tmp_path / "table"))


def test_time_with_a_line_break_does_not_parse(spark):
    from tidings.functions.timestamps import parse_iso_instant

    rows = spark.createDataFrame([("2026-01-02T03:04:05Z",), ("2026-01-02T03:04:05Z\n",)], "t string")
    assert [row[0] is None for row in rows.select(parse_iso_instant(F.col("t"))).collect()] == [False, True]
