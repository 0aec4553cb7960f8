import pytest
from pyspark.sql import functions as F

from tidings.operators import clean_store
from tidings.operators.cleaning import mark_nulls
from tidings.plans import headlines, history
from tidings.session import new_work_dir
from tidings.sources.tables import read_headline_snapshots
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extended_table_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    table = history.extend_clean_table(spark, folder)
    assert_matches(table, folder, history.EXTEND_CLEAN_TABLE_SQL)
    whole = headlines.clean_table(spark, folder)
    assert table.drop("added_snapshot").exceptAll(whole).isEmpty() and table.count() == whole.count()


def test_one_run_per_snapshot_gives_the_same_table(spark, odd):
    raw = read_headline_snapshots(spark, odd).withColumn("snapshot", F.when(F.col("snapshot") < "20260401", "20260101_0000").when(F.col("snapshot") < "20260801", "20260401_0000").otherwise("20260801_0000"))
    store, at_once = new_work_dir(spark, "store"), new_work_dir(spark, "store")
    before = clean_store.read_clean(spark, store)
    assert before.isEmpty()
    for stamp in sorted(row.snapshot for row in raw.select("snapshot").distinct().collect()):
        assert clean_store.add_snapshots(raw.filter(F.col("snapshot") <= stamp), store, buckets=4) == 1
        after = clean_store.read_clean(spark, store)
        assert before.exceptAll(after).isEmpty()
        assert after.filter(F.col("added_snapshot") < stamp).count() == before.count()
        before = after
    assert clean_store.add_snapshots(raw, store) == 0
    clean_store.add_snapshots(raw, at_once)
    whole = clean_store.read_clean(spark, at_once)
    assert whole.exceptAll(before).isEmpty() and before.exceptAll(whole).isEmpty()


def test_a_stopped_run_is_done_again(spark, sf001, monkeypatch):
    raw = read_headline_snapshots(spark, sf001)
    middle = sorted(row.snapshot for row in raw.select("snapshot").distinct().collect())[1]
    store = new_work_dir(spark, "store")
    clean_store.add_snapshots(raw.filter(F.col("snapshot") < middle), store, buckets=4)
    settled = clean_store.read_clean(spark, store).count()
    with monkeypatch.context() as stopped:
        stopped.setattr(clean_store, "_settle", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            clean_store.add_snapshots(raw, store)
    assert clean_store.read_clean(spark, store).count() == settled
    clean_store.add_snapshots(raw, store)
    assert_matches(clean_store.read_clean(spark, store), sf001, history.EXTEND_CLEAN_TABLE_SQL)


def test_history_is_neither_shuffled_nor_read_as_text(spark, sf001):
    store = new_work_dir(spark, "store")
    raw = read_headline_snapshots(spark, sf001)
    clean_store.add_snapshots(raw, store, buckets=4)
    seen = spark.table(clean_store._seen_table(spark, store, 0, 4)).select("digest")
    new = mark_nulls(raw.drop("snapshot")).select(clean_store.row_digest().alias("digest"))
    left = clean_store.unseen(new, seen, 4)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert left.isEmpty() and seen.count() == new.distinct().count()
