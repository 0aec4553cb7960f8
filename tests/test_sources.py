"""File sources and the small ingest steps, on rows made up for the test."""

import pytest
from pyspark.sql import functions as F
from tidings.session import new_work_dir
from tidings.sources import files


def test_raw_snapshots_latest_and_rewrite(spark):
    from tidings.schemas import RAW_DDL

    folder = new_work_dir(spark, "raw-csv")
    # Made-up raw rows: an old run, a newer run, then the newer run written again.
    old = spark.createDataFrame([("Old, \"quoted\"\ntitle", "d", "c", "a", "2024-01-01T00:00:00Z", "u1", "health", "N/A")], RAW_DDL)
    new = spark.createDataFrame([("New", "", "c", "a", "2024-01-02T00:00:00Z", "u2", "science", "Beta")], RAW_DDL)
    newer = spark.createDataFrame([("Newer", "d", "c", "a", "2024-01-02T00:00:00Z", "u3", "science", "Beta")], RAW_DDL)
    files.write_raw_snapshot(old, folder, "20240101_0900")
    files.write_raw_snapshot(new, folder, "20240102_0900")
    latest = files.read_latest_snapshot(spark, folder).collect()
    assert [r.title for r in latest] == ["New"]
    assert latest[0].description is None  # an empty field reads back as missing
    files.write_raw_snapshot(newer, folder, "20240102_0900")  # the same stamp again replaces it
    assert [r.title for r in files.read_latest_snapshot(spark, folder).collect()] == ["Newer"]
    all_rows = files.read_raw_snapshots(spark, folder)
    assert all_rows.count() == 2
    first = all_rows.filter(F.col("snapshot") == "20240101_0900").first()
    assert first.title == 'Old, "quoted"\ntitle'


def test_latest_snapshot_of_empty_folder_fails(spark, tmp_path):
    empty = tmp_path / "nothing"
    empty.mkdir()
    with pytest.raises(Exception):
        files.read_latest_snapshot(spark, str(empty))
