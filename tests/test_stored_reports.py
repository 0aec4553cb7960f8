import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidings.operators.stories import story_spread
from tidings.plans import headlines, history, sentiment
from tidings.session import new_work_dir
from tests.oracle import assert_matches

CASES = [
    (history.article_history, history.ARTICLE_HISTORY_SQL),
    (history.daily_sentiment_revisions, history.DAILY_SENTIMENT_REVISIONS_SQL),
    (sentiment.compare_topic_sentiment, sentiment.COMPARE_TOPIC_SENTIMENT_SQL),
    (headlines.repair_publishers, headlines.REPAIR_PUBLISHERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql, places=7)


def test_reports_read_the_stored_table_without_cleaning(spark, sf001):
    store = new_work_dir(spark, "store")
    spark.conf.set(headlines.CLEAN_STORE, store)
    try:
        with pytest.raises(FileNotFoundError):
            headlines.topic_counts(spark, sf001)
        history.extend_clean_table(spark, sf001, store)
        report = headlines.topic_counts(spark, sf001)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "headline_snapshots" not in plan and "description" not in plan
        assert_matches(report, sf001, headlines.TOPIC_COUNTS_SQL, ordered=True)
        assert_matches(sentiment.topic_mean_sentiment(spark, sf001), sf001, sentiment.TOPIC_MEAN_SENTIMENT_SQL)
    finally:
        spark.conf.unset(headlines.CLEAN_STORE)


def test_repairing_twice_changes_no_name(spark, odd):
    from tidings.operators.reports import publisher_directory, repair_publishers

    once = headlines.repair_publishers(spark, odd).drop("landed_source_name")
    twice = repair_publishers(once, publisher_directory(once))
    assert twice.filter(~F.col("source_name").eqNullSafe(F.col("landed_source_name"))).isEmpty()


def test_story_spread_of_hand_worked_stories(spark):
    # Invented links: one story on three sites, one on a single site, one without a host.
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    rows = [("https://www.a.example/1", "t", at(9)), ("https://www.a.example/1", "t", at(5)), ("http://A.example/2", "t", at(6)),
            ("https://b.example/1", "t", at(8)), ("https://c.example/1", "t", at(8)), ("https://d.example/1", "u", at(3)), ("mailto", "v", at(1)),
            ("https://e.example/1", "v", at(2)), ("https://f.example/x", "", at(1))]
    clean = spark.createDataFrame(rows, "url string, title string, publishedAt timestamp")
    groups = spark.createDataFrame([(u, t) for u, t in {(u, t) for u, t, _ in rows if t}], "url string, story_id string")
    found = {row.story_id: tuple(row)[1:] for row in story_spread(clean, groups).collect()}
    assert found == {
        "t": (4, 3, "https://www.a.example/1", "a.example", at(5), at(8), 3.0),
        "u": (1, 1, "https://d.example/1", "d.example", at(3), at(3), None),
        "v": (2, 1, "mailto", None, at(1), at(2), None),
    }
