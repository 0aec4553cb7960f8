from tidings.plans import headlines
from tests.oracle import assert_matches


def test_clean_headlines_matches_sql(spark, sf001):
    df = headlines.clean_table(spark, sf001)
    assert_matches(df, sf001, headlines.CLEAN_HEADLINES_SQL)


def test_clean_headlines_odd_rows(spark, odd):
    df = headlines.clean_table(spark, odd)
    assert_matches(df, odd, headlines.CLEAN_HEADLINES_SQL)


def test_topic_counts(spark, sf001):
    assert_matches(headlines.topic_counts(spark, sf001), sf001, headlines.TOPIC_COUNTS_SQL, ordered=True)
