"""Hand-worked rows through cleaning, reports, terms and scoring.

The rows are made up for the test; each one exercises a cleaning rule or an
edge of a report (duplicates, topics differing only in case or padding, the
placeholder title, a bad date, missing fields, an empty title, a null topic).
"""

import datetime as dt

import pytest

from tidings.operators import cleaning, profiling, reports, sentiment, sentiment_reports, terms

T = "2024-01-15T10:30:00Z"
ROWS = [
    ("s1", "Good win", "d", "c", "a", T, "u1", "technology", "Alpha"),
    ("s1", "Good win", "d", "c", "a", T, "u1", "technology", "Alpha"),
    ("s1", "Good win", "d", "c", "a", T, "u1", "science", "Alpha"),
    ("s1", "\tGood win ", "d", "c", "a", T, "u1", "technology", "Alpha"),
    ("s1", None, "d", "c", "a", "2024-01-15T11:00:00Z", "u5", "health", "Beta"),
    ("s1", " [Removed] ", "d", "c", "a", "2024-01-15T12:00:00Z", "u6", "health", "Beta"),
    ("s1", "[removed]", "d", "c", "a", "2024-01-15T23:59:59Z", "u7", " Health ", "Beta"),
    ("s1", "Bad crisis", "d", "c", "a", "not-a-date", "u8", "health", "Beta"),
    ("s1", "Bad crisis", None, None, None, "2024-01-17T00:00:00Z", "u9", "health", None),
    ("s1", "  ", "d", "c", "a", "2024-01-17T10:00:00Z", "u10", "health", "Beta"),
    ("s1", 'Café "U.S.",\n2026', "d", "c", "a", "2024-01-17T10:00:00Z", "u11", None, "Beta"),
]
DDL = ("snapshot string, title string, description string, content string, author string, "
       "publishedAt string, url string, topic string, source_name string")
LEXICON = [("good", 2.0), ("great", 3.0), ("win", 2.5), ("bad", -2.5), ("crisis", -3.0)]
MODIFIERS = [("very", "booster"), ("not", "negator")]
STOPS = ["the", "a", "and", "but", "s", "u", "removed"]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, DDL)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_headlines(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_rows(clean):
    got = sorted(rows(clean.select("url", "title", "topic", "author", "source_name", "hour", "month", "day_of_week")),
                 key=lambda r: (r[0], r[2] or ""))
    assert len(got) == 7
    assert ("u1", "Good win", "technology", "a", "Alpha", 10, 1, "Monday") in got
    assert sum(1 for r in got if r[0] == "u1" and r[2] == "technology") == 2
    assert ("u7", "[removed]", "health", "a", "Beta", 23, 1, "Monday") in got
    assert ("u9", "Bad crisis", "health", "Unknown", None, 0, 1, "Wednesday") in got
    assert ("u10", "", "health", "a", "Beta", 10, 1, "Wednesday") in got
    u9 = clean.filter("url = 'u9'").first()
    assert (u9.description, u9.content) == ("", "")
    assert u9.publishedAt == dt.datetime(2024, 1, 17, 0, 0, 0)


def test_profiles(raw):
    assert rows(profiling.duplicate_row_count(raw)) == [(1,)]
    audit = rows(profiling.cleaning_audit(raw))
    assert [r[3] for r in audit] == [10, 9, 8, 7]
    assert audit[0][2] == 1


def test_reports(clean):
    assert rows(reports.topic_counts(clean)) == [("health", 3), ("technology", 2), ("science", 1), (None, 1)]
    assert rows(reports.title_length_stats(clean)) == [
        (None, 17.0, 17, 17), ("health", 9.5, 9, 10), ("science", 8.0, 8, 8), ("technology", 8.0, 8, 8)]
    assert rows(reports.daily_counts(clean)) == [(dt.date(2024, 1, 15), 4), (dt.date(2024, 1, 17), 3)]
    m = {r.topic: (r.h00, r.h10, r.h23) for r in reports.topic_hour_matrix(clean).collect()}
    assert m == {"health": (1, 1, 1), "science": (0, 1, 0), "technology": (0, 2, 0)}
    s = reports.corpus_summary(clean).first()
    assert (s.total_articles, s.unique_sources, s.first_date, s.last_date) == (
        7, 2, dt.date(2024, 1, 15), dt.date(2024, 1, 17))
    assert rows(reports.most_active_topic(clean)) == [("health",)]
    assert rows(reports.top_sources(clean)) == [("Alpha", 3), ("Beta", 3), (None, 1)]


def test_top_words(clean):
    assert rows(terms.top_words(clean, clean.sparkSession.createDataFrame([(w,) for w in STOPS], "word string"))) == [
        ("good", 3), ("win", 3), ("2026", 1), ("bad", 1), ("caf", 1), ("crisis", 1)]


def test_sentiment_summaries(spark, clean):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, role string")
    scored = sentiment.score_headlines(clean, lex, mods)
    assert scored.count() == 7
    assert rows(sentiment_reports.sentiment_distribution(scored)) == [
        ("Neutral", 3, 42.9), ("Positive", 3, 42.9), ("Negative", 1, 14.3)]
    counts = {r.topic: (r.Positive, r.Neutral, r.Negative)
              for r in sentiment_reports.topic_sentiment_counts(scored).collect()}
    assert counts == {"health": (0, 2, 1), "science": (1, 0, 0), "technology": (2, 0, 0)}
    shares = sentiment_reports.topic_sentiment_shares(sentiment_reports.topic_sentiment_counts(scored)).collect()
    for r in shares:
        assert r.Positive + r.Neutral + r.Negative == pytest.approx(100.0)
