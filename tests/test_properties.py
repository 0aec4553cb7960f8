"""Properties over generated raw tables full of odd values (all made up for the test)."""

import os
import tempfile

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidings.operators import cleaning, profiling, reports
from tidings.plans.sql_parts import CLEAN_CTES
from tests.oracle import rows_equal

TITLES = ["Good win", " Good win", "Good win ", "GOOD win!", "[Removed]", " [Removed]\t", "[removed]",
          "", "  ", "NA", "null", "bad  crisis?", "Café 2026", "but good", None]
DATES = ["2024-01-15T10:30:00Z", "2024-01-15 10:30:00", "2024-01-15T23:30:00-05:00", "2024-01-15T10:30:00.123456Z",
         "2024-02-30T00:00:00Z", "2024", "10:30:00", "N/A", "", "not-a-date", "2026-12-31T23:59:59+14:00", None]
TOPICS = ["health", " Health", "HEALTH\t", "science", "sports", "politics", "", "None", None]
SOURCES = ["Alpha", "alpha ", "Beta", "None", "", None]
URLS = ["u1", "u2", "u3", "https://removed.com"]
STAMPS = ["20260101_0200", "20260102_0200"]

row = st.tuples(
    st.sampled_from(STAMPS), st.sampled_from(TITLES), st.sampled_from(["d", "", None]),
    st.sampled_from(["c", None]), st.sampled_from(["a", "NA", None]), st.sampled_from(DATES),
    st.sampled_from(URLS), st.sampled_from(TOPICS), st.sampled_from(SOURCES),
)
DDL = ("snapshot string, title string, description string, content string, author string, "
       "publishedAt string, url string, topic string, source_name string")
CHECK = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _duck_clean(spark, df):
    folder = tempfile.mkdtemp(prefix="tidings-prop-")
    path = os.path.join(folder, "raw.parquet")
    df.toPandas().to_parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW headline_snapshots AS SELECT * FROM read_parquet('{path}')")
    return con.execute(f"WITH {CLEAN_CTES} SELECT * FROM clean").fetchall()


@CHECK
@given(st.lists(row, min_size=1, max_size=40))
def test_cleaning_matches_sql_and_laws(spark, data):
    raw = spark.createDataFrame(data + data[:3], DDL)  # repeats included on purpose
    clean = cleaning.clean_headlines(raw)
    got = clean.collect()
    ok, a, b = rows_equal(got, _duck_clean(spark, raw))
    assert ok, (a[:3], b[:3])
    audit = profiling.cleaning_audit(raw).collect()
    assert sum(r.rows_dropped for r in audit) + audit[-1].rows_left == raw.count()
    assert audit[-1].rows_left == len(got)
    assert sum(r.article_count for r in reports.topic_counts(clean).collect()) == len(got)


@CHECK
@given(st.lists(row, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    raw = spark.createDataFrame(data, DDL)
    one = cleaning.clean_headlines(raw.coalesce(1))
    many = cleaning.clean_headlines(raw.repartition(parts))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    a = reports.title_length_stats(one).collect()
    b = reports.title_length_stats(many).collect()
    assert a == b


@CHECK
@given(st.lists(row, min_size=1, max_size=40), st.integers(min_value=1, max_value=5))
def test_scoring_keeps_rows_and_terms_ignore_partitioning(spark, data, parts):
    from tidings.operators import sentiment, terms

    # Made-up lexicon and modifiers.
    lex = spark.createDataFrame([("good", 2.0), ("win", 2.5), ("bad", -2.5), ("crisis", -3.0)], "token string, valence double")
    mods = spark.createDataFrame([("very", "booster"), ("not", "negator")], "token string, role string")
    raw = spark.createDataFrame(data, DDL)
    clean = cleaning.clean_headlines(raw)
    scored = sentiment.score_headlines(clean, lex, mods)
    assert scored.count() == clean.count()
    stops = clean.sparkSession.createDataFrame([("the",)], "word string")
    one = terms.term_weights(clean.coalesce(1), stops).collect()
    many = terms.term_weights(clean.repartition(parts), stops).collect()
    assert one == many
