import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.operators import clean_store, period_counts, search_index
from tidings.operators.reports import search_articles
from tidings.plans import estimates, headlines, history, sentiment
from tidings.session import new_work_dir
from tidings.sources.tables import read_headline_snapshots
from tests.oracle import assert_matches, duck
from tidings.plans.sql_parts import CLEAN_CTES


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_matches_sql_and_answers_searches(spark, request, which):
    folder, target = request.getfixturevalue(which), new_work_dir(spark, "search-test")
    index = history.build_search_index(spark, folder, target)
    assert_matches(index, folder, history.BUILD_SEARCH_INDEX_SQL)
    clean = headlines.clean_table(spark, folder)
    for word in ("crisis", "Court"):
        expected = search_articles(clean, word)
        found = search_index.search(clean, f"{target}/index", word)
        assert found.exceptAll(expected).isEmpty() and found.count() == expected.count() > 0
        assert search_index.read_index(spark, f"{target}/index", word).agg(F.sum("rows")).collect()[0][0] == expected.count()


def test_index_adds_only_new_rows(spark, sf001):
    store, index = new_work_dir(spark, "store"), new_work_dir(spark, "index")
    raw = read_headline_snapshots(spark, sf001)
    assert search_index.read_index(spark, index).isEmpty()
    middle = sorted(row.snapshot for row in raw.select("snapshot").distinct().collect())[1]
    for part in (raw.filter(F.col("snapshot") < middle), raw):
        clean_store.add_snapshots(part, store, buckets=4)
        done, last = search_index.indexed_run(spark, index), clean_store.last_run(spark, store)
        assert last == done + 1
        search_index.add_rows(clean_store.read_clean(spark, store, after=done), index, last)
    assert_matches(search_index.read_index(spark, index), sf001, history.BUILD_SEARCH_INDEX_SQL)


def test_index_stores_a_link_once_a_file(spark, tmp_path):
    words = [f"word{i}" for i in range(40)]
    clean = spark.range(2000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("url"), F.lit(" ".join(words[:5])).alias("title"),
        F.lit(" ".join(words[5:])).alias("description"), F.lit("").alias("content"))
    search_index.add_rows(clean, str(tmp_path), 0)
    index = search_index.read_index(spark, str(tmp_path))
    assert index.count() == 80_000 and index.filter("title_rows = 1").count() == 10_000
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 10 * 80_000


def test_words_end_at_marks_and_apostrophes(spark):
    row = spark.createDataFrame([("Café's CAFÉ-bar 10_x café!",)], "t string")
    assert row.select(search_index.words_of(F.col("t"))).collect()[0][0] == ["café", "s", "bar", "10_x", "cafe"]


def best_division(values, least=7):
    """The starts of the best division, by trying every one."""
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))
    found = []
    for more in range(n // least):
        for cuts in itertools.combinations(range(1, n), more):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                spread = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
                found.append((round(spread + 3 * v * math.log(n) * more, 9), more, list(cuts)))
    return [0, *min(found)[2]]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_periods_cover_every_date_once(spark, request, which):
    folder = request.getfixturevalue(which)
    found = sentiment.sentiment_periods(spark, folder).groupBy("topic").agg(F.sum("dates").alias("dates"))
    daily = sentiment.topic_daily_sentiment(spark, folder).groupBy("topic").count()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, daily.collect()))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_period_counts_are_close(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {row[0]: row[1:] for row in duck(folder).execute(f"""WITH {CLEAN_CTES}, ends AS (SELECT DISTINCT date AS d FROM clean)
        SELECT d, count(*), count(DISTINCT url), count(DISTINCT source_name) FROM ends JOIN clean ON date BETWEEN d - 29 AND d GROUP BY d""").fetchall()}
    found = estimates.distinct_counts_by_period(spark, folder).collect()
    assert len(found) == len(exact)
    for row in found:
        articles, *distinct = exact[row.end_date]
        assert row.articles == articles
        for estimate, true in zip((row.approx_urls, row.approx_sources), distinct):
            assert abs(estimate - true) <= (1 if true < 20 else 0.05 * true)


def test_summaries_merge_by_date(spark, sf001):
    clean = headlines.clean_table(spark, sf001)
    parts = [period_counts.summarize_dates(clean.filter(F.col("hour") % 2 == k)) for k in (0, 1)]
    whole, merged = period_counts.summarize_dates(clean), period_counts.merge_summaries(*parts)
    counts = lambda table: sorted(map(tuple, table.select("date", "articles", F.hll_sketch_estimate("urls")).collect()))
    assert counts(whole) == counts(merged)
