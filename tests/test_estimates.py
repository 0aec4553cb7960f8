import math
import random

import pytest
from pyspark.sql import functions as F

from tidings.plans import estimates, learning
from tidings.plans import headlines as headline_jobs
from tests.oracle import duck
from tidings.plans.sql_parts import CLEAN_CTES, SCORED_CTES


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    exact = dict(con.execute(
        f"WITH {CLEAN_CTES} SELECT date, count(DISTINCT source_name) FROM clean GROUP BY date").fetchall())
    for r in estimates.approx_unique_sources_daily(spark, folder).collect():
        e = exact[r.date]
        assert abs(r.approx_sources - e) <= (1 if e < 20 else 0.05 * e), (r, e)
    exact_u = {k: v for k, v in con.execute(
        f"WITH {CLEAN_CTES} SELECT topic, count(DISTINCT url) FROM clean GROUP BY topic").fetchall()}
    for r in estimates.approx_distinct_articles_per_topic(spark, folder).collect():
        e = exact_u[r.topic]
        assert abs(r.approx_urls - e) <= (1 if e < 20 else 0.05 * e), (r, e)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return v in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_approx_quantiles_within_bounds(spark, sf01):
    con = duck(sf01)
    lens = {}
    for topic, n in con.execute(f"WITH {CLEAN_CTES} SELECT topic, length(title) FROM clean WHERE title <> ''").fetchall():
        lens.setdefault(topic, []).append(n)
    for r in estimates.approx_title_length_quantiles(spark, sf01).collect():
        vals = lens[r.topic]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.topic, q, v)
    comps = {}
    for topic, c in con.execute(f"WITH {SCORED_CTES} SELECT topic, compound FROM scored WHERE topic IS NOT NULL").fetchall():
        comps.setdefault(topic, []).append(c)
    for r in estimates.approx_compound_quantiles(spark, sf01).collect():
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(comps[r.topic], v, q), (r.topic, q, v)


def test_approx_top_words_within_bounds(spark, sf01):
    from tidings.plans.terms import report_word_ctes

    con = duck(sf01)
    exact = dict(con.execute(
        f"WITH {CLEAN_CTES}, {report_word_ctes()} SELECT word, count(*) FROM report_words GROUP BY word").fetchall())
    m = sum(exact.values())
    f30 = sorted(exact.values(), reverse=True)[29]
    got = {r.word: r.est_frequency for r in estimates.approx_top_words(spark, sf01).collect()}
    assert len(got) <= 30
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * m
        assert exact[w] >= f30 - 0.002 * m
    for w, f in exact.items():
        if f > f30 + 0.002 * m:
            assert w in got


def test_frequent_words_stay_within_the_bound_of_a_small_sketch(spark):
    from tidings.operators.approx import approx_top_words

    # Made-up titles: a few heavy words and a long tail, spread over partitions.
    titles = [("alpha beta gamma word%d" % (i % 997),) for i in range(20000)]
    df = spark.createDataFrame(titles, "title string").repartition(7)
    none = spark.createDataFrame([], "word string")
    got = {r.word: r.est_frequency for r in approx_top_words(df, none, n=3, tracked=50).collect()}
    assert set(got) == {"alpha", "beta", "gamma"}
    assert all(abs(x - 20000) <= 20000 * 4 * 3.5 / 50 for x in got.values())
    assert approx_top_words(df.limit(0), none).collect() == []
    assert "Python" not in approx_top_words(df, none)._jdf.queryExecution().toString()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_sample_is_reproducible_and_sized(spark, request, which):
    folder = request.getfixturevalue(which)
    a = estimates.sample_headlines_per_topic(spark, folder)
    b = estimates.sample_headlines_per_topic(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    from tidings.plans.headlines import clean_table

    totals = dict((r.topic, r["count"]) for r in clean_table(spark, folder).groupBy("topic").count().collect())
    got = dict((r.topic, r["count"]) for r in a.groupBy("topic").count().collect())
    for topic, c in totals.items():
        k = got.get(topic, 0)
        assert abs(k - 0.01 * c) <= 4 * math.sqrt(0.01 * c * 0.99) + 1, (topic, k, c)
    assert a.columns == clean_table(spark, folder).columns


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for url, key in pairs:
        find(url)
        if key in by_key:
            parent[find(url)] = find(by_key[key])
        else:
            by_key[key] = url
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    out = {}
    for members in groups.values():
        for u in members:
            out[u] = (min(members), len(members))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_story_groups_equal_union_find(spark, request, which):
    from tidings.operators.stories import story_key
    from tidings.plans.headlines import clean_table

    folder = request.getfixturevalue(which)
    clean = clean_table(spark, folder).filter("title <> ''")
    pairs = [(r.url, r.key) for r in clean.select("url", story_key(F.col("title"), F.col("source_name")).alias("key")).collect()]
    expected = _components(pairs)
    got = {r.url: (r.story_id, r.group_size) for r in estimates.syndicated_story_groups(spark, folder).collect()}
    assert got == expected


def test_story_chain_links_transitively(spark):
    from tidings.operators.stories import link_components

    # Made-up chain: a-b share k1, b-c share k2, c-d share k3; e alone.
    edges = spark.createDataFrame(
        [("d", "k3"), ("c", "k3"), ("c", "k2"), ("b", "k2"), ("b", "k1"), ("a", "k1"), ("e", "k9")], "url string, key string")
    got = {r.url: r.story_id for r in link_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_classifiers_label_every_headline_and_beat_the_majority_class(spark, sf01, tmp_path):
    for job, label in ((learning.topic_classifier, "topic"), (learning.lexicon_label_model, "sentiment_label")):
        rows = job(spark, sf01, str(tmp_path / label))
        headlines = headline_jobs.clean_table(spark, sf01).filter("title <> ''").select("url", "title", "topic").distinct()
        assert rows.select("url", "title").distinct().count() == headlines.select("url", "title").distinct().count()
        assert rows.filter(f"predicted_{label} IS NULL").isEmpty()
        metrics = spark.read.parquet(str(tmp_path / label / "metrics")).collect()
        held, correct = sum(r.held_out for r in metrics), sum(r.correct for r in metrics)
        majority = max(r.held_out for r in metrics)
        assert held > 0 and correct / held > majority / held, (job.__name__, correct, held, majority)


def test_long_chain_converges_in_few_rounds(spark):
    from tidings.operators.stories import link_components

    # Made-up chain of 64 links, each sharing a key with the next.
    n = 64
    rows = [(f"u{i:03d}", f"k{i}") for i in range(n)] + [(f"u{i + 1:03d}", f"k{i}") for i in range(n - 1)]
    edges = spark.createDataFrame(rows, "url string, key string")
    got = {r.url: r.story_id for r in link_components(edges, max_rounds=20).collect()}
    assert set(got.values()) == {"u000"} and len(got) == n


def test_groups_that_do_not_meet_need_no_further_round(spark):
    from tidings.operators.stories import link_components

    # Made-up links: two groups, a link of its own, repeated rows, and rows without a link or a key.
    rows = [("b", "k1"), ("a", "k1"), ("a", "k1"), ("d", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), (None, "k1"), (None, "k2"), ("f", None), ("g", None)]
    edges = spark.createDataFrame(rows, "url string, key string")
    got = {r.url: r.story_id for r in link_components(edges, max_rounds=1).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "e", "f": "f", "g": "g", None: None}


def test_story_groups_of_random_links_equal_union_find(spark):
    from tidings.operators.stories import link_components

    draw = random.Random(5)
    pairs = [(f"u{draw.randrange(300):03d}", f"k{draw.randrange(260)}") for _ in range(330)]
    got = {r.url: r.story_id for r in link_components(spark.createDataFrame(pairs, "url string, key string")).collect()}
    assert got == {url: story for url, (story, _) in _components(pairs).items()}


def test_story_spread_cleans_the_headlines_once(spark, sf001):
    plan = estimates.story_spread(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan
