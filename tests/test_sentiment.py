import pytest
from pyspark.sql import functions as F

from tidings.operators import sentiment
from tests.plain_scorer import score as plain_score

# Invented lexicon and modifiers for hand-worked cases.
LEXICON = [("good", 2.0), ("great", 3.0), ("win", 2.5), ("bad", -2.5), ("crisis", -3.0)]
MODIFIERS = [("very", "booster"), ("not", "negator"), ("slightly", "dampener")]

CASES = [
    ("good", (0.0, 0.0, 1.0, 0.4588)),
    ("very good", (0.0, 0.233, 0.767, 0.5095)),
    ("not good", (0.713, 0.287, 0.0, -0.3570)),
    ("not very good", (0.574, 0.426, 0.0, -0.4013)),
    ("GREAT win!", (0.0, 0.0, 1.0, 0.8599)),
    ("Good win", (0.0, 0.0, 1.0, 0.7579)),
    ("bad crisis", (1.0, 0.0, 0.0, -0.8176)),
    ("good but bad", (0.613, 0.129, 0.258, -0.5789)),
    ("plain words!", (0.0, 1.0, 0.0, 0.0)),
    ("", (0.0, 0.0, 0.0, 0.0)),
    (None, (0.0, 0.0, 0.0, 0.0)),
]


@pytest.fixture(scope="module")
def tables(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, role string")
    return lex, mods


def _score_all(spark, texts, lex, mods, joined=False):
    df = spark.createDataFrame([(t,) for t in texts], "title string")
    if joined:
        out = sentiment._polarity_scores_joined(df, lex, mods, "title", "scores")
    else:
        out = sentiment.polarity_scores(df, lex, mods)
    rows = out.select("title", "scores.neg", "scores.neu", "scores.pos", "scores.compound").collect()
    return {r.title: (r.neg, r.neu, r.pos, r.compound) for r in rows}


@pytest.mark.parametrize("joined", [False, True])
def test_hand_worked_cases(spark, tables, joined):
    lex, mods = tables
    got = _score_all(spark, [c[0] for c in CASES], lex, mods, joined)
    for text, expected in CASES:
        assert got[text] == pytest.approx(expected, abs=1e-9), text


def test_plain_rules_agree_with_hand_cases():
    lex = dict(LEXICON)
    roles = dict(MODIFIERS)
    for text, expected in CASES:
        assert plain_score(text, lex, roles) == pytest.approx(expected, abs=1e-9), text


def test_labels_at_boundaries(spark):
    df = spark.createDataFrame(
        [(0.05,), (-0.05,), (0.0499,), (-0.0499,), (float("nan"),), (None,)], "compound double"
    )
    labels = [r.sentiment_label for r in sentiment.label_sentiment(df).collect()]
    assert labels == ["Positive", "Negative", "Neutral", "Neutral", "Neutral", "Neutral"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_equal_plain_python_on_real_titles(spark, request, which):
    from tidings.plans.headlines import clean_table
    from tidings.sources.tables import read_lexicon, read_modifiers

    folder = request.getfixturevalue(which)
    lex, mods = read_lexicon(spark, folder), read_modifiers(spark, folder)
    titles = clean_table(spark, folder).select("title").distinct()
    extra = spark.createDataFrame(
        [("NOT VERY good!!! but BAD??",), ("Kids don't love it",), ("slightly BAD news ?? really?",),
         ("Wow :) what a win-win !!!!!",), ("\tSick   but   :(  hopeful",)], "title string")
    titles = titles.unionByName(extra)
    rows = sentiment.polarity_scores(titles, lex, mods).select(
        "title", "scores.neg", "scores.neu", "scores.pos", "scores.compound").collect()
    lex_d = {r.token: r.valence for r in lex.collect()}
    roles = {r.token: r.role for r in mods.collect()}
    mismatches = []
    for r in rows:
        exp = plain_score(r.title, lex_d, roles)
        got = (r.neg, r.neu, r.pos, r.compound)
        if got != pytest.approx(exp, abs=1e-9):
            mismatches.append((r.title, got, exp))
    assert not mismatches, mismatches[:5]
    assert len(rows) > 100


def test_join_path_equals_map_path(spark, sf001):
    from tidings.plans.headlines import clean_table
    from tidings.sources.tables import read_lexicon, read_modifiers

    lex, mods = read_lexicon(spark, sf001), read_modifiers(spark, sf001)
    clean = clean_table(spark, sf001).select("title")
    a = sentiment.polarity_scores(clean, lex, mods).select("title", "scores")
    b = sentiment._polarity_scores_joined(clean, lex, mods, "title", "scores").select("title", "scores")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == clean.count()


def test_scoring_plan_has_no_python_and_no_exchange(spark, sf001):
    from tidings.plans.headlines import clean_table
    from tidings.sources.tables import read_lexicon, read_modifiers

    lex, mods = read_lexicon(spark, sf001), read_modifiers(spark, sf001)
    df = spark.read.parquet(f"{sf001}/headline_snapshots.parquet").select("title")
    plan = sentiment.polarity_scores(df, lex, mods)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
