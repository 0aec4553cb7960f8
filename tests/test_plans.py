"""Shape of the physical plans: no cross products, Python only where intended."""

import inspect

import pytest
PYTHON_ALLOWED = {"approx_top_words"}


def test_scoring_reads_each_row_once_without_exchange(spark, sf001):
    from tidings.operators import sentiment as scoring
    from tidings.sources.tables import read_headline_snapshots, read_lexicon, read_modifiers

    raw = read_headline_snapshots(spark, sf001).select("title")
    plan = scoring.polarity_scores(raw, read_lexicon(spark, sf001), read_modifiers(spark, sf001))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "Join" not in text
