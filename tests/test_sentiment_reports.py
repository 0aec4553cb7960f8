import pytest

from tidings.plans import sentiment as S
from tidings.plans import terms as T
from tests.oracle import assert_matches

CASES = [
    (S.polarity_scores, S.POLARITY_SCORES_SQL, False),
    (S.score_headlines, S.SCORE_HEADLINES_SQL, False),
    (S.sentiment_distribution, S.SENTIMENT_DISTRIBUTION_SQL, True),
    (S.topic_sentiment_counts, S.TOPIC_SENTIMENT_COUNTS_SQL, False),
    (S.topic_sentiment_shares, S.TOPIC_SENTIMENT_SHARES_SQL, False),
    (S.topic_mean_sentiment, S.TOPIC_MEAN_SENTIMENT_SQL, True),
    (S.daily_mean_sentiment, S.DAILY_MEAN_SENTIMENT_SQL, True),
    (S.topic_daily_sentiment, S.TOPIC_DAILY_SENTIMENT_SQL, False),
    (S.weekly_topic_sentiment, S.WEEKLY_TOPIC_SENTIMENT_SQL, False),
    (S.source_sentiment_ranking, S.SOURCE_SENTIMENT_RANKING_SQL, False),
    (S.most_negative_headlines, S.MOST_NEGATIVE_HEADLINES_SQL, False),
    (S.sentiment_by_hour, S.SENTIMENT_BY_HOUR_SQL, True),
    (S.sentiment_by_weekday, S.SENTIMENT_BY_WEEKDAY_SQL, False),
    (S.monthly_topic_sentiment, S.MONTHLY_TOPIC_SENTIMENT_SQL, False),
    (S.rolling_sentiment_7d, S.ROLLING_SENTIMENT_7D_SQL, False),
    (S.sentiment_volatility, S.SENTIMENT_VOLATILITY_SQL, False),
    (S.keyword_sentiment, S.KEYWORD_SENTIMENT_SQL, False),
    (S.lexicon_coverage, S.LEXICON_COVERAGE_SQL, False),
    (S.negative_headline_words, S.NEGATIVE_HEADLINE_WORDS_SQL, True),
    (S.topic_sentiment_trend, S.TOPIC_SENTIMENT_TREND_SQL, False),
    (T.top_words, T.TOP_WORDS_SQL, True),
    (T.topic_top_words, T.TOPIC_TOP_WORDS_SQL, False),
    (T.weekly_word_counts, T.WEEKLY_WORD_COUNTS_SQL, False),
    (T.term_weights, T.TERM_WEIGHTS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql, ordered=ordered)


def test_term_weights_worked_example(spark):
    from tidings.operators.terms import term_weights

    df = spark.createDataFrame([("Stock stocks 2026",), ("the Stock's boss",)], "title string")
    rows = [tuple(r) for r in term_weights(df, spark.createDataFrame([("the",)], "word string")).collect()]
    assert rows == [("Stock", 3, 1.0), ("boss", 1, pytest.approx(1 / 3))]


def test_tokenize_then_filter_equals_report_words(spark, sf001):
    from pyspark.sql import functions as F

    from tidings.operators import terms
    from tidings.plans.headlines import clean_table
    from tidings.sources.tables import stop_words

    clean = clean_table(spark, sf001)
    stops = stop_words(spark, sf001, "in_report")
    two_step = terms.filter_tokens(terms.tokenize_titles(clean), stops).groupBy("word").count()
    fused = terms.filter_tokens(terms.report_word_rows(clean), stops).groupBy("word").count()
    assert two_step.exceptAll(fused).count() == 0 and fused.exceptAll(two_step).count() == 0
    assert clean.transform(__import__("tidings.operators.reports", fromlist=["x"]).add_title_length).filter(
        F.col("title") == "").filter(F.col("title_length").isNotNull()).count() == 0
