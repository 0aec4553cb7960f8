"""Ratings for words that the lexicon lacks, learnt from the headlines they stand in.

A headline with a lexicon word has a score. A word without a rating takes the mean
score of the headlines that hold it, drawn towards zero while they are few: it counts
as if ``PRIOR`` more headlines held it whose score is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.sentiment import keyed_tokens, label_sentiment, polarity_scores, sentiment_words

PRIOR = 10
LARGEST = 4.0


def title_tokens(titles: DataFrame) -> DataFrame:
    """(title, token): the distinct tokens of each title, in lower case."""
    lowered = F.transform(sentiment_words(F.col("title")), F.lower)
    return titles.select("title", F.explode(F.array_distinct(lowered)).alias("token"))


def rated_titles(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The distinct titles that hold a word of the lexicon."""
    known = keyed_tokens(lexicon, "valence").select(F.col("lw").alias("token"))
    return title_tokens(titles.select("title").filter("title IS NOT NULL").distinct()).join(known, "token", "left_semi").select("title").distinct()


def learn_ratings(scored: DataFrame, known: DataFrame) -> DataFrame:
    """(token, titles, valence): a rating for each word of the scored titles that is not known yet.

    ``scored``: distinct titles with their compound; ``known``: tokens in lower case. A
    token needs a letter. Scores are added up as whole ten-thousandths, so reruns agree.
    """
    new = title_tokens(scored).filter(F.col("token").rlike("\\p{L}")).join(known, "token", "left_anti")
    counts = new.join(scored, "title").groupBy("token").agg(
        F.count("*").alias("titles"), F.sum(F.round(F.col("compound") * 10_000).cast("long")).alias("total"))
    return counts.select("token", "titles", (LARGEST * F.col("total") / (10_000 * (F.col("titles") + PRIOR))).alias("valence"))


def score_titles(titles: DataFrame, ratings: DataFrame, modifiers: DataFrame) -> DataFrame:
    """(title, compound, sentiment_label) of titles by the scorer's rules with the given ratings."""
    scored = polarity_scores(titles.select("title"), ratings.select("token", "valence"), modifiers)
    return label_sentiment(scored.select("title", F.col("scores.compound").alias("compound")))


def compare_with_neutral(scored: DataFrame, known: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row: how often learnt ratings alone give held-back headlines their label, and how often Neutral is right.

    A fifth of the scored titles, by a hash of the title, is held back while the
    ratings are learnt; of these only words without a rating of their own are scored.
    """
    held_back = F.pmod(F.xxhash64("title"), F.lit(5)) == 0
    ratings = learn_ratings(scored.filter(~held_back), known)
    truth = label_sentiment(scored.filter(held_back)).select("title", F.col("sentiment_label").alias("label"))
    judged = score_titles(truth, ratings, modifiers).join(truth, "title")
    return judged.agg(
        F.count("*").alias("headlines"),
        F.count_if(F.col("label") == F.col("sentiment_label")).alias("right"),
        F.count_if(F.col("label") == "Neutral").alias("right_if_neutral"),
    )
