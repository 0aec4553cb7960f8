"""Phrases and emoji that are rated as a whole, for the sentiment scorer.

A title's tokens are joined by a character that no text holds, and one pattern of all
phrases, the longest first, finds them from left to right. What it finds becomes a
single token, which the scorer looks up like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import split_whitespace
from tidings.operators.sentiment import MAX_LOOKUP_ENTRIES, polarity_scores, sentiment_words

# Unicode reserves these for programs; they never stand for text.
BETWEEN, OPEN, CLOSE = "\ufdd0", "\ufdd1", "\ufdd2"


def phrase_pattern(phrases: list[list[str]]) -> str:
    """A pattern for whole tokens that spell one of the phrases, ignoring case."""
    quoted = lambda word: "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    spelled = [BETWEEN.join(map(quoted, words)) for words in sorted(phrases, key=lambda x: (-len(x), x))]
    return f"(?iu)(?<![^{BETWEEN}])({'|'.join(spelled)})(?![^{BETWEEN}])"


def mark_phrases(text: Column, phrases: list[list[str]]) -> Column:
    """The text's tokens, with the tokens of each phrase made one that starts with a mark."""
    if not phrases:
        return sentiment_words(text)
    joined = F.array_join(sentiment_words(text), BETWEEN)
    marked = F.regexp_replace(joined, phrase_pattern(phrases), f"{OPEN}$1{CLOSE}")
    return F.filter(F.split(marked, f"{BETWEEN}(?![^{OPEN}{CLOSE}]*{CLOSE})"), lambda x: x != "")


def score_phrases(titles: DataFrame, lexicon: DataFrame, modifiers: DataFrame, phrases: DataFrame) -> DataFrame:
    """(title, phrases, compound): how many rated phrases each title holds, and its score with them.

    ``phrases``: phrase and valence, a configuration table of at most 10,000 rows, read
    by the driver; of phrases that differ only in case or spacing, the last in order counts. Words
    of a phrase match whole tokens; phrases do not overlap, and at each token the
    longest is taken. A phrase counts as one lexicon word, also where the lexicon rates
    its words. Without phrases, scores are those of ``polarity_scores``.
    """
    rated = phrases.filter("valence IS NOT NULL").select("phrase", F.col("valence").cast("double").alias("valence"), split_whitespace(F.lower("phrase")).alias("words"))
    rows = rated.filter(F.size("words") > 0).limit(MAX_LOOKUP_ENTRIES + 1).collect()
    if len(rows) > MAX_LOOKUP_ENTRIES:
        raise ValueError(f"more than {MAX_LOOKUP_ENTRIES} phrases")
    valence = {" ".join(row.words): row.valence for row in sorted(rows, key=lambda row: row.phrase)}
    listed = [key.split(" ") for key in valence]

    own = titles.sparkSession.createDataFrame(list(valence.items()), "token string, valence double")
    others = lexicon.select("token", "valence").join(F.broadcast(own.select(F.col("token").alias("key"))), F.lower("token") == F.col("key"), "left_anti")
    plain = lambda token: F.translate(token, BETWEEN + OPEN + CLOSE, " ")
    tokens = lambda text: F.transform(mark_phrases(text, listed), plain)
    scored = polarity_scores(titles.select("title"), others.unionByName(own), modifiers, words=tokens)
    held = F.size(F.filter(mark_phrases(F.col("title"), listed), lambda x: F.startswith(x, F.lit(OPEN))))
    return scored.select("title", F.greatest(held, F.lit(0)).alias("phrases"), F.col("scores.compound").alias("compound"))
