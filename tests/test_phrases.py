import string

import pytest

from tidings.operators.phrases import score_phrases
from tidings.plans import sentiment
from tests.oracle import duck
from tests.plain_scorer import score as plain_score

# Invented ratings and titles.
PHRASES = {"faces court": -1.5, "court case": -1.0, "kiss of death": -1.5, "to die for": 3.0, "📈": 1.5, "📉": -1.5, "c++ win": 1.0, "Good": -3.0}
LEXICON = {"good": 2.0, "death": -2.9, "die": -2.9, "win": 2.5, "case": 0.5}
ROLES = {"very": "booster", "not": "negator", "slightly": "dampener"}
TITLES = [
    "Star faces court case", "STAR faces COURT!", "not to die for!!", "A kiss, of death?", "Kiss of deaths", "stocks 📈 up", "stocks up📈", "📉📉", "📉 📉",
    "very FACES COURT today", "good win but faces court", "a faces courts b", "faces  court case faces court", "C++ win", "", "to die", "\\Efaces court\\E", "slightly good",
]


def plain_phrases(title, phrases):
    """The title with each phrase written as one token, and their number."""
    strip = lambda t: t if len(t.strip(string.punctuation)) <= 2 else t.strip(string.punctuation)
    raw, out, found, i = title.split(), [], 0, 0
    lowered = [strip(t).lower() for t in raw]
    by_length = sorted((p.lower().split() for p in phrases), key=len, reverse=True)
    while i < len(raw):
        hit = next((p for p in by_length if lowered[i : i + len(p)] == p), None)
        size = len(hit) if hit else 1
        if hit:
            marks = "".join(c for t in raw[i : i + size] for c in t if c in "!?")
            out.append("_".join(strip(t) for t in raw[i : i + size]).replace("+", "p") + "_x" * (size == 1) + marks)
            found += 1
        else:
            out.append(raw[i])
        i += size
    return " ".join(out), found


def test_phrases_score_as_one_word(spark):
    lexicon = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    modifiers = spark.createDataFrame(list(ROLES.items()), "token string, role string")
    phrases = spark.createDataFrame([*PHRASES.items(), (None, 1.0), (" ", 2.0), ("unrated", None)], "phrase string, valence double")
    titles = spark.createDataFrame([(t,) for t in TITLES], "title string")
    rated = {("_".join(p.lower().split()).replace("+", "p") + "_x" * (" " not in p)): v for p, v in PHRASES.items()}
    for row in score_phrases(titles, lexicon, modifiers, phrases).collect():
        text, found = plain_phrases(row.title, PHRASES)
        assert (row.phrases, row.compound) == (found, plain_score(text, {**LEXICON, **rated}, ROLES)[3]), row.title
    counts = {row.title: row.phrases for row in score_phrases(titles, lexicon, modifiers, phrases).collect()}
    assert counts["Star faces court case"] == 1 and counts["📉 📉"] == 2 and counts["stocks up📈"] == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_stay_without_phrases(spark, request, which):
    folder = request.getfixturevalue(which)
    none = spark.createDataFrame([], "phrase string, valence double")
    found = {row.title: row.compound for row in sentiment.score_phrases(spark, folder, none).collect()}
    assert found == dict(duck(folder).execute(sentiment.POLARITY_SCORES_SQL).fetchall())
