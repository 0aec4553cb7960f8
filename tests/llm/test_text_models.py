"""Toxicity and quality scores: held-out accuracy on texts that the tests make up."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidings.llm import common
from tidings.llm.quality import fit_quality, score_quality
from tidings.llm.toxicity import BUCKET_BITS, ToxicityModel, fit_toxicity, score_toxicity, text_scores

WORDS = "the river runs under old stone bridges where people walk home after long days of work and quiet talk".split()
# Made up for the test: harmless stand-ins for insults.
RUDE = ["blockhead", "nincompoop", "dunderhead"]


def made_up_texts(count, kind, seed):
    """Texts of 20 to 120 words; every other one is marked: rude words or shouting."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 120))]
        if i % 2 and kind == "toxic":
            words[::12] = [rng.choice(RUDE) for _ in words[::12]]
        if i % 2 == 0 and kind == "quality":
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words) + ".", i % 2))
    return rows


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_held_out_accuracy_and_odd_rows(spark, fit, score, label):
    rows = made_up_texts(240, label, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None), (3, 1)], f"doc_id long, {label} int")
    model = fit(docs, labels)
    fresh = made_up_texts(100, label, 2) + [(900, None, 0), (901, "", 0), (902, "...", 0), (902, "...", 0), (None, "the river", 0)]
    given = spark.createDataFrame([(a, b, c, "x") for a, b, c in fresh], "doc_id long, text string, truth int, score string")
    found = score(given, model, score="score").collect()
    assert len(found) == len(fresh) and all(0 <= row["score"] <= 1 for row in found)
    usual = [row for row in found if row["doc_id"] is not None and row["doc_id"] < 900]
    assert sum((row["score"] > 0.5) == (row["truth"] == 1) for row in usual) >= 97


def test_misspelt_words_score_like_the_words_they_hide(spark):
    rows = made_up_texts(240, "toxic", 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    plain = "the river runs under old stone bridges where people walk"
    texts = spark.createDataFrame([(1, plain), (2, plain + " nincompooop dunderheadd")], "doc_id long, text string")
    clean, hidden = [row["toxicity"] for row in score_toxicity(texts, model).orderBy("doc_id").collect()]
    assert hidden > 0.5 > clean


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_without_labels_or_texts(spark, fit, score, label):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([], f"doc_id long, {label} int"))
    assert score(docs, model, score="s").filter(F.col("s").between(0, 1)).count() == 1
    assert score(docs.limit(0), model, score="s").count() == 0


def test_scoring_holds_little_beside_the_texts():
    texts = pa.array([text for _, text, _ in made_up_texts(240, "toxic", 1)] * 50)
    model = ToxicityModel(np.linspace(-1, 1, 1 << BUCKET_BITS, dtype=np.float32), 0.0, 0.1)
    alone = np.concatenate([text_scores(texts.slice(i, 1), model) for i in range(240)])
    tracemalloc.start()
    try:
        found = text_scores(texts, model)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(found, np.tile(alone, 50), rtol=0, atol=1e-9)
    assert texts.nbytes > 4 << 20 and most < 16 << 20


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / (1 << 20)


def test_fitting_gives_its_memory_back(spark):
    # Made-up words of random letters, so that the texts have many different n-grams.
    letters = np.random.default_rng(3).integers(97, 123, (1600, 2400), dtype=np.uint8)
    letters[:, ::9] = 32
    rows = [(i, text.tobytes().decode()) for i, text in enumerate(letters)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    before = resident_mb()
    pa.default_memory_pool().release_unused()
    assert before - resident_mb() < 16


def test_hashing_keeps_no_more_powers_than_its_chunks_need(monkeypatch):
    monkeypatch.setattr(common, "_powers", {})
    data = np.frombuffer(b" the river runs ", np.uint8)
    common.word_hashes(data, np.array([1, len(data)]))
    assert sum(len(kept) for kept in common._powers.values()) <= 4 * len(data)
