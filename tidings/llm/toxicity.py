"""Toxicity scores: averaged subword embeddings under a linear softmax.

A text is the bag of its character n-grams, word edges included. Their
embeddings are averaged and a softmax over two classes reads the average; both
are trained together. A misspelt insult shares most n-grams with the word it
hides, so it scores like it without having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import BYTE_VALUES, LOWER, SMALL_CHUNK_BYTES, labelled_sample, per_text, text_chunks

LENGTHS = (3, 4, 5)
BUCKET_BITS = 17
# Letters, digits and all bytes of non-ASCII characters; the rest separates words.
WORD_BYTES = np.array([bytes([b]).isalnum() or b > 127 for b in range(256)])
FOLDED = np.where(WORD_BYTES, LOWER, 32).astype(np.uint8)
# Neutral n-grams that every average includes, so that a few words weigh less than a page.
NEUTRAL = 100
VALUES = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds each n-gram bucket's embedding projected on toxic minus clean.

    ``empty`` is the score of texts without any n-gram.
    """

    weights: np.ndarray
    bias: float
    empty: float


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket at every byte and whether an n-gram stands there.

    An n-gram may begin or end with a word's edge but never spans one.
    """
    folded = FOLDED[data]
    edge, values = folded == 32, VALUES[folded]
    total, inside, factor = values.copy(), np.ones(len(data), bool), 1
    for length in range(2, LENGTHS[-1] + 1):
        factor = factor * 0x01000193 & 0xFFFFFFFF
        total[: 1 - length] += values[length - 1 :] * np.uint32(factor)
        inside[1 - length :] = False
        if length > 2:
            inside[: 1 - length] &= ~edge[length - 2 : -1]
        if length in LENGTHS:
            mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), inside


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bag per labelled text: its buckets and their shares of its average."""
    for batch in batches:
        labels, ids = batch.column("label"), batch.column("doc_id")
        for first, last, data, starts in text_chunks(batch.column("text"), SMALL_CHUNK_BYTES):
            found = list(subwords(data))
            buckets, shares = [], []
            for a, b in zip(starts[:-1] - 1, starts[1:] - 1):
                bag, counts = np.unique(np.concatenate([x[a:b][ok[a:b]] for x, ok in found]), return_counts=True)
                buckets.append(bag)
                shares.append((counts / (NEUTRAL + counts.sum())).astype(np.float32))
            kept = [x.slice(first, last - first) for x in (ids, labels)]
            yield pa.record_batch([*kept, pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["doc_id", "label", "buckets", "shares"])


def train(buckets: np.ndarray, shares: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int = 4, epochs: int = 15, shrink: float = 0.03, seed: int = 1) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; returns the projected weights and the bias.

    ``buckets`` and ``shares`` hold the bags of all texts one after another, and
    ``starts`` where each begins (with the start that a next one would have).
    Shares are scaled by their spread over the sample. Every step shrinks whole
    embeddings towards 0, which clears the n-grams that only single texts support;
    those of fewer than three texts are left out from the start.
    """
    rng = np.random.default_rng(seed)
    texts, mean, square = np.zeros((3, 1 << BUCKET_BITS))
    for a, b in zip(starts[:-1], starts[1:]):
        bag, x = buckets[a:b], shares[a:b]
        texts[bag] += 1
        mean[bag] += x / len(labels)
        square[bag] += x**2 / len(labels)
    known = np.flatnonzero(texts >= 3)
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[known] = np.arange(len(known))
    mean, square = mean[known], square[known]
    scale = 1 / np.sqrt(square - mean**2 + 1e-6)
    scale /= np.sqrt((square * scale**2).sum()) + 1e-12
    scales = np.zeros(1 << BUCKET_BITS)
    scales[known] = scale
    usual, table, softmax = mean * scale, rng.normal(0, 0.01, (len(known), size)), rng.normal(0, 1, (size + 1, 2))
    softmax[size] = 0
    for epoch in range(epochs):
        step = 0.3 * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 32)):
            own = np.concatenate([buckets[starts[i] : starts[i + 1]] for i in batch])
            x = (np.concatenate([shares[starts[i] : starts[i + 1]] for i in batch]) * scales[own]).astype(np.float32)
            rows, ids = np.repeat(np.arange(len(batch)), starts[batch + 1] - starts[batch]), place[own]
            rows, ids, x = (values[ids >= 0] for values in (rows, ids, x))
            means = np.ones((len(batch), size + 1))
            for k in range(size):
                means[:, k] = np.bincount(rows, table[ids, k] * x, len(batch)) - usual @ table[:, k]
            logits = means @ softmax
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            back = error @ softmax[:size].T
            softmax -= 0.01 * means.T @ error
            for k in range(size):
                table[:, k] -= step * np.bincount(ids, x * back[rows, k], len(known))
            table *= np.maximum(0, 1 - step * shrink / (np.sqrt((table**2).sum(axis=1)) + 1e-12))[:, None]
    toward = table @ (softmax[:size, 1] - softmax[:size, 0])
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[known] = scale * toward
    return weights, float(softmax[size, 1] - softmax[size, 0] - usual @ toward)


def _in_order(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bags of a table by doc_id: all buckets, all shares, where each text's begin, and the labels."""
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    lengths = pc.list_value_length(rows["buckets"]).to_numpy()
    starts = np.concatenate([[0], np.cumsum(lengths[order])]).astype(np.int64)
    place = np.empty(len(order), np.int64)
    place[order] = starts[:-1]
    buckets, shares = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.float32)
    for name, out in (("buckets", buckets), ("shares", shares)):
        for at, bag in zip(place, (bag for chunk in rows[name].chunks for bag in chunk)):
            out[at : at + len(bag)] = bag.values.to_numpy()
    return buckets, shares, starts, rows["label"].to_numpy()[order]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1200) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    ``docs``: doc_id, text; ``labels``: doc_id, toxic. Both classes weigh alike,
    whatever their shares. With labels of one class only, or none, every text
    gets the share of toxic labels as its score.
    """
    sample, share = labelled_sample(docs, labels, "toxic", per_class)
    rows = sample.select("doc_id", "label", "text").mapInArrow(_bags, "doc_id long, label int, buckets array<int>, shares array<float>").toArrow()
    buckets, shares, starts, truth = _in_order(rows)
    # Arrow would keep the table's memory for later use.
    del rows
    pa.default_memory_pool().release_unused()
    if len(set(truth.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log((share + 1e-9) / (1 - share + 1e-9))), share)
    weights, bias = train(buckets, shares, starts, truth)
    return ToxicityModel(weights, bias, share)


def text_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The score of each text; memory beside the column is bounded by a small chunk or one text."""
    out = [np.empty(0)]
    for _, _, data, starts in text_chunks(texts, SMALL_CHUNK_BYTES):
        total, count = np.zeros(len(data), np.float32), np.zeros(len(data), np.int8)
        for buckets, inside in subwords(data):
            total += model.weights[buckets] * inside
            count += inside
        n = per_text(count, starts - 1)
        logits = per_text(total, starts - 1) / (NEUTRAL + n) + model.bias
        out.append(np.where(n > 0, 1 / (1 + np.exp(-np.clip(logits, -500, 500))), model.empty))
    return np.concatenate(out)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is toxic.

    Null and empty texts, and texts without letters or digits, get the share of
    toxic documents among the labels. An existing column named ``score`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(text_scores(texts, shared.value), pa.float64())

    return df.withColumn(score, scores(F.col(text)))
