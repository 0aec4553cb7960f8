"""Quality scores from a factorisation machine over words and text structure.

A text's features are its hashed words, each with its share of the text, and
measures of its structure and size. Besides one weight each, features have short
vectors whose dot products weigh every pair of features. The sum over all pairs
is half of (sum of vectors, squared) minus (sum of squared vectors), which takes
linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.llm.common import SPACE, labelled_sample, per_text, text_chunks, word_hashes

WORD_BITS = 15
WORDS = 1 << WORD_BITS
BYTES = np.arange(256)
# Byte classes whose shares of a text are features.
CLASSES = {
    "upper case": (BYTES >= 65) & (BYTES <= 90),
    "digits": (BYTES >= 48) & (BYTES <= 57),
    "sentence marks": np.isin(BYTES, list(b".,;:?")),
    "other symbols": (BYTES > 32) & (BYTES < 127) & ~np.array([bytes([b]).isalnum() for b in range(256)]) & ~np.isin(BYTES, list(b".,;:?")),
    "non-ASCII": BYTES > 127,
    "white space": SPACE,
    "line breaks": BYTES == 10,
}
MEASURES = (*CLASSES, "size", "words", "word length", "distinct words", "distinct lines")


@dataclass(frozen=True)
class QualityModel:
    """``centre`` and ``spread`` scale the measures; row i of ``pairs`` is feature i's vector."""

    bias: float
    single: np.ndarray
    pairs: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


def _distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct values with their counts, ordered by row."""
    keys, counts = np.unique((rows.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)), return_counts=True)
    return (keys >> np.uint64(40)).astype(np.int64), keys, counts


def features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk of texts: the row, word bucket and share of every distinct word, and the measures."""
    texts, n = len(starts) - 1, np.maximum(1, np.diff(starts) - 1)
    words, bounds = word_hashes(data, starts)
    of_word = np.repeat(np.arange(texts), np.diff(bounds))
    rows, keys, counts = _distinct(of_word, words)
    ends = np.flatnonzero((data == 10) | np.isin(np.arange(len(data)), starts[1:] - 1))
    # A line's value: the sum of its words' hashes, each weighted by its place.
    line_of_word = np.searchsorted(ends, np.flatnonzero(SPACE[data][:-1] & ~SPACE[data][1:]))
    place = np.arange(len(words)) - np.searchsorted(line_of_word, line_of_word)
    filled, first = np.unique(line_of_word, return_index=True)
    lines = np.add.reduceat(words * (2 * place.astype(np.uint64) + np.uint64(1)), first) if len(words) else words
    of_line = np.searchsorted(starts, ends[filled], side="right") - 1
    line_rows, _, _ = _distinct(np.minimum(of_line, texts - 1), lines)
    count = np.diff(bounds)
    measures = [per_text(table[data], starts) / n for table in CLASSES.values()]
    measures += [np.log1p(np.diff(starts) - 1), np.log1p(count), n / np.maximum(1, count)]
    measures += [np.bincount(rows, minlength=texts) / np.maximum(1, count)]
    measures += [np.bincount(line_rows, minlength=texts) / np.maximum(1, np.bincount(np.minimum(of_line, texts - 1), minlength=texts))]
    return rows, (keys % WORDS).astype(np.int64), counts / np.maximum(1, count)[rows], np.stack(measures, axis=1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, starts in text_chunks(batch.column("text")):
            rows, words, shares, measures = features(data, starts)
            cuts = np.searchsorted(rows, np.arange(1, last - first))
            kept = [batch.column(x).slice(first, last - first) for x in ("doc_id", "label")]
            lists = [pa.array([x.tolist() for x in np.split(values, cuts)], pa.list_(kind)) for values, kind in ((words, pa.int32()), (shares, pa.float64()))]
            yield pa.record_batch([*kept, *lists, pa.array(measures.tolist(), pa.list_(pa.float64()))], ["doc_id", "label", "words", "shares", "measures"])


def predict(bias: float, single: np.ndarray, pairs: np.ndarray, rows: np.ndarray, ids: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of n texts from their (row, feature, value) entries, and the sums of vectors."""
    sums = np.stack([np.bincount(rows, pairs[ids, k] * x, n) for k in range(pairs.shape[1])], axis=1)
    squares = np.bincount(rows, (pairs[ids] ** 2).sum(axis=1) * x**2, n)
    return bias + np.bincount(rows, single[ids] * x, n) + ((sums**2).sum(axis=1) - squares) / 2, sums


def train(words: list[np.ndarray], shares: list[np.ndarray], measures: np.ndarray, labels: np.ndarray, size: int = 4, epochs: int = 20, rate: float = 0.05, seed: int = 1) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, weights and vectors by gradient steps on scaled ``measures`` and word shares."""
    rng = np.random.default_rng(seed)
    bias, single, pairs = 0.0, np.zeros(WORDS + len(MEASURES)), rng.normal(0, 0.05, (WORDS + len(MEASURES), size))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(len(words)), max(1, len(words) // 16)):
            n = len(batch)
            rows = np.concatenate([np.repeat(np.arange(n), [len(words[i]) for i in batch]), np.repeat(np.arange(n), len(MEASURES))])
            ids = np.concatenate([*(words[i] for i in batch), np.tile(WORDS + np.arange(len(MEASURES)), n)])
            x = np.concatenate([*(shares[i] for i in batch), measures[batch].ravel()])
            logits, sums = predict(bias, single, pairs, rows, ids, x, n)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[batch]) / n
            pull = error[rows] * x
            touched, place = np.unique(ids, return_inverse=True)
            bias -= step * error.sum()
            single[touched] -= step * (np.bincount(place, pull) + 1e-3 * single[touched])
            for k in range(size):
                pairs[touched, k] -= step * (np.bincount(place, pull * (sums[rows, k] - pairs[ids, k] * x)) + 1e-3 * pairs[touched, k])
    return bias, single, pairs


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class.

    ``docs``: doc_id, text; ``labels``: doc_id, quality. The bias is then moved to
    the share of good documents among all labels. With labels of one class only,
    or none, every score is that share.
    """
    sample, share = labelled_sample(docs, labels, "quality", per_class)
    schema = "doc_id long, label int, words array<int>, shares array<double>, measures array<double>"
    rows = sample.select("doc_id", "label", "text").mapInArrow(_examples, schema).toArrow().sort_by("doc_id")
    truth, log_odds = rows["label"].to_numpy(), float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    if len(set(truth.tolist())) < 2:
        zero = np.zeros(WORDS + len(MEASURES))
        return QualityModel(log_odds, zero, zero[:, None], np.zeros(len(MEASURES)), np.ones(len(MEASURES)))
    measures = np.array(rows["measures"].to_pylist())
    centre, spread = measures.mean(axis=0), measures.std(axis=0) + 1e-6
    lists = ([row.values.to_numpy() for row in rows[name]] for name in ("words", "shares"))
    bias, single, pairs = train(*lists, np.clip((measures - centre) / spread, -5, 5), truth)
    return QualityModel(bias + log_odds - float(np.log(truth.mean() / (1 - truth.mean()))), single, pairs, centre, spread)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "quality") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is of good quality.

    Null and empty texts are scored by their measures alone, as texts of size 0.
    An existing column of the name ``score`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def scores(texts: pd.Series) -> pd.Series:
        model, out = shared.value, [np.empty(0)]
        for first, last, data, starts in text_chunks(pa.Array.from_pandas(texts, type=pa.string())):
            rows, words, shares, measures = features(data, starts)
            n, scaled = last - first, np.clip((measures - model.centre) / model.spread, -5, 5)
            ids = np.concatenate([words, np.tile(WORDS + np.arange(len(MEASURES)), n)])
            rows = np.concatenate([rows, np.repeat(np.arange(n), len(MEASURES))])
            logits, _ = predict(model.bias, model.single, model.pairs, rows, ids, np.concatenate([shares, scaled.ravel()]), n)
            out.append(1 / (1 + np.exp(-np.clip(logits, -500, 500))))
        return pd.Series(np.concatenate(out))

    return df.withColumn(score, scores(F.col(text)))
