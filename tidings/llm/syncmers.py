"""Document fingerprints from closed syncmers.

A run of ``K`` characters is an anchor if the smallest hash among its inner runs
of ``S`` characters stands at its first or last place. Whether it is one depends
on its own characters only, so equal passages have equal anchors wherever they
stand, and anchors can be matched by position. A fingerprint keeps, in each of
``BINS`` classes of anchors, the anchor with the smallest hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import mix, parallelism, range_bounds, range_number

K, S = 20, 8
BINS = 128
EMPTY = 0xFFFF


def _runs(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` characters, built from runs of doubling length."""
    total, power, size, out, done = codes, np.uint64(0x9E3779B97F4A7C15), 1, None, 0
    with np.errstate(over="ignore"):
        scale = np.uint64(1)
        while True:
            if length & size:
                out = total[: len(codes) - length + 1] if out is None else out + scale * total[done : done + len(codes) - length + 1]
                scale, done = scale * power, done + size
            size *= 2
            if size > length:
                return mix(out)
            total = total[: len(total) - size // 2] + power * total[size // 2 :]
            power = power * power


def anchors(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of a text's closed syncmers, by position.

    A text of fewer than ``k`` characters is one anchor; an empty one has none. Where no
    run of ``k`` is a closed syncmer, as in some short texts, the one with the least hash stands in.
    """
    codes = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    if len(codes) < k:
        return np.zeros(min(1, len(codes)), np.int64), _runs(codes, len(codes)) if len(codes) else codes
    inner, width = _runs(codes, s), k - s + 1
    least, size = inner, 1
    while size < width:
        jump = min(size, width - size)
        least, size = np.minimum(least[: len(least) - jump], least[jump:]), size + jump
    at, whole = np.flatnonzero((inner[: len(least)] == least) | (inner[width - 1 :] == least)), _runs(codes, k)
    if not len(at):
        at = np.array([np.argmin(whole)])
    return at, whole[at]


def fingerprint(text: str) -> np.ndarray:
    """``BINS`` numbers of 16 bits: per class of anchors the smallest one, or ``EMPTY``."""
    hashes = anchors(text)[1]
    least = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(least, (hashes % np.uint64(BINS)).astype(np.int64), hashes >> np.uint64(8))
    return np.where(least == np.iinfo(np.uint64).max, EMPTY, (mix(least) % np.uint64(EMPTY))).astype(">u2")


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of common anchors: equal classes among those that either has.

    Two texts without anchors are alike (1.0).
    """
    known = (left != EMPTY) | (right != EMPTY)
    return float((left == right)[known].mean()) if known.any() else 1.0


def with_next(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) rows into id ranges so that each stands before its next one.

    A partition holds one or more ranges, by falling doc_id, null ids last, equal
    ids by falling text. The column ``extra`` marks a copy of the first row of the
    range that follows (after the last: the first), placed at a range's end; the
    rows of range edges are found by aggregation, one per range.
    """
    parts = 4 * parallelism(docs.sparkSession)
    ranged = docs.select("doc_id", "text").withColumn("part", range_number("doc_id", range_bounds(docs, "doc_id", parts)))
    tops = ranged.groupBy("part").agg(F.max(F.struct("doc_id", F.xxhash64("text").alias("mark"))).alias("top")).collect()
    order = sorted(tops, key=lambda row: -row["part"])
    edges = [(after["part"], before["part"]) for before, after in zip(order, order[1:] + order[:1])]
    if not edges:
        return ranged.withColumn("extra", F.lit(False)).withColumn("mark", F.lit(0).cast("long"))
    marks = {row["part"]: row["top"] for row in tops}
    heads = docs.sparkSession.createDataFrame([(marks[a]["doc_id"], marks[a]["mark"], b) for a, b in edges], "head_id long, head_mark long, part int")
    texts = docs.select("doc_id", "text").withColumn("mark", F.xxhash64("text"))
    copies = texts.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("mark") == F.col("head_mark")))
    copies = copies.dropDuplicates(["part"]).select("doc_id", "text", "part", "mark", F.lit(True).alias("extra"))
    every = ranged.select("doc_id", "text", "part", F.xxhash64("text").alias("mark"), F.lit(False).alias("extra")).unionByName(copies)
    return every.repartition(parallelism(docs.sparkSession), "part").sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), F.desc("mark"))


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare with the next document.

    ``docs``: doc_id, text. Null texts are empty. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited and
    near_next. Repeated rows each count as documents; a single document is its
    own next one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, extra, part in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "extra", "part"))):
                text = text or ""
                print_ = fingerprint(text)
                if held is not None and held[3] == part:
                    changed = edited(held[1], text)
                    other = fingerprint(changed)
                    out.append((held[0], len(held[1]), hashlib.sha256(changed.encode()).hexdigest(), held[2].tobytes().hex(), other.tobytes().hex(), likeness(held[2], other), likeness(held[2], print_)))
                held = None if extra else (doc_id, text, print_, part)
            yield pa.RecordBatch.from_pylist([dict(zip(kinds.names, row)) for row in out], kinds)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    kinds = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind]) for name, kind in map(str.split, schema.split(", "))])
    return with_next(docs).mapInArrow(pairs, schema)
