"""Helpers shared by the text operators: stored tables, sampling, word hashing.

Texts are handled inside tasks as one byte array per chunk of rows, so numpy
works on whole chunks and memory stays bounded by the chunk, not the batch.
White space is ``\\x20`` and ``\\x09`` to ``\\x0D``; all of it is ASCII, so
splitting the UTF-8 bytes gives the same words as splitting the characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import new_work_dir

CHUNK_BYTES = 2 << 20
# For work that holds many arrays of a chunk's length at once.
SMALL_CHUNK_BYTES = 1 << 18
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    The files cut the lineage: if an executor is lost later, its tasks read them
    again instead of repeating what made them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it, for files that Spark has no format for.

    Paths without a scheme and ``file:`` are local or mounted, as is ``dbfs:``;
    ``s3a:`` and ``s3n:`` are S3. What ``pyarrow.fs`` knows besides (``gs``, ``hdfs``,
    ``abfs``) works as it is; other schemes are an error.
    """
    scheme, colon, rest = path.rstrip("/").partition(":")
    if not colon or "/" in scheme or scheme in ("file", "dbfs"):
        mounted = "/" + rest.lstrip("/") if colon and "/" not in scheme else path.rstrip("/")
        return fs.LocalFileSystem(), f"/dbfs{mounted}" if scheme == "dbfs" else mounted
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows whose keys have the smallest hashes.

    Each key is as likely as any other, and the choice does not depend on how
    the rows are partitioned.
    """
    return df.orderBy(F.xxhash64(key), key).limit(rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, float]:
    """Texts of at most ``per_class`` documents of each label, and the share of label 1.

    ``docs`` has doc_id and text, ``labels`` doc_id and a 0/1 column; the share is
    counted over all labels. Only ids, at most ``2 * per_class``, are chosen and
    sent to the scan of the texts. An id that repeats gives one document.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = [spread_sample(known.filter(F.col("label") == value).distinct(), "doc_id", per_class) for value in (0, 1)]
    ids = chosen[0].unionByName(chosen[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
    return found, counts.get(1, 0) / max(1, sum(counts.values()))


def range_bounds(df: DataFrame, key: str, parts: int, per_part: int = 32) -> np.ndarray:
    """At most ``parts - 1`` values of a long key that cut it into even ranges.

    Taken from a hash sample of ``parts * per_part`` keys, so the same rows give
    the same bounds whatever their partitioning.
    """
    keys = spread_sample(df.select(key).filter(F.col(key).isNotNull()), key, parts * per_part)
    found = np.array(sorted(row[0] for row in keys.collect()), dtype=np.int64)
    if not len(found):
        return found
    return np.unique(found[np.arange(1, parts) * len(found) // parts])


def range_number(key: str, bounds: np.ndarray) -> Column:
    """The number of the range that a long key falls in; null keys fall in the first."""

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(), side="right").astype(np.int32))

    return number(F.coalesce(F.col(key).cast("long"), F.lit(np.iinfo(np.int64).min)))


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields the first row, the row after the last, the UTF-8 bytes with one space
    before the first text and after each, and where each text starts (with the
    start that a next text would have). Null texts are empty.
    """
    lengths = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))])
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(lengths, lengths[first] + size, side="right")) - 1)
        texts = pc.fill_null(column.slice(first, last - first), "").cast(pa.large_string())
        data = b" " + b" ".join(pc.cast(texts, pa.large_binary()).to_pylist()) + b" "
        starts = 1 + lengths[first : last + 1] - lengths[first] + np.arange(last - first + 1)
        yield first, last, np.frombuffer(data, np.uint8), starts.astype(np.int64)
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; kept for the next chunk."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(n + n // 16, base, dtype=np.uint64)
        steps[:1] = 1
        kept = _powers[base] = np.multiply.accumulate(steps)
    return kept[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a chunk, and where each text's words start.

    A word's hash is its polynomial over the bytes: the sum over the chunk's
    powers, brought back to the word's own start by the inverse base.
    """
    space = SPACE[data]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    values = BYTE_VALUES[data]
    values *= powers(BASE, len(data))
    values[space] = 0
    sums = np.add.reduceat(values, first)
    return mix(sums * powers(INVERSE, len(data))[first]), np.searchsorted(first, starts)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's run; empty runs give 0."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
