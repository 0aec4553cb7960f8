"""Store texts as flat files of token ids that a training job can map into memory.

Each shard holds a run of documents in ascending id order, as three plain arrays:
``.tokens`` (unsigned 16- or 32-bit ids, whichever the vocabulary needs),
``.offsets`` (64-bit places of the documents in it, with the end) and ``.documents``
(64-bit document ids), all little-endian. The manifest adds, by prefix sums over the
shards, how many ids and documents stand before each shard, so a document's place in
the whole corpus is its shard's base plus its offset.

Files get names of their own and count only once the manifest lists them, so what
lost or repeated tasks leave behind is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidings.llm.common import SPACE, open_folder, parallelism, range_bounds

WRITTEN = "shard int, name string, width int, documents long, tokens long"
MANIFEST = f"{WRITTEN}, first_document long, first_token long"
ENCODED = "shard int, doc_id long, tokens binary"
STORED = "doc_id long, start long, n_tokens long, ids_crc32 long, token_ids array<int>"
NO_ID = np.iinfo(np.int64).min
KEPT_SEGMENTS = 500_000
TEXT_BYTES = 8 << 20
READ_TOKENS = 1 << 20

WORD = np.zeros(256, dtype=bool)
WORD[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
POINT = np.zeros(256, dtype=bool)
POINT[[*b".,;:!?"]] = True
# The last two UTF-8 bytes of white space outside ASCII.
WIDE_SPACES = np.array([(a << 8) | b for a, b in [(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0x81, 0x9F), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF)]] + [0x8080 + i for i in range(11)])


def default_tokenizer() -> str:
    """The byte-level tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def segment_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where joined texts can be cut so that their parts are encoded as in the whole.

    A byte-level tokenizer never joins a character to white space after it, nor an
    ASCII letter or digit to a punctuation mark after it. ``starts`` are the places
    of the texts, with the end; they are cuts too.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    space = SPACE[data]
    before = ~space[:-1] & space[1:]
    wide = np.flatnonzero(before & (data[:-1] >= 0x80))
    pairs = (data[np.maximum(wide - 1, 0)].astype(np.int64) << 8) | data[wide]
    before[wide[np.isin(pairs, WIDE_SPACES)]] = False
    cut[1:-1] = before | (WORD[data[:-1]] & POINT[data[1:]])
    cut[starts] = True
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer that looks up the segments it has met and encodes only new ones.

    Workers get the definition alone and keep what they learn for their next tasks.
    """

    def __init__(self, definition):
        self.definition = definition
        self.forget()

    def __reduce__(self):
        return type(self), (self.definition,)

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark's tasks share the cores already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.definition)

    @property
    def width(self) -> int:
        """Bytes of an id in the files."""
        return 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where joined texts can be cut without a change to their ids."""
        return segment_starts(data, starts)

    def ids_of(self, segments: list[str]) -> list[Sequence[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(segments, add_special_tokens=False)]

    def learn(self, new: list[bytes]) -> None:
        found = self.ids_of([x.decode() for x in new])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end. Null texts have none."""
        texts = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
        starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        cuts = self.cuts(data, starts)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        parts = parts.dictionary_encode()
        names = parts.dictionary.to_pylist()
        if len(self.known) > KEPT_SEGMENTS:
            self.forget()
        self.learn([x for x in names if x not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[parts.indices.to_numpy()]
        lengths = self.first[numbers + 1] - self.first[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.first[numbers] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, starts)]


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` after each text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


def blocks(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``most``; a larger row stands alone."""
    ends, first = np.concatenate([[0], np.cumsum(sizes)]), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
        yield first, last
        first = last


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, shards: int | None = None) -> DataFrame:
    """Encode all texts into ``folder``, a new folder; returns the manifest, a row per shard.

    ``docs``: doc_id and text; other columns are ignored. ``tokenizer`` is a local file
    of the tokenizers library with a byte-level model; ``end_id`` follows each document,
    null and empty texts too. Rows without a doc_id come first, repeated ids stand side
    by side, ordered by their ids. There is a shard per shuffle partition unless
    ``shards`` says otherwise. Texts are encoded where they are read, and only their
    ids are shuffled.
    """
    spark = docs.sparkSession
    shards = shards or parallelism(spark)
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    width, shared = encoder.width, spark.sparkContext.broadcast(encoder)
    bounds = range_bounds(docs, "doc_id", shards)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, last in blocks(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), TEXT_BYTES):
                ids, starts = with_end(*shared.value.encode(texts.slice(first, last - first)), end_id)
                content = pa.py_buffer(ids.astype(f"<u{width}"))
                tokens = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((starts * width).astype(np.int32)), content])
                keys = pc.fill_null(batch.column("doc_id").slice(first, last - first), NO_ID).to_numpy()
                yield pa.record_batch([pa.array(np.searchsorted(bounds, keys, side="right").astype(np.int32)), pa.array(keys), tokens], ["shard", "doc_id", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, done, offsets, total = [], None, 0, 0
        for batch in batches:
            if done is None and len(batch):
                shard, name = batch.column("shard")[0].as_py(), f"part-{uuid.uuid4().hex}"
                system, top = open_folder(folder)
                system.create_dir(top, recursive=True)
                out = [system.open_output_stream(f"{top}/{name}.{kind}", compression=None) for kind in ("tokens", "offsets", "documents")]
                done = {"shard": shard, "name": name, "width": width, "documents": 0}
            sizes = pc.binary_length(batch.column("tokens")).to_numpy().astype(np.int64) // width
            offsets = total + np.cumsum(sizes) - sizes
            for value in batch.column("tokens"):
                out[0].write(value.as_buffer())
            total += int(sizes.sum())
            if len(batch):
                out[1].write(offsets.astype("<i8").tobytes())
                out[2].write(batch.column("doc_id").to_numpy().astype("<i8").tobytes())
                done["documents"] += len(batch)
        if done:
            out[1].write(np.array([total], "<i8").tobytes())
            for file in out:
                file.close()
            yield pa.RecordBatch.from_pylist([{**done, "tokens": total}], written)

    written = pa.schema([("shard", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = keyed.mapInArrow(encode, ENCODED).repartitionById(shards, "shard").sortWithinPartitions("doc_id", "tokens")
    encoded.mapInArrow(write, WRITTEN).write.parquet(f"{folder.rstrip('/')}/written")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(of).over(before), F.lit(0)).alias(name) for of, name in (("documents", "first_document"), ("tokens", "first_token"))]
    spark.read.schema(WRITTEN).parquet(f"{folder.rstrip('/')}/written").select("*", *sums).write.parquet(f"{folder.rstrip('/')}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder.rstrip('/')}/manifest")


def open_array(folder: str, name: str, kind: str) -> Callable[[int, int], np.ndarray]:
    """A flat file as a function from a first and last place to the numbers between.

    Files of a mounted folder are mapped into memory; those of an object store are
    read by ranges.
    """
    system, top = open_folder(folder)
    width = np.dtype(kind).itemsize
    if system.type_name == "local":
        whole = np.memmap(f"{top}/{name}", dtype=kind, mode="r") if os.path.getsize(f"{top}/{name}") else np.zeros(0, kind)
        return lambda first, last: whole[first:last]
    file = system.open_input_file(f"{top}/{name}")
    return lambda first, last: np.frombuffer(file.read_at((last - first) * width, first * width), kind)


def read_tokens(spark: SparkSession, folder: str, ids: bool = True) -> DataFrame:
    """One row per stored document: its id, its place in the corpus, its length and its ids.

    ``start`` counts the ids of all documents before it, in ascending id order;
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit numbers. Without
    ``ids`` the column ``token_ids`` is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            tokens = open_array(folder, f"{part['name']}.tokens", f"<u{part['width']}")
            offsets = open_array(folder, f"{part['name']}.offsets", "<i8")(0, part["documents"] + 1)
            keys = open_array(folder, f"{part['name']}.documents", "<i8")(0, part["documents"])
            for first, last in blocks(np.diff(offsets), READ_TOKENS):
                places = offsets[first : last + 1] - offsets[first]
                found = np.ascontiguousarray(tokens(offsets[first], offsets[last]), "<u4")
                sums = [zlib.crc32(found[a:b]) for a, b in zip(places[:-1].tolist(), places[1:].tolist())]
                lists = pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(found.view(np.int32))) if ids else pa.nulls(last - first, pa.list_(pa.int32()))
                own = np.array(keys[first:last])
                columns = [pa.array(own, mask=own == NO_ID), pa.array(part["first_token"] + offsets[first:last]), pa.array(np.diff(places)), pa.array(sums, pa.int64()), lists]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"])

    parts = read_manifest(spark, folder)
    return parts.repartitionById(parallelism(spark), F.col("shard") % parallelism(spark)).mapInArrow(read, STORED)
