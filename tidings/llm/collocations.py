"""Find the set phrases of each language: words that stand together more often than apart.

Phrases are counted a length at a time. Tasks count into tries of word ids: all
phrases of a language begin in one hash container, and first words with many phrases
burst into containers of their own. When a task holds too many phrases, its largest
subtrees leave as sorted runs, and the runs are merged by prefix.

A phrase can only be frequent if the shorter ones in it are, so each length leaves a
filter for the next: a table of bits of fixed size. Where bits collide, a rare phrase
is counted for nothing and dropped after the merge; counts stay exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.common import LOWER, mix, stored, text_chunks, word_hashes

RUNS = "lang string, prefix string, rest string, n long"
ID_BITS = 21
BURST = 1 << 12
HELD = 1 << 19
RUN_WORDS = 1 << 20
FILTER_BITS = 27
STEP = np.uint64(0x9E3779B97F4A7C15)

BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
BLANK = np.zeros(256, dtype=bool)
BLANK[[*b" \t"]] = True


class PhraseTrie:
    """Counts phrases of one language and of ``length`` words, at most three, in bounded memory."""

    def __init__(self, length: int):
        self.length, self.rest = length, ID_BITS * (length - 1)
        self.clear()

    def clear(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.shared: Counter[int] = Counter()
        self.burst: dict[int, Counter[int]] = {}
        self.due = HELD // 4

    def __len__(self) -> int:
        return len(self.shared) + sum(map(len, self.burst.values()))

    def number(self, words: list[bytes]) -> np.ndarray:
        """Ids of words; a word keeps its id until the trie is cleared."""
        ids = self.ids
        return np.fromiter((ids.setdefault(word, len(ids)) for word in words), np.int64, len(words))

    def add(self, phrases: np.ndarray) -> None:
        """Count packed phrases: the first word's id in the highest bits."""
        first = phrases >> self.rest
        own = np.isin(first, np.fromiter(self.burst, np.int64, len(self.burst)))
        self.shared.update(phrases[~own].tolist())
        phrases = np.sort(phrases[own])
        words, starts = np.unique(phrases >> self.rest, return_index=True)
        for word, part in zip(words.tolist(), np.split(phrases, starts[1:]) if len(words) else []):
            self.burst[word].update(part.tolist())
        if len(self.shared) > self.due:
            self._burst()

    def _burst(self) -> None:
        """Give first words with many phrases in the shared container one of their own."""
        keys = np.fromiter(self.shared, np.int64, len(self.shared))
        words, sizes = np.unique(keys >> self.rest, return_counts=True)
        large = words[sizes > BURST]
        for word in large.tolist():
            self.burst[word] = Counter()
        for key in keys[np.isin(keys >> self.rest, large)].tolist():
            self.burst[key >> self.rest][key] = self.shared.pop(key)
        self.due = max(HELD // 4, 2 * len(self.shared))

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Give up whole subtrees as sorted runs, the largest first, until ``keep`` phrases are left."""
        for word in sorted(self.burst, key=lambda x: -len(self.burst[x])):
            if len(self) <= keep:
                return
            yield self._run(self.burst.pop(word))
        if len(self) > keep:
            yield self._run(self.shared)
            self.shared = Counter()

    @staticmethod
    def _run(counts: Counter[int]) -> tuple[np.ndarray, np.ndarray]:
        keys, numbers = np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
        order = np.argsort(keys)
        return keys[order], numbers[order]

    def spelled(self, keys: np.ndarray, names: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The prefix of each phrase, its first two words, and the rest; ``names`` are the words by id."""
        words = [names.take(pa.array((keys >> (ID_BITS * k)) & ((1 << ID_BITS) - 1))) for k in reversed(range(self.length))]
        prefix = pc.binary_join_element_wise(*words[:2], b" ") if self.length > 1 else words[0]
        return prefix, words[2] if self.length > 2 else pa.array([b""] * len(keys), pa.binary())


def split_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a chunk of lower-cased texts, and the number of the piece that each stands in."""
    breaks = BREAK[data]
    breaks[starts - 1] = True
    inside = ~(breaks | BLANK[data])
    first, after = np.flatnonzero(~inside[:-1] & inside[1:]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    ends = np.concatenate([[0], np.cumsum(after - first)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return words, np.cumsum(breaks)[first]


def _codes(words: list[bytes]) -> np.ndarray:
    data = b" " + b" ".join(words) + b" "
    return word_hashes(np.frombuffer(data, np.uint8), np.array([1, len(data)]))[0]


def _slots(codes: list[np.ndarray], lang: str) -> np.ndarray:
    """Where the filter keeps the bit of each phrase, from the codes of its words."""
    found = np.full(len(codes[0]), _codes([lang.encode().hex().encode() or b"-"])[0])
    for code in codes:
        found = mix(found * STEP + code)
    return (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase, in a table of 16 MB whatever the number of phrases."""

    @F.arrow_udf("long")
    def slot(langs: pa.Array, names: pa.Array) -> pa.Array:
        out = np.zeros(len(names), np.int64)
        kinds = langs.dictionary_encode()
        lengths = pc.add(pc.count_substring(names, " "), 1).to_numpy()
        for place, lang in enumerate(kinds.dictionary.to_pylist()):
            for length in np.unique(lengths):
                rows = np.flatnonzero((kinds.indices.to_numpy() == place) & (lengths == length))
                if len(rows):
                    codes = _codes(names.take(pa.array(rows)).cast(pa.binary()).to_pylist()).reshape(-1, length)
                    out[rows] = _slots(list(codes.T), lang)
        return pa.array(out)

    placed = phrases.select(slot("lang", "phrase").alias("slot"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    found = placed.groupBy(F.expr("shiftright(slot, 6)").alias("place")).agg(bits).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return table


def count_phrases(texts: DataFrame, length: int, within: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n): how often phrases of ``length`` words occur, overlaps included.

    ``texts``: lang and text, without nulls. With ``within``, the filter of phrases one
    word shorter, phrases that hold one outside it are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(within)

    def runs(tries: dict[str, PhraseTrie], keep: int) -> Iterator[pa.RecordBatch]:
        for lang, trie in tries.items():
            names = pa.array(trie.ids, pa.binary())
            for keys, numbers in trie.spill(keep):
                for first in range(0, len(keys), 1 << 17):
                    prefix, rest = trie.spelled(keys[first : first + (1 << 17)], names)
                    own = [pa.repeat(pa.scalar(lang), len(prefix)), prefix.cast(pa.string()), rest.cast(pa.string()), pa.array(numbers[first : first + (1 << 17)])]
                    yield pa.record_batch(own, ["lang", "prefix", "rest", "n"])
            if not keep:
                trie.clear()

    def phrases(trie: PhraseTrie, lang: str, words: pa.Array, piece: np.ndarray) -> np.ndarray:
        """The packed phrases of a run of words that stand in one piece and hold no rare part."""
        words = words.dictionary_encode()
        names, places = words.dictionary.to_pylist(), words.indices.to_numpy()
        kept = piece[: len(piece) - length + 1] == piece[length - 1 :]
        beside = lambda values, size: [values[k : len(values) - size + 1 + k] for k in range(size)]
        if shared.value is not None:
            slots = _slots(beside(_codes(names)[places], length - 1), lang)
            known = (shared.value[slots >> 6] >> (slots & 63)) & 1 == 1
            kept &= known[:-1] & known[1:]
        packed = np.zeros(len(kept), np.int64)
        for ids in beside(trie.number(names)[places], length):
            packed = (packed << ID_BITS) | ids
        return packed[kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                trie = tries.setdefault(lang, PhraseTrie(length))
                for _, _, data, starts in text_chunks(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                    words, piece = split_words(LOWER[data], starts)
                    # Runs overlap, so that each phrase begins in exactly one.
                    for first in range(0, len(words) - length + 1, RUN_WORDS):
                        if len(trie.ids) > HELD:
                            yield from runs({lang: trie}, 0)
                        run = slice(first, first + RUN_WORDS + length - 1)
                        trie.add(phrases(trie, lang, words[run], piece[run]))
                        if sum(map(len, tries.values())) > HELD:
                            yield from runs(tries, HELD // (2 * len(tries)))
        yield from runs(tries, 0)

    merged = texts.mapInArrow(count, RUNS).repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
    return merged.select("lang", F.when(F.col("rest") == "", F.col("prefix")).otherwise(F.concat_ws(" ", "prefix", "rest")).alias("phrase"), "n")


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language (``longest``: 2 or 3).

    ``docs``: lang and text; null texts are empty, a null lang is ``und``, other columns
    are ignored. Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line
    breaks, and into words at spaces and tabs. Of a phrase found ``a`` times, at least
    ``least``, the weakest cut counts: the one with the lowest
    ``1000000 * a * a / (l * r)``, where its parts occur ``l`` and ``r`` times. Phrases
    inside a longer one that makes up ``contained`` per cent of them are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score;
    equal scores are ranked by ``a``, then by phrase. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(count_phrases(texts, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = [words.filter(F.col("n") >= least)]
    for length in range(2, longest + 1):
        found = count_phrases(texts, length, phrase_filter(known[-1].select("lang", "phrase")))
        known.append(stored(found.filter(F.col("n") >= least), f"phrases-{length}"))

    def cut(phrases: DataFrame, length: int, k: int) -> DataFrame:
        """Add how often the first ``k`` words and the others occur, and the cut's score."""
        parts = F.split("phrase", " ")
        sides = {"l": (known[k - 1], F.slice(parts, 1, k)), "r": (known[length - k - 1], F.slice(parts, k + 1, length - k))}
        for name, (counts, part) in sides.items():
            counts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
            phrases = phrases.withColumn("part", F.array_join(part, " ")).join(counts, ["lang", "part"]).drop("part")
        exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r")}
        score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])
        return phrases.select("lang", "phrase", F.struct(score.alias("score"), F.lit(k).alias("k"), "l", "r").alias(f"cut{k}"))

    ranked = None
    for length in range(2, longest + 1):
        phrases = known[length - 1].withColumnRenamed("n", "a")
        scored = phrases
        for k in range(1, length):
            scored = scored.join(cut(phrases, length, k), ["lang", "phrase"])
        weakest = F.least(*(F.col(f"cut{k}") for k in range(1, length))) if length > 2 else F.col("cut1")
        scored = scored.select("lang", "phrase", "a", weakest.alias("cut"))
        if length < longest:
            scored = _outside(scored, known[length:], length, contained)
        ranked = scored if ranked is None else ranked.unionByName(scored)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def _outside(phrases: DataFrame, longer: list[DataFrame], length: int, contained: int) -> DataFrame:
    """Leave out phrases that a longer one makes up to ``contained`` per cent."""
    inner = None
    for more, counts in enumerate(longer, 1):
        parts = F.split("phrase", " ")
        own = counts.select("lang", "n", F.explode(F.array(*(F.array_join(F.slice(parts, k + 1, length), " ") for k in range(more + 1)))).alias("phrase"))
        inner = own if inner is None else inner.unionByName(own)
    held = inner.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    return phrases.join(held, ["lang", "phrase"], "left").filter(100 * F.coalesce("most", F.lit(0)) < contained * F.col("a")).drop("most")
