"""Encode texts into SentencePiece ids and decode them, by suffix-array matching.

For the segments that a task has not met yet, one suffix array over their joined
text gives the places of every vocabulary piece by binary search. The places are
edges from a piece's start to its end; sorted by end, they are relaxed from left
to right. In a vocabulary of merged pairs each place has exactly one last piece
that the merges produce: the one that its predecessor does not merge into.

The vocabulary is read from a model file and never trained here.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.token_files import Encoder, blocks

BLOCK_BYTES = 1 << 19
MARK = "▁"
POINTS = string.punctuation + "\n"
IS_POINT = np.isin(np.arange(256), list(POINTS.encode()))
# Text that models with any normalisation but the marking of spaces would change.
PROBE = "  ﬁ ①Ａ　e\u0301\t½ \n x  "
NEVER = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """The pieces of a model, their merge order and the pair that each is merged from.

    ``rank`` orders merges, -1 for single characters; ``left`` and ``right`` are the
    parts that a piece's last merge joins. ``pairs`` are all mergeable pairs, as
    ``left * size + right``, and ``merged`` the ranks of what they give.
    """

    model: bytes
    pieces: dict[str, int]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The characters of each piece, padded with 0, and its length and id."""
        names = [name for name in self.pieces if "\0" not in name]
        lengths = np.array([len(name) for name in names])
        spelled = np.zeros((len(names), lengths.max()), np.uint32)
        spelled[np.arange(spelled.shape[1]) < lengths[:, None]] = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32)
        return spelled, lengths, np.array([self.pieces[name] for name in names])

    @cached_property
    def only_marks(self) -> bool:
        """Whether the model prepares texts only by marking spaces and the start."""
        return self.processor.normalize(PROBE) == marked(PROBE)

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def joined(self) -> re.Pattern:
        """Finds characters that some piece joins to a punctuation mark after them."""
        found = {a for name in self.pieces for a, b in zip(name, name[1:]) if b in POINTS and a not in POINTS}
        return re.compile(f"[{re.escape(''.join(sorted(found)))}]" if found else r"(?!)")

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that all ids stand for, joined, and where each id's begin; control pieces have none."""
        model, out = self.processor, []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            out.append(b"" if model.is_control(i) or model.is_unknown(i) else bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(MARK, " ").encode())
        return np.frombuffer(b"".join(out), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in out])])


def marked(text: str) -> str:
    return MARK + text.replace(" ", MARK) if text else ""


def default_model() -> str:
    """The model of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model of merged pairs with byte pieces from a local file."""
    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    size = model.vocab_size()
    usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    names = {model.id_to_piece(i): i for i in usual}
    if not model.is_byte(model.piece_to_id("<0x00>")) or any(MARK in name.lstrip(MARK) for name in names):
        raise ValueError(f"{path}: needs a model with byte pieces, whose pieces do not cross word starts")
    rank, left, right = np.full(size + 1, -1), np.full(size + 1, -1), np.full(size + 1, -1)
    for place, i in enumerate(sorted((i for i in usual if len(model.id_to_piece(i)) > 1), key=lambda i: (-model.get_score(i), i))):
        rank[i] = place
    live = {}
    for name, i in names.items():
        parts = list(name)
        while len(parts) > 1:
            ranks = [rank[names[a + b]] if a + b in names else NEVER for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(ranks)) if len(parts) > 2 else 0
            if ranks[at] == NEVER:
                break
            if len(parts) == 2:
                left[i], right[i] = names.get(parts[0], -1), names.get(parts[1], -1)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 1 and (len(name) == 1 or min(left[i], right[i]) >= 0):
            live[name] = i
    found = sorted((live[name[:k]] * size + live[name[k:]], rank[i]) for name, i in live.items() for k in range(1, len(name)) if name[:k] in live and name[k:] in live)
    pairs, merged = np.array(found, np.int64).reshape(-1, 2).T
    return Vocabulary(content, live, rank, left, right, pairs.copy(), merged.copy())


def stay_apart(words: Vocabulary, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether pieces side by side are what the merges leave of their joined text.

    Goes back through the merges that made the two, the latest first, and asks at
    each step whether the parts then at the border would have merged instead.
    """
    size = len(words.rank) - 1
    apart, todo = np.ones(len(first), bool), np.arange(len(first))
    a, b = first.copy(), second.copy()
    end_a, end_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
    while len(todo):
        keys = a * size + b
        at = np.minimum(np.searchsorted(words.pairs, keys), len(words.pairs) - 1)
        when = np.where(words.pairs[at] == keys, words.merged[at], NEVER)
        crossed = (when < end_a) & (when <= end_b) & (when < NEVER)
        apart[todo[crossed]] = False
        rank_a, rank_b = words.rank[a], words.rank[b]
        go = ~crossed & ((rank_a >= 0) | (rank_b >= 0))
        back_a = rank_a > rank_b
        end_a, end_b = np.where(back_a, rank_a, end_a)[go], np.where(back_a, end_b, rank_b)[go]
        a, b, todo = np.where(back_a, words.right[a], a)[go], np.where(back_a, b, words.left[b])[go], todo[go]
    return apart


def find_pieces(text: str, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of every piece in ``text``: start, length and id.

    Characters are packed into as few 63-bit keys as the longest piece needs;
    suffixes sorted by the keys hold each piece's places in one range.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.unique(codes)
    spelled, lengths, ids = words.table
    inside = np.arange(spelled.shape[1]) < lengths[:, None]
    at = np.minimum(np.searchsorted(letters, spelled), len(letters) - 1)
    usable = ((letters[at] == spelled) | ~inside).all(axis=1)
    at, inside, lengths, ids = at[usable] + 1, inside[usable], lengths[usable], ids[usable]
    bits = int(len(letters) + 1).bit_length()
    per = 63 // bits
    keys = -(-spelled.shape[1] // per)
    dense = np.concatenate([np.searchsorted(letters, codes) + 1, np.zeros(keys * per, np.int64)])
    packed = np.zeros(len(codes) + (keys - 1) * per, np.int64)
    for k in range(per):
        packed = (packed << bits) | dense[k : k + len(packed)]
    suffixes = [packed[k * per : k * per + len(codes)] for k in range(keys)]
    order, ranges = np.lexsort(suffixes[::-1]), []
    for filler in (0, (1 << bits) - 1):
        wanted = [np.zeros(len(ids), np.int64) for _ in range(keys)]
        for k in range(keys * per):
            letter = np.where(inside[:, k], at[:, k], filler) if k < at.shape[1] else filler
            wanted[k // per] = (wanted[k // per] << bits) | letter
        low, high = np.zeros(len(ids), np.int64), np.full(len(ids), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            suffix_at, smaller, same = order[np.minimum(middle, len(order) - 1)], np.zeros(len(ids), bool), np.ones(len(ids), bool)
            for suffix, key in zip(suffixes, wanted):
                smaller |= same & (suffix[suffix_at] < key)
                same &= suffix[suffix_at] == key
            low, high = np.where(open_ & smaller, middle + 1, low), np.where(open_ & ~smaller, middle, high)
        ranges.append(low)
    counts = ranges[1] - ranges[0]
    rows = np.repeat(np.arange(len(ids)), counts)
    starts = order[np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + ranges[0][rows]]
    return starts, lengths[rows], ids[rows]


def encode_segments(words: Vocabulary, segments: list[str]) -> list[bytes]:
    """The ids of each segment, as the bytes of 32-bit numbers."""
    text, unknown = "\0" + "\0".join(segments) + "\0", len(words.rank) - 1
    sizes = np.array([len(x) for x in segments])
    begins = np.cumsum(sizes + 1) - sizes
    owner = np.repeat(begins, sizes + 1)
    starts, lengths, ids = find_pieces(text, words)
    # Characters outside the vocabulary are pieces of their own that never merge.
    missing = np.ones(len(text), bool)
    missing[starts[lengths == 1]] = False
    missing[np.concatenate([[0], begins + sizes])] = False
    lone = np.flatnonzero(missing)
    starts, lengths, ids = np.concatenate([starts, lone]), np.concatenate([lengths, np.ones(len(lone), np.int64)]), np.concatenate([ids, np.full(len(lone), unknown)])
    reach = starts + lengths - owner[starts - 1]
    order = np.argsort(reach, kind="stable")
    starts, lengths, ids, reach = starts[order], lengths[order], ids[order], reach[order]
    last, back = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
    cuts = np.searchsorted(reach, np.arange(1, (reach[-1] if len(reach) else 0) + 2))
    last[begins] = -2
    for a, b in zip(cuts[:-1], cuts[1:]):
        before, piece = last[starts[a:b]], ids[a:b]
        fits = before != -1
        ask = np.flatnonzero((before >= 0) & (before != unknown) & (piece != unknown))
        fits[ask] = stay_apart(words, before[ask], piece[ask])
        ends = (starts[a:b] + lengths[a:b])[fits]
        # A segment's end is the next one's separator, so places of two segments never meet.
        last[ends], back[ends] = piece[fits], lengths[a:b][fits]
    return _walk_back(words, text, begins, begins + sizes, last, back)


def _walk_back(words: Vocabulary, text: str, begins: np.ndarray, ends: np.ndarray, last: np.ndarray, back: np.ndarray) -> list[bytes]:
    """Read the ids of all segments off their last pieces, one step back at a time."""
    at, owner, steps = ends.copy(), np.arange(len(ends)), []
    while len(at := at[open_ := at > begins[owner]]):
        owner = owner[open_]
        if (last[at] < 0).any():
            raise ValueError("a segment has no pieces")
        steps.append((owner, at, last[at]))
        at = at - back[at]
    owner, at, ids = (np.concatenate([step[k] for step in reversed(steps)]) for k in range(3))
    order = np.argsort(owner, kind="stable")
    owner, at, ids = owner[order], at[order], ids[order]
    lone = np.flatnonzero(ids == len(words.rank) - 1)
    spelled = [[words.byte_ids[b] for b in text[k - 1].encode("utf-8", "replace")] for k in at[lone].tolist()]
    times = np.ones(len(ids), np.int64)
    times[lone] = [len(x) for x in spelled]
    every = np.repeat(ids, times).astype(np.int32)
    for start, own in zip((np.cumsum(times) - times)[lone].tolist(), spelled):
        every[start : start + len(own)] = own
    cuts, content = 4 * np.concatenate([[0], np.cumsum(np.bincount(owner, times, len(ends)).astype(np.int64))]), every.tobytes()
    return [content[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


class PieceEncoder(Encoder):
    """Encodes texts that begin with a space; ``definition`` is the vocabulary."""

    def cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Before white space that follows a word, and before a punctuation mark that no piece joins to its neighbour."""
        ends = np.zeros(len(data) + 1, bool)
        point, space = IS_POINT[data], data == 32
        usual = ~(point | space) & (data > 32)
        if self.definition.joined.search(data.tobytes().decode()):
            usual[:] = False
        ends[1:-1] = (~space[:-1] & space[1:]) | (usual[:-1] & point[1:])
        ends[starts] = True
        return np.flatnonzero(ends)

    def ids_of(self, segments: list[str]) -> list[Sequence[int]]:
        found = encode_segments(self.definition, [x.replace(" ", MARK) for x in segments]) if segments else []
        return [memoryview(x).cast("i") for x in found]

    def encode_lists(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Lists of ids, for some texts at a time; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        for first, last in blocks(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
            own = texts.slice(first, last - first)
            if self.definition.only_marks:
                own = pc.if_else(pc.equal(own, ""), "", pc.binary_join_element_wise("", own, " "))
            else:
                own = pa.array([x.replace(MARK, " ") for x in self.definition.processor.normalize(own.to_pylist())], pa.string())
            ids, starts = self.encode(own)
            yield pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))

    def encode_columns(self, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The lists of all columns in order, passed on block by block, so a column's ids are never held whole."""
        for texts in columns:
            yield from self.encode_lists(texts)


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each whole text; null and empty texts have none."""
    shared = df.sparkSession.sparkContext.broadcast(PieceEncoder(vocabulary))

    @F.arrow_udf("array<int>")
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return shared.value.encode_columns(columns)

    return df.withColumn(ids, pieces(F.col(text)))


def decode_texts(words: Vocabulary, column: pa.Array) -> list[str]:
    """The text of each list of ids: the bytes of some rows' ids are gathered together."""
    content, begins = words.spelled
    out = []
    for first in range(0, len(column), 1000):
        rows = column.slice(first, 1000)
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        lengths = begins[ids + 1] - begins[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        joined = content[np.repeat(begins[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = ends[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))])].tolist()
        out += [joined[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
    return out


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for; null ids give an empty text.

    The space that encoding puts before a text is taken off again; bytes that are
    not UTF-8 become replacement characters.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array(decode_texts(shared.value, column), pa.string())

    return df.withColumn(text, texts(F.col(ids)))
