"""Rearrange texts so that a model learns to fill in a missing middle.

A text is a run of units: a word with the white space before it, or white space at
the end. Two ranks cut it into prefix, middle and suffix. The places of the ranks are
found with indexable skip lists, one per text: the base lane links all units, express
lanes every fourth or so of the lane below, and each link carries how many units and
how many code points it passes. A search goes down from the top lane and adds up
widths until it stands exactly at its rank.

Lanes are arrays, and the texts of a chunk are built and searched together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import SPACE, mix, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MADE = "text string, form string, units long, prefix_chars long, middle_chars long"


@dataclass
class Lane:
    """The nodes of a lane in order; ``units`` and ``points`` are the widths of the links to the next.

    ``below`` is each node's place in the lane below, ``last`` marks a text's last node,
    whose link has nowhere to go.
    """

    below: np.ndarray
    units: np.ndarray
    points: np.ndarray
    last: np.ndarray


def build_lanes(points: np.ndarray, counts: np.ndarray) -> tuple[list[Lane], np.ndarray]:
    """Skip lists over units of ``points`` code points; text i has the next ``counts[i]`` of them.

    Returns the lanes from the base up, and the places of the texts' heads in the top
    lane. A head stands before its text's first unit and is in every lane. Heights are
    drawn by a hash of the unit's place, so the same chunk gives the same lists.
    """
    heads = np.cumsum(counts + 1) - counts - 1
    size = int((counts + 1).sum())
    widths = np.zeros(size, np.int64)
    is_head = np.zeros(size, bool)
    is_head[heads] = True
    # A link's width is that of the unit it leads to.
    widths[np.flatnonzero(~is_head) - 1] = points
    last = np.append(is_head[1:], True)
    lanes = [Lane(np.arange(size), np.where(last, 0, 1), widths, last)]
    draws = mix(np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    while not is_head.all():
        kept = np.flatnonzero(is_head | (draws & np.uint64(3) == 0))
        under, is_head, draws = lanes[-1], is_head[kept], draws[kept] >> np.uint64(2)
        last = np.append(is_head[1:], True)
        lanes.append(Lane(kept, np.add.reduceat(under.units, kept), np.add.reduceat(under.points, kept), last))
    return lanes, np.flatnonzero(is_head)


def find_ranks(lanes: list[Lane], heads: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The code points before rank ``ranks[i]`` of the text whose head is ``heads[i]``."""
    at, left, passed = heads.copy(), ranks.astype(np.int64), np.zeros(len(ranks), np.int64)
    for lane in reversed(lanes):
        todo = np.arange(len(at))
        while len(todo := todo[~lane.last[at[todo]] & (lane.units[at[todo]] <= left[todo])]):
            left[todo] -= lane.units[at[todo]]
            passed[todo] += lane.points[at[todo]]
            at[todo] += 1
        at = lane.below[at]
    return passed


def unit_widths(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all units of a chunk of texts, and how many units each text has."""
    space = SPACE[data]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ~space[:-1] & space[1:]
    first, after = starts[:-1], starts[1:] - 1
    # White space that no word follows is a unit too.
    ends[after[(after > first) & space[after - 1]]] = True
    places = np.flatnonzero(ends)
    counts = np.diff(np.searchsorted(places, np.append(first, len(data) + 1), side="right"))
    letters = np.cumsum((data & 0xC0) != 0x80)
    begins = np.concatenate([[0], places[:-1]])
    filled = counts > 0
    begins[(np.cumsum(counts) - counts)[filled]] = first[filled]
    return letters[places - 1] - letters[begins - 1], counts


def _draw(seed: int, key: str, number: int) -> Column:
    """The ``number``-th 32-bit number of a row, from the SHA-256 of the seed and the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, key: str = "doc_id", text: str = "text", made: str = "made") -> DataFrame:
    """Add the struct ``made``: the rearranged text, its form, its units and the parts' code points.

    ``percent`` of the texts are rearranged, of these ``suffix_first`` in a hundred as
    suffix, prefix, middle (form ``spm``), the others as prefix, suffix, middle
    (``psm``); a marker precedes each part. The rest stay ``plain``, as do empty texts
    and those that hold a marker; null texts are empty. All draws depend on ``seed`` and the
    row's ``key`` alone; rows that repeat get the same result. A column named ``made`` is replaced,
    all others stay.
    """

    @F.arrow_udf(MADE)
    def arrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        draws = [x.to_numpy(zero_copy_only=False) for x in (a, b, c, d)]
        rows = []
        for first, last, data, starts in text_chunks(texts):
            points, counts = unit_widths(data, starts)
            lanes, heads = build_lanes(points, counts)
            cuts = np.sort([x[first:last] % (counts + 1) for x in draws[:2]], axis=0)
            low, high = (find_ranks(lanes, heads, cut).tolist() for cut in cuts)
            chosen, form = draws[2][first:last] % 100 < percent, draws[3][first:last] % 100 < suffix_first
            for own, units, i, j, rearranged, spm in zip(texts.slice(first, last - first).to_pylist(), counts.tolist(), low, high, chosen.tolist(), form.tolist()):
                own = own or ""
                if not own or not rearranged or any(x in own for x in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((own, "plain", units, None, None))
                    continue
                before, after = PREFIX + own[:i], SUFFIX + own[j:]
                rows.append(((after + before if spm else before + after) + MIDDLE + own[i:j], "spm" if spm else "psm", units, i, j - i))
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], [x.split()[0] for x in MADE.split(", ")])

    return docs.withColumn(made, arrange(F.col(text), *(_draw(seed, key, i) for i in range(4))))


def restore(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    piece = lambda whole, marker, number: F.split_part(whole, F.lit(marker), F.lit(number))
    head, middle = piece(text, MIDDLE, 1), piece(text, MIDDLE, 2)
    psm = F.concat(piece(piece(head, SUFFIX, 1), PREFIX, 2), middle, piece(head, SUFFIX, 2))
    spm = F.concat(piece(head, PREFIX, 2), middle, piece(piece(head, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
