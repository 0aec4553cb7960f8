"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Two similar sets, each sorted by one order of all n-grams, share some of their
first ones: at least ``l`` of a prefix that is ``l - 1`` longer than the shortest
possible. Each document chooses its own ``l``: a longer prefix reads more of the
n-grams' lists but leaves fewer candidates to compare. What two prefixes share, and
what can follow the end of the earlier one, bounds what the sets share; candidates
that can still be similar are compared text by text.

Equal sets are joined by key first. Near copies are then compared with one central
document each, and with each other only by how they differ from it (``star_links``),
so a group does not cost its square. Pairs without a common centre that are still
apart are compared by their texts; no two linked documents stay apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.common import LOWER, SMALL_CHUNK_BYTES, mix, stored, text_chunks, word_hashes

BUCKETS = 1 << 18
LONGEST = 8
COMPARISON = 10.0
SPREAD = 1000
# Sets that share n-grams with a centre of so many others are compared with it even if they cannot link to it.
CROWD = 20
# A table of two longs per row is sent to all executors up to this many rows (some 80 MB there).
SENT_ROWS = 2_000_000


def ngram_sets(data: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct n-gram hashes; a shorter text is one n-gram."""
    hashes, bounds = word_hashes(LOWER[data], starts)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(runs)]
    runs, sets = mix(runs), []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(runs[a : b - words + 1]))
        else:
            # Words weighted by odd numbers of their place, apart from runs of full length.
            place = 2 * np.arange(b - a, dtype=np.uint64) + np.uint64(3)
            sets.append(mix((mix(hashes[a:b]) * place).sum(keepdims=True) + np.uint64(b - a)) if b > a else hashes[:0])
    return sets


def set_key(own: np.ndarray) -> int | None:
    """A 64-bit hash of a sorted set, None for an empty one."""
    if not len(own):
        return None
    place = np.arange(1, len(own) + 1, dtype=np.uint64)
    return int(mix(mix(own + place * np.uint64(0xD6E8FEB86659FD93)).sum(keepdims=True)).view(np.int64)[0])


def ngram_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the n-grams of each of ``BUCKETS`` hash buckets occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, starts in text_chunks(batch.column("text"), SMALL_CHUNK_BYTES):
                total += np.bincount((np.concatenate(ngram_sets(data, starts, words)) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def prefix_length(counts: np.ndarray, overlap: int) -> int:
    """The ``l`` with the least estimated cost for a set with these sorted n-gram counts.

    At most (sum of the prefix's counts) / l documents share l of its n-grams;
    comparing one costs ``COMPARISON`` times as much as reading a list entry.
    """
    most = min(LONGEST, overlap)
    shortest = len(counts) - overlap
    sums, tries = np.cumsum(counts[: shortest + most])[shortest:], np.arange(1, most + 1)
    return int(tries[np.argmin(sums * (1 + COMPARISON / tries))])


def prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, prefix): ``node`` is a hash of the whole set, null if empty."""
    counts = ngram_counts(docs, words)
    shared = docs.sparkSession.sparkContext.broadcast(np.maximum(1, counts - counts.mean()).astype(np.float32))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for first, last, data, starts in text_chunks(batch.column("text"), SMALL_CHUNK_BYTES):
                sizes, nodes, chosen = [], [], []
                for own in ngram_sets(data, starts, words):
                    often = counts[(own % np.uint64(BUCKETS)).astype(np.int64)]
                    order = np.lexsort([own, often])
                    overlap = -(-percent * len(own) // 100)
                    least = prefix_length(often[order], overlap) if len(own) else 0
                    sizes.append(len(own))
                    nodes.append(set_key(own))
                    chosen.append(own[order[: len(own) - overlap + least]].view(np.int64))
                ids = batch.column("doc_id").slice(first, last - first)
                columns = [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(chosen, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "node", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(choose, "doc_id long, n_shingles long, node long, prefix array<long>")


def join_spread(many: DataFrame, few: DataFrame, key: str, rows: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` when one key may hold a large part of ``many``.

    ``few`` has each key once, with the number of its ``rows`` in ``many``; a key's
    row is repeated for every ``SPREAD`` of them, so no task gets a whole hot key.
    """
    parts = F.floor(F.col(rows) / SPREAD).cast("int")
    hot = many.join(F.broadcast(few.filter(parts > 0).select(key, parts.alias("__parts")).orderBy(F.desc("__parts")).limit(10_000)), key, "left")
    dealt = hot.withColumn("__part", F.pmod(F.xxhash64(*many.columns), 1 + F.coalesce("__parts", F.lit(0))).cast("int")).drop("__parts")
    return dealt.join(few.withColumn("__part", F.explode(F.sequence(F.lit(0), parts))).drop(rows), [key, "__part"], how).drop("__part")


def texts_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, text) for ``nodes`` (doc_id, node), one row each.

    If ids repeat with other texts, this finds the text that the node stands for.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(len(batch), bool)
            wanted = batch.column("node").to_numpy()
            for first, last, data, starts in text_chunks(batch.column("text"), SMALL_CHUNK_BYTES):
                kept[first:last] = [node == set_key(x) for node, x in zip(wanted[first:last], ngram_sets(data, starts, words))]
            yield batch.filter(pa.array(kept))

    # Few texts are wanted as a rule; a small list of them saves shuffling all others.
    wanted = stored(nodes.select("doc_id", "node"), "ngram-wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_ROWS else wanted
    found = docs.select("doc_id", "text").join(wanted, "doc_id").select("node", "text")
    return found.mapInArrow(match, "node long, text string").dropDuplicates(["node"])


def compare(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Whether the whole texts of each (a, b) pair of nodes are ``linked``, and their ``edits``.

    Edits are the n-grams that only one of the two has. Pairs that are not ``likely``
    to link are left out if they have more edits than common n-grams. Each ``a`` may
    have many pairs, as may each ``b``.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part, linked, edits, kept = batch.slice(i, 256), [], [], []
                sides = [[x for _, _, data, starts in text_chunks(part.column(name), SMALL_CHUNK_BYTES) for x in ngram_sets(data, starts, words)] for name in ("text_a", "text_b")]
                for a, b, likely in zip(*sides, part.column("likely").to_pylist()):
                    own, both = np.setxor1d(a, b, assume_unique=True).view(np.int64), len(a) + len(b)
                    kept.append(likely or 3 * len(own) <= both)
                    edits.append(own if kept[-1] else own[:0])
                    linked.append(may_link(len(own), both, percent))
                columns = [part.column("a"), part.column("b"), pa.array(linked, pa.bool_()), pa.array(edits, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, ["a", "b", "linked", "edits"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    texts = stored(texts_of(docs, sets.select("doc_id", "node").join(both, "node"), words), "ngram-texts")
    sided = pairs.select("a", "b", "likely").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    uses = pairs.groupBy("b").agg(F.count("*").alias("uses"))
    centres = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")).join(uses, "b")
    sided = join_spread(sided, centres, "b", "uses").select("a", "b", "likely", "text_a", "text_b")
    return sided.mapInArrow(check, "a long, b long, linked boolean, edits array<long>")


def may_link(edits, both, percent: int):
    """Whether two sets with ``both`` members in sum, ``edits`` of them not shared, are similar enough."""
    return edits * (100 + percent) <= both * (100 - percent)


def size_band(n: Column, percent: int) -> Column:
    """One of 64 bits for a set's size; similar sets have the same or neighbouring ones, the last beside the first."""
    width = math.log(100 / percent) * 1.001 + 1e-6
    place = F.pmod(F.floor(F.log(n) / width), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def beside(bands: Column) -> Column:
    """The neighbours of all bits that are set."""
    up = F.shiftleft(bands, 1).bitwiseOR(F.shiftrightunsigned(bands, 63))
    return up.bitwiseOR(F.shiftrightunsigned(bands, 1).bitwiseOR(F.shiftleft(bands, 63)))


def star_links(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that connect all similar sets compared with the same centre.

    Sets are told apart by their edits against what most sets of the star hold. If
    two sets share no edit, their difference is the sum of their edits, so each of
    them links to the set with the least ``excess`` or to none. Only sets beyond its
    reach are joined with others, on the rare edits that a link would need to share.
    """
    scale = 2 * (100 + percent)
    own = compared.select(F.col("a").alias("node"), F.col("b").alias("centre"), "edits")
    centres = compared.select(F.col("b").alias("node"), F.col("b").alias("centre"), F.array().cast("array<long>").alias("edits"))
    members = own.unionByName(centres.dropDuplicates(["node"]))
    sizes = members.groupBy("centre").agg(F.count("*").alias("members"))
    usual = members.select("centre", F.explode("edits").alias("edit")).groupBy("centre", "edit").agg(F.count("*").alias("n"))
    usual = usual.join(sizes, "centre").filter("2 * n > members").groupBy("centre").agg(F.collect_list("edit").alias("usual"))
    usual = sizes.join(usual, "centre", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
    members = join_spread(members.join(sets.select("node", "n"), "node"), usual, "centre", "members")
    members = members.withColumn("edits", F.array_union(F.array_except("edits", "usual"), F.array_except("usual", "edits"))).drop("usual")
    members = stored(members.withColumn("excess", F.size("edits") * (100 + percent) - F.col("n") * (100 - percent)), "ngram-edits")

    least = members.groupBy("centre").agg(F.min(F.struct("excess", "node")).alias("least"), F.count("*").alias("members"))
    placed = join_spread(members, least, "centre", "members").withColumn("far", F.col("excess") + F.col("least.excess") > 0)
    placed = stored(placed, "ngram-edits")
    near = placed.filter("NOT far").select(F.col("node").alias("a"), F.col("least.node").alias("b"))

    beyond = placed.groupBy("centre").agg(F.min(F.when(F.col("far"), F.col("excess"))).alias("nearest"), F.any_value("least.excess").alias("lowest"), F.count("*").alias("members"))
    beyond = beyond.filter("nearest IS NOT NULL")
    listed = join_spread(placed.drop("least", "n"), beyond, "centre", "members")
    listed = listed.select("node", "far", "excess", "nearest", "lowest", F.size("edits").alias("size"), F.explode("edits").alias("edit"), "centre")
    listed = stored(listed.withColumn("token", F.xxhash64("centre", "edit")).drop("edit"), "ngram-edit-lists")
    often = listed.groupBy("token").agg(F.count("*").alias("rows"))
    listed = join_spread(listed, often.withColumn("often", F.col("rows")), "token", "rows")
    # A link's first shared edit has enough others behind it in both sets.
    order = Window.partitionBy("centre", "node").orderBy("often", "token")
    listed = listed.withColumn("left", F.col("size") - F.row_number().over(order) + 1)
    partner = F.when(F.col("far"), F.col("lowest")).otherwise(F.col("nearest"))
    listed = listed.filter((F.col("often") > 1) & (F.col("left") * scale >= F.col("excess") + partner))
    listed = stored(listed.select("token", "centre", "node", "far", "excess", "left"), "ngram-edit-lists")
    other = listed.select("token", *(F.col(x).alias(f"{x}_b") for x in ("node", "far", "excess", "left")))
    pairs = listed.filter("far").join(other, "token").filter("node <> node_b AND (NOT far_b OR node > node_b)")
    pairs = pairs.filter(F.least("left", "left_b") * scale >= F.col("excess") + F.col("excess_b"))
    pairs = pairs.select("centre", F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(members.select("centre", F.col("node").alias(side), F.col("edits").alias(f"edits_{side}"), F.col("excess").alias(f"excess_{side}")), ["centre", side])
    shared = F.size(F.array_intersect("edits_a", "edits_b"))
    return near.unionByName(pairs.filter(shared * scale >= F.col("excess_a") + F.col("excess_b")).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that links lead to, for every node but the roots.

    Each round ties the larger neighbours of every node, then the smaller ones, to
    its smallest neighbour, until all of a component hang on one node.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The row with the smallest doc_id of each group of ``near_duplicates``, once.

    Texts of different groups stay even if they share an id. Rows without id all stay.
    """

    @F.arrow_udf("long")
    def key(texts: pa.Array) -> pa.Array:
        return pa.array([set_key(x) for _, _, data, starts in text_chunks(texts, SMALL_CHUNK_BYTES) for x in ngram_sets(data, starts, words)], pa.int64())

    chosen = grouped(docs, words, percent).filter("first AND doc_id IS NOT NULL").select("doc_id", "node").distinct()
    repeated = docs.groupBy("doc_id").agg((F.count("*") > 1).alias("__repeated"))
    chosen = stored(chosen.withColumnRenamed("node", "__node").join(repeated, "doc_id"), "ngram-chosen")
    named = docs.join(chosen, "doc_id")
    kept = named.filter("NOT __repeated").select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))
    if chosen.filter("__repeated").isEmpty():
        return kept
    # An id's rows are told apart by their sets; of rows with one set, the same one stays in every run.
    row = F.struct(*docs.columns)
    several = named.filter("__repeated").withColumn("__key", key("text")).filter("__key <=> __node")
    several = several.groupBy("doc_id", "__node").agg(F.min_by(row, F.struct(F.xxhash64("text"), F.to_json(row))).alias("row"))
    return kept.unionByName(several.select("row.*"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between sets of ``words``-word n-grams.

    ``docs``: doc_id, text. Words are runs without ASCII white space, A to Z in
    lower case. Documents link if 100 * common >= ``percent`` * all n-grams of the
    two; a text of fewer words is one n-gram. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to. Null and blank texts have
    no n-grams and stand alone. Repeated rows are returned as often as they come.
    """
    return grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with each row's ``node``, and whether it is the ``first`` of its group."""
    rows = stored(prefixes(docs, words, percent), "ngram-prefixes")
    sets = rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.any_value("n_shingles").alias("n"), F.any_value("prefix").alias("prefix")
    )
    sets = stored(sets, "ngram-sets")
    # An n-gram matters to a set only if another set of similar size lists it too.
    listed = sets.select("node", size_band(F.col("n"), percent).alias("band"), F.posexplode("prefix").alias("place", "token"))
    common = listed.groupBy("token").agg(F.count("*").alias("uses"), F.bit_or("band").alias("bands")).filter("uses > 1")
    crowded = F.bit_count("bands") < F.col("uses")
    common = stored(common.filter(crowded | (F.col("bands").bitwiseAND(beside(F.col("bands"))) != 0)), "ngram-common")
    shared = join_spread(listed, common.withColumn("often", F.col("uses")).withColumn("crowded", crowded), "token", "uses")
    shared = shared.filter(F.col("crowded") | (F.col("band").bitwiseAND(beside(F.col("bands"))) != 0))
    shared = stored(shared.select("node", "place", "token", "often"), "ngram-lists")
    # Up to an n-gram in both prefixes, two sets share only n-grams that both prefixes list:
    # at most ``found``. At most ``rest`` follow it. Rows that rule out every partner go.
    own = Window.partitionBy("node")
    weighted = shared.join(sets.select("node", "n", (F.col("n") - F.size("prefix")).alias("tail")), "node").select(
        "node", "token", "n", "tail", (F.col("n") - F.col("place") - 1).alias("rest"),
        F.row_number().over(own.orderBy("place")).alias("found"), (F.sum(F.log("often")).over(own) / F.col("n")).alias("weight"),
    )
    weighted = stored(weighted.filter((F.col("found") + F.col("rest")) * 100 >= F.col("n") * percent), "ngram-lists")
    centres = weighted.groupBy("token").agg(F.max(F.struct("weight", "node", "n")).alias("top"), F.count("*").alias("uses")).select("token", F.col("top.node").alias("b"), F.col("top.n").alias("n_b"), "uses")
    stars = join_spread(weighted.select("token", F.col("node").alias("a"), F.col("n").alias("n_a")), centres, "token", "uses")
    stars = stars.filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent).filter("a <> b")
    stars = stored(stars.groupBy("a", "b").agg(F.count("*").alias("n")), "ngram-stars")
    # Each set is compared with the centre that most others share of those that its prefix allows a link to, and with that
    # of a large group, if it shares n-grams with one: so its outliers need not meet the whole group.
    uses = stars.groupBy("b").agg(F.count("*").alias("uses"))
    prefix = lambda side: sets.select(F.col("node").alias(side), F.col("prefix").alias(f"prefix_{side}"), F.col("n").alias(f"n_{side}"))
    stars = join_spread(stars.select("a", "b"), uses.withColumn("popular", F.col("uses")).join(prefix("b"), "b"), "b", "uses").join(prefix("a"), "a")
    both = F.col("n_a") + F.col("n_b")
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + F.greatest(F.col("n_a") - F.size("prefix_a"), F.col("n_b") - F.size("prefix_b"))
    most = F.least(most, "n_a", "n_b")
    stars = stars.withColumn("likely", may_link(both - 2 * most, both, percent)).filter(F.col("likely") | (F.col("popular") > CROWD))
    choice = F.struct("popular", "b", "likely")
    chosen = F.array(F.max(F.when(F.col("likely"), choice)), F.max(F.when(F.col("popular") > CROWD, choice)))
    best = stars.groupBy("a").agg(F.array_distinct(F.array_compact(chosen)).alias("best")).select("a", F.explode("best").alias("best"))
    best = stored(best.select("a", "best.*"), "ngram-centres")
    compared = stored(compare(docs, sets, best, words, percent), "ngram-compared")
    links = stored(compared.filter("linked").select("a", "b").unionByName(star_links(compared, sets, percent)), "ngram-links")
    roots = components(links)

    # What is still apart: per token, rows outside its largest component meet all others but those of their star.
    placed = weighted.drop("weight").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    centres = compared.select("a", "b").join(best, ["a", "b"]).groupBy(F.col("a").alias("node")).agg(F.max_by("b", F.struct("popular", "b")).alias("centre"))
    placed = placed.join(centres, "node", "left").withColumn("centre", F.coalesce("centre", "node"))
    placed = stored(placed, "ngram-placed")
    parts = placed.groupBy("token", "root").agg(F.count("*").alias("rows")).groupBy("token").agg(F.max_by("root", F.struct("rows", "root")).alias("main"), F.count("*").alias("roots"), F.sum("rows").alias("rows")).filter("roots > 1")
    split = join_spread(placed, parts.select("token", "main", "rows"), "token", "rows")
    minor = split.filter("root <> main").select("token", *(F.col(x).alias(f"{x}_a") for x in ("node", "n", "tail", "rest", "found", "root", "centre")))
    apart = split.join(minor, "token").filter("root <> root_a AND centre <> centre_a AND (root = main OR node > node_a)")
    reachable = lambda most, both: most * 100 >= (both - most) * percent
    both = F.col("n") + F.col("n_a")
    apart = apart.filter(reachable(F.least("found", "found_a") + F.least("rest", "rest_a"), both))
    # Past the prefix that ends first, only what follows it in its own set can be shared.
    pairs = apart.select(F.greatest("node", "node_a").alias("a"), F.least("node", "node_a").alias("b"), both.alias("both"), F.greatest("tail", "tail_a").alias("tail"))
    pairs = pairs.groupBy("a", "b", "both", "tail").agg(F.count("*").alias("n")).filter(reachable(F.col("n") + F.col("tail"), F.col("both")))
    pairs = stored(pairs.select("a", "b", F.lit(True).alias("likely")), "ngram-pairs")
    links = stored(links.unionByName(compare(docs, sets, pairs, words, percent).filter("linked").select("a", "b")), "ngram-links")
    roots = components(links)

    owner = sets.select("node", "doc_id", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = owner.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min_by("node", F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("chosen"), F.count("*").alias("members"))
    placed = join_spread(owner.select("node", "copies", "root"), first, "root", "members").select("node", "copies", "component_id", (F.col("node") == F.col("chosen")).alias("chosen"))
    filled = join_spread(rows.filter("node IS NOT NULL").select("doc_id", "n_shingles", "node"), placed, "node", "copies")
    filled = filled.select("doc_id", "n_shingles", "component_id", "node", (F.col("chosen") & (F.col("doc_id") == F.col("component_id"))).alias("first"))
    return filled.unionByName(rows.filter("node IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "node", F.lit(True).alias("first")))
