"""Mix document sources to target weights in disjoint random blocks.

Each source is cut into blocks by a hash of its documents. A source draws its
blocks in random order until its target size is met, a second time through if
the target is above its size. A splitting tree deals the drawn blocks to output
shards: at every node a multivariate hypergeometric draw says how many blocks of
each source go left. Every shard then holds a random sample of the mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidings.llm.common import parallelism, stored


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; what exceeds ``most`` times a size is shared again."""
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    while open_.any():
        level = (total - targets[~open_].sum()) / weights[open_].sum()
        full = open_ & (weights * level > most * sizes)
        targets[open_] = weights[open_] * level
        if not full.any():
            break
        targets[full] = most * sizes[full]
        open_ &= ~full
    return targets


def deal_blocks(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) gets, by recursive splitting."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([deal_blocks(taken, left, rng), deal_blocks(quotas - taken, shards - left, rng)])


def allocate(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, shards: int = 16, blocks: int = 4096, seed: int = 7) -> DataFrame:
    """Add each document's place in the mixture.

    ``docs``: doc_id, text, source. Sources by code point, null last, take the
    weights in turn; together they get ``share`` times the words of all
    documents, none more than ``most`` (at most 2) times its own. Adds ``size``
    (words), ``source_size``, ``target`` and ``mix_shards``, the shard of every
    copy taken: none, one or two. Texts without words may be taken, at no cost.

    A source's words miss its target by less than one document. Equal rows are
    taken alike. The result depends on the rows, not on their partitioning. The
    driver holds one row per source and ``blocks`` more; texts are not shuffled.
    """
    size, mark = word_count(), F.xxhash64(F.lit(seed), "doc_id", "text")
    slim = stored(docs.select("source", size.alias("size"), mark.alias("mark")), "mixing")
    rows = slim.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda row: (row["source"] is None, row["source"]))
    sources, sizes = [row["source"] for row in rows], np.array([row["size"] for row in rows], dtype=float)
    targets = fill_targets(sizes, np.resize(np.array(weights, float), len(rows)), share * sizes.sum(), most)
    cuts = np.maximum(1, np.ceil(blocks * sizes / max(1, sizes.sum()))).astype(int)
    spark = docs.sparkSession
    per_source = F.broadcast(spark.createDataFrame(list(zip(sources, map(int, cuts), map(int, sizes), map(float, targets))), "__mix_source string, __cuts long, source_size long, target double"))
    same_source = F.col("source").eqNullSafe(F.col("__mix_source"))
    block = F.pmod("mark", "__cuts").alias("block")
    in_blocks = slim.join(per_source, same_source).select("source", block, "mark", "size")
    found: dict = {}
    for row in in_blocks.groupBy("source", "block").agg(F.sum("size").alias("size")).collect():
        found.setdefault(row["source"], {})[row["block"]] = row["size"]

    rng, draws, edges = np.random.default_rng(seed), [], []
    for i, source in enumerate(sources):
        order, left, own = rng.permutation(sorted(found[source])), targets[i], []
        while left > 0 and sizes[i] > 0 and len(own) < 2 * len(order):
            number = int(order[len(own) % len(order)])
            own.append((number, left < found[source][number]))
            if own[-1][1]:
                edges.append((source, number, float(left)))
            left -= found[source][number]
        draws.append(own)
    last = Window.partitionBy("source").orderBy("mark")
    edge_rows = F.broadcast(spark.createDataFrame(edges, "__mix_source string, edge long, words double"))
    reach = in_blocks.join(edge_rows, same_source & (F.col("block") == F.col("edge"))).groupBy("source", "mark", "words").agg(F.sum("size").alias("size"))
    reach = reach.withColumn("before", F.sum("size").over(last) - F.col("size") / 2).filter("before <= words")
    limits = {row["source"]: row["mark"] for row in reach.groupBy("source").agg(F.max("mark").alias("mark")).collect()}

    places: dict = {}
    if draws:
        dealt = deal_blocks(np.array([len(own) for own in draws], dtype=np.int64), shards, rng)
        for i, own in enumerate(draws):
            for (number, cut), shard in zip(own, np.repeat(np.arange(shards), dealt[:, i])):
                limit = limits.get(sources[i], -(1 << 63)) if cut else (1 << 63) - 1
                places.setdefault((sources[i], number), []).append((int(shard), limit))
    placed = spark.createDataFrame([(s, n, p) for (s, n), p in places.items()], "__place_source string, __number long, __places array<struct<shard: int, reach: long>>")
    added = ["size", "source_size", "target", "mix_shards"]
    kept = [F.col(name) for name in docs.columns if name not in added]
    own = docs.select(*kept, size.alias("size"), mark.alias("__mark"), F.col("source").alias("__source"))
    own = own.join(per_source, F.col("__source").eqNullSafe(F.col("__mix_source")), "left")
    own = own.join(F.broadcast(placed), F.col("__source").eqNullSafe(F.col("__place_source")) & (F.pmod("__mark", "__cuts") == F.col("__number")), "left")
    taken = F.filter("__places", lambda x: F.col("__mark") <= x["reach"])
    return own.withColumn("mix_shards", F.coalesce(F.transform(taken, lambda x: x["shard"]), F.array().cast("array<int>"))).select(*kept, *added)


def mix(docs: DataFrame, shards: int = 16, seed: int = 7, **options) -> DataFrame:
    """The mixture itself: a row per copy taken, dealt to shards and shuffled in each.

    Takes the options of ``allocate`` and returns the columns of ``docs``, whatever their names.
    """
    whole = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("__row"))
    copies = allocate(whole, shards=shards, seed=seed, **options).select("__row", F.explode("mix_shards").alias("__shard"))
    order = F.xxhash64(F.lit(seed + 1), "__shard", "__row.doc_id", "__row.text")
    spread = copies.repartition(max(shards, parallelism(docs.sparkSession)), "__shard", F.pmod(order, F.lit(16)))
    return spread.sortWithinPartitions("__shard", order).select("__row.*")
