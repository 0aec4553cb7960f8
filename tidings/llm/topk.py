"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are cut into blocks by id range. The largest and smallest value of each
component in a block bound the score that any of its vectors can reach with a
query. Each query visits blocks by falling bound and stops once the bound lies
below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidings.llm.common import range_bounds, range_number

BLOCK = 256


def whole_numbers(vectors: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Rows whose id or vector is null, or whose vector is empty or holds a null or
    non-finite component, are left out.
    """
    value = F.col(vector).cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)
    return usable.select("vec_id", F.transform(value, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def best_of_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of one cell for each of its queries; ties go to smaller ids."""
    rows = rows.sort_values("vec_id", kind="stable")
    ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.int64)
    asked, wanted = queries["vec_id"].to_numpy(), np.stack(queries["vector"].to_numpy()).astype(np.int64)
    # Products of doubles are exact while every sum stays below 2**53.
    reach = float(np.abs(matrix).max()) * float(np.abs(wanted).max()) * matrix.shape[1]
    kind = np.float64 if reach < 2**53 else np.int64
    matrix, wanted = matrix.astype(kind), wanted.astype(kind)
    cuts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(matrix, cuts), np.minimum.reduceat(matrix, cuts)
    bounds = np.maximum(wanted, 0) @ highest.T + np.minimum(wanted, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(asked), k), -np.inf if kind is np.float64 else np.iinfo(np.int64).min, kind)
    found = np.full((len(asked), k), np.iinfo(np.int64).max)
    place = np.arange(len(asked))
    for turn in range(len(cuts)):
        block = order[:, turn]
        # A bound equal to the k-th score may still hide a tie with a smaller id.
        open_ = (bounds[place, block] >= scores[:, -1]) | (found[:, -1] == np.iinfo(np.int64).max)
        if not open_.any():
            break
        for number in np.unique(block[open_]):
            who = np.flatnonzero(open_ & (block == number))
            part = slice(cuts[number], cuts[number] + BLOCK)
            own = wanted[who] @ matrix[part].T
            every_score = np.concatenate([scores[who], own], axis=1)
            every_id = np.concatenate([found[who], np.broadcast_to(ids[part], own.shape)], axis=1)
            itself = np.zeros(every_id.shape, bool)
            itself[:, k:] = ids[part][None, :] == asked[who][:, None]
            best = np.lexsort([every_id, -every_score, itself], axis=1)[:, :k]
            chosen = np.take_along_axis(itself, best, 1)
            scores[who] = np.where(chosen, scores.dtype.type(scores.min() if kind is np.int64 else -np.inf), np.take_along_axis(every_score, best, 1))
            found[who] = np.where(chosen, np.iinfo(np.int64).max, np.take_along_axis(every_id, best, 1))
    row, at = np.nonzero(found != np.iinfo(np.int64).max)
    return pd.DataFrame({"query_id": asked[row], "vec_id": found[row, at], "score": scores[row, at].astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, cell_rows: int = 8192, cell_queries: int = 1024) -> DataFrame:
    """Each query's k best other vectors: query_id, rank from 1, vec_id, score.

    ``vectors``: vec_id long, vector array<long>. Queries meet rows of other ids
    with vectors of the same length, in cells of bounded size: rows are cut into
    id ranges, queries into groups, and each pair of them is one task's work. If a
    query's id repeats, its largest vector asks; repeated rows each count. Scores
    must fit 64 bits.
    """
    rows = vectors.withColumn("size", F.size("vector"))
    asked = rows.filter(is_query).groupBy("vec_id").agg(F.max(F.struct("size", "vector")).alias("x")).select("vec_id", "x.vector", "x.size")
    counts = rows.agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries")).first()
    ranges, groups = (max(1, -(-n // most)) for n, most in ((counts["rows"], cell_rows), (counts["queries"], cell_queries)))
    ranged = rows.withColumn("range", range_number("vec_id", range_bounds(rows, "vec_id", ranges)))
    dealt = ranged.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    asking = asked.withColumn("group", group).withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    keys = ["range", "group", "size"]

    def cell(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_of_cell(queries, others, k)

    found = asking.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(cell, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
