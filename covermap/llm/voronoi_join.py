"""Exact top-k join by integer inner product over Voronoi groups.

Vectors are lifted by one component so that a larger inner product means a smaller distance
(see the vantage-point search). Rows and queries go to their nearest pivot. Small summaries
of the groups bound, per group of queries, how far its k nearest rows can lie and how far
each of its members lies from every pivot; the triangle inequality then tells which rows can
matter to the group. Only those are copied to it, and each group is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import settled
from .vectors import best_of, finite, matrix

K = 5
SCALE = 256
#: Pivots, and so groups: one for so many queries, within these bounds.
PIVOTS = (4, 64)
QUERIES_PER_PIVOT = 512
#: Queries of a group that are solved together; larger groups form several blocks.
BLOCK = 2_048
#: Rows scored at once.
ROWS_AT_ONCE = 2_048
RESULT = "query_id long, rank int, vec_id long, score long"


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles hold them exactly while they stay below 2^53."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _away(v: np.ndarray, pivots: np.ndarray, norm: float, lift: np.ndarray) -> np.ndarray:
    """Distances from the lifted vectors to the lifted pivots; queries are lifted by 0."""
    squares = (v.astype(np.float64) ** 2).sum(axis=1)
    own = np.where(lift, np.sqrt(np.maximum(norm**2 - squares, 0)), 0.0)
    whole = np.hstack([v.astype(np.float64), own[:, None]])
    return np.sqrt(np.maximum((squares + own**2)[:, None] + (pivots**2).sum(axis=1) - 2 * whole @ pivots.T, 0))


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    column = batch.column("v")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """Each query's k highest scores: query_id, rank (from 1), vec_id, score (long); ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding. Each component x counts as floor(scale * x), and the
    score is the inner product of these integers. Every row but the query's own is a
    candidate. Null and empty vectors, those with null or non-finite components, and rows
    without vec_id take no part; vectors of different lengths never meet. Of rows repeated with
    one vec_id and vector, one takes part. Scores must fit in a long.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    used = vectors.where(finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), is_query.alias("asks")).distinct()
    used = settled(used.withColumn("size", F.size("v")))
    square = F.aggregate("v", F.lit(0.0), lambda t, x: t + x.cast("double") * x)
    found = used.sparkSession.createDataFrame([], RESULT)
    for g in used.groupBy("size").agg(F.max(square).alias("square"), F.count_if("asks").alias("asked")).where("asked > 0").collect():
        found = found.union(_join_one_size(used.where(F.col("size") == g["size"]), g["size"], float(np.sqrt(g["square"])), g["asked"], k))
    return found


def _join_one_size(used: DataFrame, size: int, norm: float, asked: int, k: int) -> DataFrame:
    count = int(np.clip(-(-asked // QUERIES_PER_PIVOT), *PIVOTS))
    centres = matrix(used.select("v").distinct().orderBy(F.xxhash64("v")).limit(count).toPandas()["v"])
    pivots = np.hstack([centres, np.sqrt(np.maximum(norm**2 - (centres**2).sum(axis=1), 0))[:, None]])
    slack = 1e-6 * (1 + norm)

    def nearest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.sort(_away(_vectors(batch, size), pivots, norm, np.True_), axis=0)[: k + 1]
                yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(len(pivots)), len(away))), pa.array(away.ravel())], ["pivot", "away"])

    # A query finds k other rows no farther than its way to a pivot and on to that pivot's nearest k + 1 rows.
    by_pivot = Window.partitionBy("pivot").orderBy("away")
    near = used.select("v").mapInArrow(nearest_rows, "pivot long, away double").withColumn("n", F.row_number().over(by_pivot)).where(F.col("n") == k + 1).collect()
    onward = np.full(len(pivots), np.inf)
    for row in near:
        onward[row["pivot"]] = row["away"]

    def group_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _away(_vectors(batch, size), pivots, norm, np.False_)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(away) + 1, dtype=np.int32) * len(pivots)), pa.array(away.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(away.argmin(axis=1)), pa.array((away + onward).min(axis=1)), lists], ["vec_id", "v", "cell", "reach", "away"])

    queries = settled(used.where("asks").select("vec_id", "v").mapInArrow(group_queries, "vec_id long, v array<long>, cell long, reach double, away array<double>"))
    sides = [side(F.get("away", F.lit(j))) for side in (F.min, F.max) for j in range(len(pivots))]
    groups = queries.groupBy("cell").agg(F.count("*").alias("n"), F.max("reach").alias("reach"), F.array(*sides).alias("sides")).orderBy("cell").collect()
    low, high = (np.array([g["sides"] for g in groups]).reshape(len(groups), 2, len(pivots))[:, side] for side in (0, 1))
    reach = np.array([g["reach"] for g in groups]) + slack
    blocks = np.array([-(-g["n"] // BLOCK) for g in groups])
    first_block = np.concatenate([[0], np.cumsum(blocks)])

    def copy_needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                away = _away(_vectors(batch, size), pivots, norm, np.True_)
                for g in range(len(groups)):
                    least = np.maximum(away - high[g], low[g] - away).max(axis=1)
                    needed = batch.filter(pa.array(least <= reach[g]))
                    for block in range(first_block[g], first_block[g + 1]):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(needed.num_rows, block)), pa.array(np.full(needed.num_rows, False)), needed.column("vec_id"), needed.column("v")], ["block", "asks", "vec_id", "v"])

    numbers = {g["cell"]: (int(first_block[i]), int(blocks[i])) for i, g in enumerate(groups)}
    block_of = F.coalesce(*[F.when(F.col("cell") == cell, F.lit(start) + F.pmod(F.xxhash64("vec_id"), F.lit(n))) for cell, (start, n) in numbers.items()])
    rows = used.select("vec_id", "v").mapInArrow(copy_needed, "block long, asks boolean, vec_id long, v array<long>")
    tasks = int(first_block[-1])
    met = rows.union(queries.select(block_of.alias("block"), F.lit(True).alias("asks"), "vec_id", "v")).repartition(tasks, "block").sortWithinPartitions("block", F.desc("asks"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, own, asked, held = None, [], None, None
        for batch in batches:
            for (number, later), part in batch.assign(later=~batch["asks"]).groupby(["block", "later"], sort=True):
                if number != block:
                    if asked is not None:
                        yield _top(own, *held)
                    block, own, asked, held = number, [], None, None
                if not later:
                    own.append(part)
                    continue
                if asked is None:
                    own = pd.concat(own)
                    asked, own = matrix(own["v"], np.int64), own["vec_id"].to_numpy()
                    held = np.full((len(own), k), np.iinfo(np.int64).min), np.full((len(own), k), np.iinfo(np.int64).max)
                for at in range(0, len(part), ROWS_AT_ONCE):
                    some = part.iloc[at : at + ROWS_AT_ONCE]
                    ids = np.broadcast_to(some["vec_id"].to_numpy(), (len(own), len(some)))
                    scores = np.where(ids == own[:, None], np.iinfo(np.int64).min, _products(asked, matrix(some["v"], np.int64)))
                    held = best_of(np.hstack([held[0], scores]), np.hstack([held[1], ids]), k)
        if asked is not None:
            yield _top(own, *held)

    return met.mapInPandas(solve, RESULT)


def _top(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
    real = scores > np.iinfo(np.int64).min
    ranks = np.broadcast_to(np.arange(1, scores.shape[1] + 1, dtype=np.int32), scores.shape)
    return pd.DataFrame({"query_id": np.repeat(queries, real.sum(axis=1)), "rank": ranks[real], "vec_id": ids[real], "score": scores[real]})
