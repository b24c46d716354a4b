"""Nearest neighbours by largest inner product, with a vantage-point tree per shard.

Adding the component sqrt(M^2 - |x|^2), with M the largest norm, to every vector (and 0 to
every query) turns the order by inner product into the order by distance, in which the
triangle inequality holds. Each shard's tree splits its vectors at the median distance from
a vantage point. A search descends the nearer half first and skips the other half when
``factor`` times its least possible distance exceeds the k-th best distance so far; factor
1 gives exact results, larger ones skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import best_of, finite, inner_products, matrix, ranked

K = 20
FACTOR = 1.0
#: Vectors in one shard's tree, about; and in one leaf.
SHARD_ROWS = 16_384
LEAF_ROWS = 512
#: Queries that descend a tree together.
QUERY_ROWS = 256


class VantageTree:
    """Tree over distinct vectors; each keeps the smallest ids of its copies, as no others can rank."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norm: float, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, first, copy_of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
        by_copy = np.argsort(copy_of.ravel(), kind="stable")
        starts = np.searchsorted(copy_of.ravel()[by_copy], np.arange(len(first)))
        ends = np.append(starts[1:], len(ids))
        self.copies = [ids[by_copy[a : min(b, a + k + 1)]] for a, b in zip(starts, ends, strict=True)]
        self.vectors = vectors[first]
        lift = np.sqrt(np.maximum(norm**2 - (self.vectors**2).sum(axis=1), 0))
        self.lifted = np.hstack([self.vectors, lift[:, None]])
        self.norm, self.k = norm, k
        self.root = self._build(np.arange(len(first)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF_ROWS:
            rows = np.repeat(members, [len(self.copies[m]) for m in members])
            return members, np.concatenate([self.copies[m] for m in members]), np.searchsorted(members, rows)
        members = np.sort(members)
        vantage = self.lifted[members[np.argmax(((self.lifted[members] - self.lifted[members[0]]) ** 2).sum(axis=1))]]
        away = np.sqrt(((self.lifted[members] - vantage) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        half = len(members) // 2
        near, far = order[:half], order[half:]
        return vantage, away[near].max(), away[far].min(), self._build(np.sort(members[near])), self._build(np.sort(members[far]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each query's k best, its own id left out; missing ones score -inf."""
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.ids = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        self.queries, self.query_ids = queries, query_ids
        self.lifted_queries = np.hstack([queries, np.zeros((len(queries), 1))])
        self.squares = (queries**2).sum(axis=1) + self.norm**2
        self._visit(self.root, np.arange(len(queries)), factor)
        return self.scores, self.ids

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance of the k-th best so far, slightly widened against rounding."""
        worst = self.scores[active, -1]
        return np.where(np.isneginf(worst), np.inf, np.sqrt(np.maximum(self.squares[active] - 2 * worst, 0)) + 1e-6 * (1 + self.norm))

    def _visit(self, node, active: np.ndarray, factor: float) -> None:
        if not len(active):
            return
        if len(node) == 3:
            members, ids, rows = node
            scores = inner_products(self.queries[active], self.vectors[members])[:, rows]
            scores = np.where(ids[None, :] == self.query_ids[active][:, None], -np.inf, scores)
            ids = np.broadcast_to(ids, scores.shape)
            self.scores[active], self.ids[active] = best_of(np.hstack([self.scores[active], scores]), np.hstack([self.ids[active], ids]), self.k)
            return
        vantage, inner, outer, near, far = node
        away = np.sqrt(((self.lifted_queries[active] - vantage) ** 2).sum(axis=1))
        inside = away <= (inner + outer) / 2
        least = {id(near): np.maximum(away - inner, 0), id(far): np.maximum(outer - away, 0)}
        self._visit(near, active[inside], factor)
        later = factor * least[id(far)] <= self._reach(active)
        self._visit(far, active[later | ~inside], factor)
        later = factor * least[id(near)] <= self._reach(active)
        self._visit(near, active[~inside & later], factor)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = K, factor: float = FACTOR, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each query's k nearest rows: query_id, rank (from 1), vec_id, score; ties to the smaller vec_id.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among them, and every
    other row is a candidate. The score is the inner product of the original vectors in double
    precision. Vectors that are null, empty, zero or hold null or non-finite components take
    no part, nor do rows without vec_id; vectors of another length than a query never meet it.
    Of rows repeated with one vec_id and vector, one takes part.

    Queries are copied to every shard, where they stream past the shard's tree: a task holds
    one shard and a block of queries.
    """
    used = vectors.where(finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    used = used.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).distinct()
    size = F.size("embedding")
    groups = used.groupBy(size.alias("size")).agg(F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda t, x: t + x * x)).alias("square")).collect()
    norms = {g["size"]: float(np.sqrt(g["square"])) for g in groups}
    shards = max(1, -(-sum(g["rows"] for g in groups) // shard_rows))
    data = used.select(size.alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = used.where("asks").select(size.alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, tree, held = None, None, []
        for batch in batches:
            for (n, shard, asks), part in batch.groupby(["size", "shard", "asks"], sort=True):
                if key != (n, shard):
                    key, tree, held = (n, shard), None, []
                if not asks:
                    held.append((part["vec_id"].to_numpy(), matrix(part["embedding"])))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree = VantageTree(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]), norms[n], k)
                    held = []
                if tree:
                    for at in range(0, len(part), QUERY_ROWS):
                        block = part.iloc[at : at + QUERY_ROWS]
                        own = block["vec_id"].to_numpy()
                        scores, ids = tree.search(own, matrix(block["embedding"]), factor)
                        real = ~np.isneginf(scores)
                        yield pd.DataFrame({"query_id": np.repeat(own, real.sum(axis=1)), "vec_id": ids[real], "score": scores[real]})

    tasks = min(shards * len(groups) or 1, 100_000)
    found = data.union(asked).repartition(tasks, "size", "shard").sortWithinPartitions("size", "shard", "asks").mapInPandas(search, "query_id long, vec_id long, score double")
    return ranked(found, k)
