"""Shared parts of the vector searches: usable vectors, exact scores and merging of partial results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pd.Series, dtype=np.float64) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(dtype)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products in double precision, summed in component order.

    Equal vectors thus get equal scores wherever they stand, which blocked matrix products don't promise.
    """
    out = np.zeros((len(left), len(right)))
    part = np.empty_like(out)
    for k in range(left.shape[1]):
        out += np.multiply(left[:, k, None], right[None, :, k], out=part)
    return out


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores and their ids, ties to smaller ids; ``ids`` has the shape of ``scores``."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        sure, tied = scores > least, scores == least
        room = k - sure.sum(axis=1)
        if (tied.sum(axis=1) > room).any():  # of equal scores at the end, the smallest ids stay
            last = np.sort(np.where(tied, ids, np.iinfo(np.int64).max), axis=1)[np.arange(len(ids)), room - 1]
            tied &= ids <= last[:, None]
        at = np.argsort(~(sure | tied), axis=1, kind="stable")[:, :k]
        scores, ids = np.take_along_axis(scores, at, axis=1), np.take_along_axis(ids, at, axis=1)
    order = np.lexsort((ids, scores), axis=1)
    scores, ids = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)
    return _falling(scores, ids)


def _falling(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by rising score and id, turned to falling score with rising ids."""
    run = np.zeros(scores.shape, dtype=np.int64)
    run[:, 1:] = np.cumsum(scores[:, 1:] != scores[:, :-1], axis=1)
    order = np.argsort(-run, axis=1, kind="stable")
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) per query, with their rank from 1; ties to the smaller vec_id."""
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
