"""Hard negatives: for anchors and their nearest rows of the same label, the best rows of other labels.

Scores are exact integer inner products, computed in single precision: vectors are reduced
modulo a few small primes, each residue matrix product stays below 2^24 and so is exact, and
Chinese remaindering restores the signed scores. Anchors meet all rows in blocks of bounded
size; each block keeps its best few per anchor, and a window picks the best over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .centroids import SCALE, whole_numbers
from .storage import settled
from .vectors import best_of, finite, matrix

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these shares of the positive's, in percent.
WINDOW = (30, 90)
#: Most anchors, and other rows, that meet at a time, on average.
ANCHOR_BLOCK = 1_024
ROW_BLOCK = 8_192
#: Single precision holds whole numbers below this exactly.
EXACT = 2**24
NOTHING = np.iinfo(np.int64).min


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def moduli(size: int, largest: int) -> list[int]:
    """Primes whose residue products over ``size`` components are exact and which together tell all scores up to +-largest apart."""
    below = 2 * int(np.sqrt((EXACT - 1) / max(size, 1)))
    found, product = [], 1
    while product <= 2 * largest:
        below = next((n for n in range(below, 2, -1) if _is_prime(n)), 0)
        if not below:
            raise ValueError(f"vectors of {size} components are too long or too large for exact scores")
        found.append(below)
        product *= below
        below -= 1
    return found


def _residues(whole: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    return (np.mod(whole + prime // 2, prime) - prime // 2).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows, which must stay below 2^61."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest >= 2**61:
        raise ValueError("scores don't fit in a long")
    scores, product = np.zeros((len(left), len(right)), dtype=np.int64), 1
    for prime in moduli(left.shape[1], largest):
        rest = (_residues(left, prime) @ _residues(right, prime).T).astype(np.int64)
        # The next digit in the mixed base of the primes: what is still missing modulo this prime.
        digit = np.mod(np.mod(rest - scores, prime) * pow(product, -1, prime), prime)
        scores += np.where(digit > prime // 2, digit - prime, digit) * product
        product *= prime
    return scores


def _meet(anchors: DataFrame, rows: DataFrame, solve: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``solve`` over every block of anchors with every block of rows of the same vector size."""
    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1
    chunks = -(-rows.count() // ROW_BLOCK) or 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    left = anchors.select("*", part(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    right = rows.select("*", part(chunks).alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["size", "block", "chunk"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(solve, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """The best negatives within the window for each anchor and positive.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Components x count
    as floor(scale * x), and a score is the inner product with the anchor. An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label; the
    negatives of each are the ``negatives`` highest-scoring rows of other labels whose score
    lies between window[0] and window[1] percent of the positive's. Ties go to the smaller
    vec_id. Returned are anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    Rows without vec_id or label take no part, nor do null and empty vectors and those with
    null or non-finite components; vectors of different lengths never meet. Of rows repeated
    with one vec_id, vector and label, one takes part. An anchor without positives, or with
    none in the window, gives no rows. Scores must stay below 2^61.
    """
    usable = finite(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    used = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole_numbers(F.col("embedding"), scale).alias("v"), is_anchor.alias("asks"))
    used = settled(used.distinct().withColumn("size", F.size("v")))
    rows, anchors = used.drop("asks"), used.where("asks").drop("asks")

    def nearest_alike(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or others.empty:
            return pd.DataFrame({"vec_id": [], "positive_id": [], "positive_score": []})
        own, ids = asked["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        scores = exact_products(matrix(asked["v"], np.int64), matrix(others["v"], np.int64))
        alike = (asked["label"].to_numpy()[:, None] == others["label"].to_numpy()) & (own[:, None] != ids)
        scores, ids = best_of(np.where(alike, scores, NOTHING), np.broadcast_to(ids, scores.shape), positives)
        real = scores > NOTHING
        return pd.DataFrame({"vec_id": np.repeat(own, real.sum(axis=1)), "positive_id": ids[real], "positive_score": scores[real]})

    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    alike = _meet(anchors, rows, nearest_alike, "vec_id long, positive_id long, positive_score long").withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    paired = anchors.join(alike.groupBy("vec_id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")), "vec_id")

    def in_window(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(others):
            others = others.sort_values("vec_id")
            ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
            for anchor, scores in zip(asked.itertuples(), exact_products(matrix(asked["v"], np.int64), matrix(others["v"], np.int64)), strict=True):
                other = labels != anchor.label
                order = np.argsort(-scores[other], kind="stable")  # by falling score, then rising id
                falling, by_score = scores[other][order], ids[other][order]
                for positive, score in zip(anchor.positive_ids, anchor.positive_scores, strict=True):
                    least, most = -(-window[0] * int(score) // 100), window[1] * int(score) // 100
                    start, end = np.searchsorted(-falling, [-most, -least + 1])
                    near = slice(start, min(end, start + negatives))
                    found += [(anchor.vec_id, positive, n, score, s) for n, s in zip(by_score[near], falling[near], strict=True)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    met = _meet(settled(paired), rows, in_window, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    by_pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = met.withColumn("rank", F.row_number().over(by_pair)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
