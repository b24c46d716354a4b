"""Toxicity scores from confirmed toxic examples and unlabelled text: non-negative PU learning.

Only toxic examples are trusted; text without such a mark may be either kind. With the
class prior p (the share of toxic text), the risk of calling unlabelled text clean is
corrected for the toxic part in it, and the corrected term is kept from falling below
zero, which is where plain PU learning overfits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import LETTERS, mix, text_slices, word_hashes

#: Toxic examples and unlabelled texts the model is fitted on, at most; chosen by a hash of their id.
TOXIC_ROWS = 5_000
UNLABELLED_ROWS = 10_000
#: Bytes at the start of a word that stand for all its endings.
START = 6
#: Finds of one start in a text that are told apart; further ones count as the last of these.
FINDS = 4
#: Words of text after which one more find of a start is needed to count as the next.
WORDS_PER_FIND = 250
#: Words and starts that may carry weight: those most over-represented in toxic examples.
VOCABULARY = 1024
#: Standard errors by which a word's share in toxic examples must exceed its share elsewhere.
LEAST_Z = 5.0
STEPS = 400
PENALTY = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _sigmoid(present_words(data, offsets, self.words) @ self.weights + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def words_and_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and word starts, and where each text's hashes begin.

    The first, second, ... word with the same start in a text have hashes of their own, so a
    start that is harmless once can still mark a text that repeats it. Long texts repeat every
    start sooner or later, so several finds count as one there.
    """
    words, begins = word_hashes(data, offsets, LETTERS)
    starts, _ = word_hashes(data, offsets, LETTERS, START)
    doc = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((starts, doc))
    starts, doc = starts[order], doc[order]
    new = np.flatnonzero(np.concatenate([[True], (starts[1:] != starts[:-1]) | (doc[1:] != doc[:-1])])[: len(starts)])
    find = np.arange(len(starts)) - np.repeat(new, np.diff(np.append(new, len(starts))))
    find //= 1 + np.diff(begins)[doc] // WORDS_PER_FIND
    out = np.empty(2 * len(words), dtype=np.uint64)
    out[0::2], out[1::2] = words, mix(starts + np.minimum(find, FINDS - 1).astype(np.uint64))
    return out, 2 * begins


def present_words(data: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Which of the (sorted) vocabulary's hashes of words and starts each whole text contains."""
    docs = len(offsets) - 1
    out = np.zeros((docs, len(vocabulary)), dtype=np.float32)
    hashes, begins = words_and_starts(data, offsets)
    if len(hashes) and len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[at] == hashes)
        out[np.searchsorted(begins, hit, side="right") - 1, at[hit]] = 1
    return out


def fit_nnpu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, penalty: float = PENALTY) -> tuple[np.ndarray, float]:
    """Weights and bias minimising the non-negative PU risk with logistic loss.

    Risk: prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)]).
    While the corrected term is negative, only its own gradient is followed, upwards.
    """
    width = toxic.shape[1]
    params = np.concatenate([np.zeros(width), [np.log(prior / (1 - prior))]])
    if not len(toxic) or not len(unlabelled):
        return params[:-1], float(params[-1])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        p_toxic, p_rest = _sigmoid(toxic @ params[:-1] + params[-1]), _sigmoid(unlabelled @ params[:-1] + params[-1])

        def slope(x: np.ndarray, by_row: np.ndarray) -> np.ndarray:
            return np.concatenate([x.T @ by_row, [by_row.sum()]]) / len(x)

        clean_risk = -np.log(1 - p_rest + 1e-12).mean() + prior * np.log(1 - p_toxic + 1e-12).mean()
        clean_slope = slope(unlabelled, p_rest) - prior * slope(toxic, p_toxic)
        down = prior * slope(toxic, p_toxic - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        down[:-1] += penalty * params[:-1]
        first, second = 0.9 * first + 0.1 * down, 0.99 * second + 0.01 * down**2
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return params[:-1], float(params[-1])


def train_toxicity(docs: DataFrame, examples: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Fit on ``examples`` (doc_id, toxic) against texts of other documents in ``docs`` (doc_id, text).

    ``prior``: the share of toxic text; by default the share among the examples, which hold both marks.
    """
    marks = examples.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = marks.agg(F.avg("toxic")).first()[0]
    prior = min(max(prior if prior is not None else 0.01, 1e-3), 0.5)
    toxic = marks.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXIC_ROWS).select("doc_id", F.lit(1).alias("toxic"))
    rest = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(UNLABELLED_ROWS).select("doc_id", F.lit(0).alias("toxic"))
    sample = docs.select("doc_id", "text").join(F.broadcast(toxic.union(rest)), "doc_id").select("toxic", "text")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("toxic").to_numpy()
            for start, data, offsets in text_slices(batch.column("text")):
                hashes, begins = words_and_starts(data, offsets)
                for mark in (0, 1):
                    own = [np.unique(hashes[begins[k] : begins[k + 1]]) for k in range(len(offsets) - 1) if marks[start + k] == mark]
                    words, found = np.unique(np.concatenate(own), return_counts=True) if own else (hashes[:0], hashes[:0])
                    yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.full(len(words), mark, dtype=np.int32)), pa.array(found.astype(np.int64))], ["word", "toxic", "found"])

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_rest = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    counts = sample.mapInArrow(distinct_words, "word long, toxic int, found long").groupBy("word").agg(F.sum(F.when(F.col("toxic") == 1, F.col("found")).otherwise(0)).alias("t"), F.sum(F.when(F.col("toxic") == 0, F.col("found")).otherwise(0)).alias("r"))
    share_t, share_r, pooled = F.col("t") / n_toxic, F.col("r") / n_rest, (F.col("t") + F.col("r") + 1) / (n_toxic + n_rest)
    z = (share_t - share_r) / F.sqrt(pooled * (1 / n_toxic + 1 / n_rest))
    top = counts.select("word", z.alias("z")).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "word").limit(VOCABULARY).toPandas()
    words = np.sort(top["word"].to_numpy(dtype=np.int64).view(np.uint64))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for _, data, offsets in text_slices(batch.column("text")) for row in present_words(data, offsets, words).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.binary())], ["toxic", "present"])

    rows = sample.mapInArrow(presence, "toxic int, present binary").toPandas()
    matrix = np.frombuffer(b"".join(rows["present"]), dtype=np.uint8).reshape(len(rows), len(words)).astype(np.float32)
    is_toxic = rows["toxic"].to_numpy() == 1
    return ToxicityModel(words, *fit_nnpu(matrix[is_toxic], matrix[~is_toxic], prior))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's probability that the whole text is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(data, offsets) for _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(found).astype(np.float64) if found else np.zeros(0))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """The fold kept out of training: a quarter of all documents by the CRC of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``least``).

    Labels and texts of the held-out fold take no part in training. Empty and null texts get
    the score of a text without any weighted word; documents without doc_id count as not
    held out. Without toxic examples every score is the prior.
    """
    learn_from = docs.where(~held_out(F.col("doc_id")))
    model = train_toxicity(learn_from, labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
