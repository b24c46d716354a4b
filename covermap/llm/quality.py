"""Document quality as an ordered grade: cumulative-link regression on hashed text.

One weight vector w over hashed text features is shared by all grades; ordered thresholds
t_1 < ... < t_K cut its score: P(grade >= k) = sigmoid(w . x - t_k). From these tail
probabilities follow the expected grade and the choice of documents to keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import text_slices
from .text_features import WIDTH, style_features

#: Rated documents the model is fitted on, at most; they are chosen by a hash of their id.
FIT_ROWS = 6_000
STEPS = 300
PENALTY = 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one column each."""
        z = features @ self.weights
        return 1 / (1 + np.exp(-np.clip(z[:, None] - self.thresholds, -40, 40)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> OrdinalModel:
    """Maximum likelihood by gradient ascent with Adam; ``grades`` are 0, 1, ..., K.

    Thresholds are the first one plus positive steps, so they stay ordered. Without rows of
    two grades or more nothing can be learned: every tail probability is then near its share.
    """
    top = max(int(grades.max()) if len(grades) else 1, 1)
    shares = np.array([np.clip((grades >= k).mean() if len(grades) else 0.5, 1e-3, 1 - 1e-3) for k in range(1, top + 1)])
    start = -np.log(shares / (1 - shares))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    x = np.asarray(features, dtype=np.float32)
    params = np.concatenate([np.zeros(x.shape[1]), [start[0]], gaps])
    if len(np.unique(grades)) > 1:
        first, second = np.zeros_like(params), np.zeros_like(params)
        width, rows = x.shape[1], np.arange(len(grades))
        for step in range(1, steps + 1):
            t = params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1 :]))])
            tails = 1 / (1 + np.exp(-np.clip((x @ params[:width].astype(np.float32))[:, None] - t, -40, 40)))
            edge = np.hstack([np.ones((len(rows), 1)), tails, np.zeros((len(rows), 1))])
            slope = edge * (1 - edge)
            share = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-9)
            by_score = (slope[rows, grades] - slope[rows, grades + 1]) / share
            by_t = np.zeros((len(rows), top + 2))
            by_t[rows, grades] -= slope[rows, grades] / share
            by_t[rows, grades + 1] += slope[rows, grades + 1] / share
            by_t = by_t[:, 1:-1].mean(axis=0)
            later = np.cumsum(by_t[::-1])[::-1]
            gain = np.concatenate([x.T @ by_score.astype(np.float32) / len(rows) - penalty * params[:width], [later[0]], later[1:] * np.exp(params[width + 1 :])])
            first, second = 0.9 * first + 0.1 * gain, 0.99 * second + 0.01 * gain**2
            params += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    width = x.shape[1]
    return OrdinalModel(params[:width], params[width] + np.concatenate([[0], np.cumsum(np.exp(params[width + 1 :]))]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for _, data, offsets in text_slices(batch.column("text")) for row in style_features(data, offsets)]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.binary())], ["grade", "features"])


def train_quality(docs: DataFrame, ratings: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``fit_rows`` documents that ``ratings`` (doc_id, grade) grades."""
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text").mapInArrow(_features, "grade int, features binary").toPandas()
    features = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(-1, WIDTH)
    return fit_ordinal(features, rows["grade"].to_numpy(dtype=np.int64))


def tail_probabilities(model: OrdinalModel, text: Column) -> Column:
    """An array column: P(grade >= 1), P(grade >= 2), ... of each whole text; null counts as empty."""
    shared = model

    @F.arrow_udf("array<double>")
    def tails(texts: pa.Array) -> pa.Array:
        found = [shared.tails(style_features(data, offsets)) for _, data, offsets in text_slices(texts)]
        flat = np.concatenate(found) if found else np.zeros((0, len(shared.thresholds)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel()))

    return tails(text)


def graded_documents(docs: DataFrame, ratings: DataFrame, keep_from: int = 1, least: float = 0.5) -> DataFrame:
    """One row per document: doc_id, expected_grade, tails (P(grade >= k) for k = 1, 2, ...) and selected.

    A document is selected when P(grade >= ``keep_from``) is at least ``least``. Null and
    empty texts are scored as texts without features. Without ratings all documents look alike.
    """
    model = train_quality(docs, ratings)
    scored = docs.select("doc_id", tail_probabilities(model, F.col("text")).alias("tails"))
    expected = F.aggregate("tails", F.lit(0.0), lambda total, p: total + p)
    return scored.select("doc_id", expected.alias("expected_grade"), "tails", (F.get("tails", F.lit(keep_from - 1)) >= least).alias("selected"))
