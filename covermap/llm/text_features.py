"""Hashed features of whole texts for linear models: one dense row per document."""

from __future__ import annotations

import numpy as np

from .hashing import word_hashes

#: Buckets of the byte-trigram histogram; two more columns describe repetition.
BUCKETS = 2048
WIDTH = BUCKETS + 2


def style_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return features_and_words(data, offsets)[0]


def features_and_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of hashed byte-trigram shares, and the shares of repeated and of distinct words.

    Case and punctuation count, as they tell prose from tables, markup and shouting. An
    empty text gives a row of zeros. The second result is each document's number of words.
    """
    docs = len(offsets) - 1
    out = np.zeros((docs, WIDTH), dtype=np.float32)
    if len(data) >= 3:
        wide = data.astype(np.uint32)
        codes = (wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
        owner = np.repeat(np.arange(docs), np.diff(offsets))
        whole = owner[:-2] == owner[2:]  # no trigram spans two documents
        cells = owner[:-2][whole] * BUCKETS + (codes[whole] >> np.uint32(32 - 11))
        counts = np.bincount(cells, minlength=docs * BUCKETS).reshape(docs, BUCKETS)
        out[:, :BUCKETS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    words, begins = word_hashes(data, offsets)
    for k in range(docs):
        own = words[begins[k] : begins[k + 1]]
        if len(own):
            out[k, BUCKETS] = (own[1:] == own[:-1]).sum() / len(own)
            out[k, BUCKETS + 1] = len(np.unique(own)) / len(own)
    return out, np.diff(begins)
