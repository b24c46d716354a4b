"""Mixing documents towards target shares of sources, languages and topics.

Iterative proportional fitting rakes a table of token counts by source, language and topic
until its margins meet the targets. A cell's weight is its raked over its own share;
documents are then sampled in proportion to their cell's weight, scaled so that the sample
holds a wanted part of all tokens. Documents of cells that need more tokens than they have
are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import text_slices
from .storage import settled
from .text_features import WIDTH, features_and_words, style_features

MARGINS = ("source", "lang", "topic")
#: Topics, and the documents that give k-means over the corpus its start (chosen by a hash of their id).
TOPICS = 6
START_ROWS = 3_000
#: Rounds of k-means at most; it ends earlier once no centre moves.
ROUNDS = 20
#: Default targets raise each margin's own shares to this power: rare values gain, common ones lose.
TEMPER = 0.7
#: Part of all tokens that the sample should hold.
KEEP = 0.5
#: Combinations of source, language and topic that are raked in one place.
MOST_CELLS = 1_000_000
NONE = "(none)"


#: Blocks of documents of one language: what is known of each, and the text features of all, compressed.
BLOCK = "lang string, docs long, ids array<long>, sources array<string>, tokens array<long>, packed binary"


def _packed_features(docs: DataFrame) -> DataFrame:
    """Text features and word counts of all documents, in blocks; texts are read this once."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            langs = batch.column("lang").to_pandas()
            for first, data, offsets in text_slices(batch.column("text")):
                x, words = features_and_words(data, offsets)
                of = langs.iloc[first : first + len(x)]
                ids, sources = (batch.column(name).slice(first, len(x)) for name in ("doc_id", "source"))
                blocks = [(lang, len(at), ids.take(pa.array(at)).to_pylist(), sources.take(pa.array(at)).to_pylist(), words[at], pa.compress(x[at].tobytes(), codec="lz4", asbytes=True)) for lang, at in of.groupby(of).indices.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*blocks), kinds, strict=True)], ["lang", "docs", "ids", "sources", "tokens", "packed"])

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit(NONE)).alias("source"), F.coalesce("lang", F.lit(NONE)).alias("lang"), "text")
    return named.mapInArrow(packed, BLOCK)


def _unpacked(packed: pa.BinaryScalar, docs: int) -> np.ndarray:
    data = pa.decompress(packed.as_buffer(), decompressed_size=docs * WIDTH * 4, codec="lz4")
    return np.frombuffer(data, dtype=np.float32).reshape(-1, WIDTH)


def _means(blocks: DataFrame, grouped: Callable[[str, np.ndarray], Iterable[tuple[str, np.ndarray, int]]]) -> dict[str, np.ndarray]:
    """Mean features by key over all documents; ``grouped`` gives a block's (key, sum, count) from its language and features.

    Sums are taken per partition, then per key, so the driver gets one row for each key.
    """
    kind = "key string, total binary, docs long"

    def added(parts: Iterable[tuple[str, np.ndarray, int]]) -> pa.Table:
        sums: dict[str, np.ndarray] = {}
        counts: dict[str, int] = {}
        for key, total, docs in parts:
            sums[key] = sums.get(key, 0) + total.astype(np.float64)
            counts[key] = counts.get(key, 0) + int(docs)
        return pa.table([pa.array(list(sums), pa.string()), pa.array([x.tobytes() for x in sums.values()], pa.binary()), pa.array(list(counts.values()), pa.int64())], ["key", "total", "docs"])

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[str, np.ndarray, int]]:
            for batch in batches:
                for lang, docs, packed in zip(*(batch.column(c) for c in ("lang", "docs", "packed")), strict=True):
                    yield from grouped(lang.as_py(), _unpacked(packed, docs.as_py()))

        yield from added(parts()).to_batches()

    def of_key(rows: pa.Table) -> pa.Table:
        return added((key.as_py(), np.frombuffer(total.as_buffer()), docs.as_py()) for key, total, docs in zip(*(rows.column(c) for c in ("key", "total", "docs")), strict=True))

    found = blocks.select("lang", "docs", "packed").mapInArrow(of_partition, kind).groupBy("key").applyInArrow(of_key, kind).collect()
    return {row["key"]: (np.frombuffer(row["total"]) / row["docs"]).astype(np.float32) for row in found}


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _start(docs: DataFrame, langs: Mapping[str, np.ndarray], topics: int, start_rows: int) -> np.ndarray:
    """Centres to begin with, from k-means over a few documents."""
    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(start_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for _, data, offsets in text_slices(batch.column("text")) for row in style_features(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])

    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("lang", F.lit(NONE)).alias("lang"), "text").mapInArrow(features, "lang string, features binary").toPandas()
    if rows.empty:
        return np.zeros((1, WIDTH), dtype=np.float32)
    x = np.frombuffer(b"".join(rows["features"]), dtype=np.float32).reshape(-1, WIDTH) - np.stack([langs[lang] for lang in rows["lang"]])
    order = np.lexsort(x[:, :8].T)  # the same start whatever order the rows came in
    centres = x[order][np.linspace(0, len(x) - 1, min(topics, len(x))).astype(int)]
    for _ in range(ROUNDS):
        nearest = _nearest(x, centres)
        centres = np.stack([x[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def fit_topics(docs: DataFrame, blocks: DataFrame, topics: int = TOPICS, start_rows: int = START_ROWS) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Centres of text features per language, and k-means centres of what remains once these are taken off.

    Both are means over all documents. Taking the language's centre off keeps a topic from
    being merely a language.
    """
    langs = _means(blocks, lambda lang, x: [(lang, x.sum(axis=0, dtype=np.float64), len(x))])
    centres = _start(docs, langs, topics, start_rows)
    for _ in range(ROUNDS):

        def by_topic(lang: str, x: np.ndarray, centres: np.ndarray = centres) -> Iterator[tuple[str, np.ndarray, int]]:
            x = x - langs[lang]
            nearest = _nearest(x, centres)
            for k in np.unique(nearest):
                yield str(k), x[nearest == k].sum(axis=0), int((nearest == k).sum())

        means = _means(blocks, by_topic)
        before, centres = centres, np.stack([means.get(str(k), c) for k, c in enumerate(centres)])
        if np.allclose(before, centres, rtol=0, atol=1e-6):
            break
    return langs, centres


def with_topics(blocks: DataFrame, model: tuple[dict[str, np.ndarray], np.ndarray]) -> DataFrame:
    """doc_id, source, lang, topic (the nearest one's number as text) and tokens of each document in the blocks."""
    langs, centres = model

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, docs, ids, sources, tokens, packed in zip(*batch.columns, strict=True):
                topics = _nearest(_unpacked(packed, docs.as_py()) - langs[lang.as_py()], centres)
                columns = [ids.values, sources.values, pa.repeat(lang, len(topics)), pa.array(topics.astype(str), pa.string()), tokens.values]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MARGINS, "tokens"])

    return blocks.mapInArrow(assigned, "doc_id long, source string, lang string, topic string, tokens long")


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], rounds: int = 100, within: float = 1e-6) -> np.ndarray:
    """Token counts of the cells, scaled in turn to each margin's target shares until all are met."""
    fitted = cells["tokens"].to_numpy(dtype=np.float64)
    fitted = fitted / max(fitted.sum(), 1)
    codes = {m: pd.factorize(cells[m]) for m in targets}
    for _ in range(rounds):
        off = 0.0
        for margin, (code, names) in codes.items():
            now = np.bincount(code, fitted, minlength=len(names))
            want = np.array([targets[margin].get(name, 0.0) for name in names])
            want = want * (now > 0)
            want = want / max(want.sum(), 1e-300)
            off = max(off, float(np.abs(now - want).max(initial=0)))
            fitted = fitted * np.divide(want, now, out=np.zeros_like(want), where=now > 0)[code]
        if off < within:
            break
    return fitted


def tempered(cells: pd.DataFrame, power: float = TEMPER) -> dict[str, dict[str, float]]:
    """Targets from the corpus itself: each margin's token shares, raised to a power."""
    out = {}
    for margin in MARGINS:
        shares = cells.groupby(margin)["tokens"].sum()
        shares = (shares[shares > 0] / max(shares.sum(), 1)) ** power
        out[margin] = (shares / max(shares.sum(), 1e-300)).to_dict()
    return out


def sampling_rates(cells: pd.DataFrame, fitted: np.ndarray, keep: float = KEEP, repeat: bool = True) -> np.ndarray:
    """How many copies of each cell's documents to expect, so that the sample has the fitted shares and ``keep`` of all tokens.

    Without ``repeat`` no rate exceeds 1. The others rise to hold ``keep``, and cells that
    would need repeats stay under their shares.
    """
    tokens = cells["tokens"].to_numpy(dtype=np.float64)
    weight = np.divide(fitted, tokens / max(tokens.sum(), 1), out=np.zeros_like(fitted), where=tokens > 0)
    if repeat:
        return keep * weight
    low, high = 0.0, 1 / max(weight[weight > 0].min(initial=1.0), 1e-12)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (tokens * np.minimum(1, middle * weight)).sum() < keep * tokens.sum() else (low, middle)
    return np.where(tokens > 0, np.minimum(1, high * weight), 0.0)


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, keep: float = KEEP, repeat: bool = True) -> DataFrame:
    """One row per document: doc_id, source, lang, topic, tokens, rate (expected copies), copies, sampled (any copies).

    ``targets`` maps source, lang and topic to shares by value; by default they are tempered
    from the corpus. The raked table has a cell for each combination of values that occurs,
    so its size is bounded by the targets, not by the documents. A null source or language
    is a value of its own, named "(none)". Texts without words have no tokens and are never
    sampled. A rate of 2.3 gives two copies, and a third one with probability 0.3. Sampling
    hashes the doc_id, so it can be done again with the same result. Without ``repeat`` a
    document has one copy at most, and rare values may miss their targets.
    """
    blocks = settled(_packed_features(docs))
    found = settled(with_topics(blocks, fit_topics(docs, blocks)))
    cells = found.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).orderBy(*MARGINS).limit(MOST_CELLS + 1).toPandas()
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of source, language and topic; group rare sources first")
    rates = cells.assign(rate=sampling_rates(cells, rake(cells, targets or tempered(cells)), keep, repeat))[[*MARGINS, "rate"]]
    rates = docs.sparkSession.createDataFrame(rates, "source string, lang string, topic string, rate double")
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mix")), F.lit(1 << 40)) / (1 << 40)
    extra = (chance < F.col("rate") - F.floor("rate")).cast("long")
    copies = F.when(F.col("tokens") > 0, F.floor("rate") + extra).otherwise(0)
    return found.join(F.broadcast(rates), [*MARGINS]).select("doc_id", *MARGINS, "tokens", "rate", copies.alias("copies")).withColumn("sampled", F.col("copies") > 0)
