"""Near-duplicate documents by word n-gram Jaccard similarity, as a T-occurrence search.

Two documents are linked when the Jaccard similarity of their sets of word n-grams reaches
a threshold. A document with n distinct n-grams can only be linked to documents that share
at least T = ceil(threshold * n) of them. DivideSkip splits the inverted lists of a
document's n-grams accordingly: the T - 1 longest lists are set aside, and any partner must
occur on one of the remaining short lists. Here

* the short lists are merged by a shuffle on the n-gram, which brings each list together;
* the long lists are never read: a candidate's n-grams are looked up by binary search in its
  partner's sorted set, which decides the exact overlap. A bitmap of each set, a thirtieth of
  its size, travels first and rules out pairs that cannot overlap enough;
* a candidate must occur on as many short lists as its required overlap minus what the
  long lists could add, so a shared list near a document's last ones is not enough.

Lists count as long by a summary of n-grams frequent in any stretch of the corpus. The
summary only orders the lists; a poor one costs time, never a link.

Groups of copies stay linear: equal sets are one class with one representative, documents
are first compared with one leader per list, and lists whose documents already lie in one
component need no more comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import mix, shingle_hashes, text_slices, word_hashes
from .storage import settled, small_side

WORDS = 5
PERCENT = 80
#: N-grams in the frequency summary, at most: the most frequent ones; it is broadcast (16 bytes each).
FREQUENT = 1 << 18
#: Documents on a list from which on their sets are compared roughly before they form pairs.
CROWDED = 4
#: Words of 64 bits in the summary of a set that such a list carries.
MASK_WORDS = 16
#: N-grams counted together before the summary's rows are given out.
COUNTED_TOGETHER = 1 << 22


def required(n: int | np.ndarray, percent: int):
    """The least overlap with any partner, of a set of n."""
    return -(-n * percent // 100)


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text in the batch."""
    for first, data, offsets in text_slices(batch.column("text")):
        hashes, begins = shingle_hashes(*word_hashes(data, offsets), words)
        for k in range(len(offsets) - 1):
            yield first + k, np.unique(hashes[begins[k] : begins[k + 1]])


def frequent_ngrams(texts: DataFrame, words: int, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams found in most documents, sorted, with their frequency rank (1: the least frequent of them).

    Every stretch of the corpus gives out the n-grams found in three or more of its documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def given() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= 3
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["ngram", "found"])

        for batch in batches:
            for _, ngrams in _sets(batch, words):
                held.append(ngrams)
                size += len(ngrams)
                if size >= COUNTED_TOGETHER:
                    yield given()
                    held, size = [], 0
        if size:
            yield given()

    found = texts.select("text").mapInArrow(count, "ngram long, found long")
    top = found.groupBy("ngram").agg(F.sum("found").alias("found")).orderBy(F.desc("found"), "ngram").limit(most).toPandas()
    ngrams = top["ngram"].to_numpy(dtype=np.int64).view(np.uint64)
    ranks = np.arange(len(ngrams), 0, -1)
    order = np.argsort(ngrams)
    return ngrams[order], ranks[order]


def _bitmap(ngrams: np.ndarray) -> bytes:
    """Which remainders the n-grams leave modulo a power of two, two to four times their number."""
    seen = np.zeros(max(64, 1 << (2 * len(ngrams)).bit_length()), dtype=bool)
    seen[ngrams & np.uint64(len(seen) - 1)] = True
    return np.packbits(seen).tobytes()


def _halved_to(bitmap: np.ndarray, size: int) -> np.ndarray:
    """The bitmap for a smaller modulus."""
    while len(bitmap) > size:
        bitmap = bitmap[: len(bitmap) // 2] | bitmap[len(bitmap) // 2 :]
    return bitmap


def _mask(ngrams: np.ndarray) -> np.ndarray:
    """Which remainders the n-grams leave modulo 64 * MASK_WORDS, whatever their number."""
    return np.packbits(np.bincount(ngrams & np.uint64(64 * MASK_WORDS - 1), minlength=64 * MASK_WORDS) > 0).view(np.int64)


def _short_lists(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n (set size), class_a and class_b (128 bits naming the set), typical (the part of its n-grams that are frequent ones,
    of 255), bitmap (of the set), mask (a shorter one) and short: the n-grams of the short lists."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_ngrams(texts, words))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks = frequent.value
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            names = np.zeros((2, batch.num_rows), dtype=np.uint64)
            typical = np.zeros(batch.num_rows, dtype=np.int64)
            short, bitmaps, masks = [], [], []
            for row, ngrams in _sets(batch, words):
                n[row] = len(ngrams)
                names[0, row], names[1, row] = ngrams.sum(), mix(ngrams).sum()
                keep = len(ngrams) - required(len(ngrams), percent) + 1 if len(ngrams) else 0
                if len(common) and keep:
                    at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
                    rank = np.where(common[at] == ngrams, ranks[at], 0)
                    ngrams = ngrams[np.argsort(rank, kind="stable")]
                    typical[row] = 255 * np.count_nonzero(rank) // len(rank)
                short.append(ngrams[:keep].view(np.int64))
                bitmaps.append(_bitmap(ngrams))
                masks.append(_mask(ngrams))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in short])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(short) if short else np.zeros(0, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)), pa.array(typical), pa.array(bitmaps, pa.binary()), pa.array(masks, pa.list_(pa.int64())), lists], ["doc_id", "n", "class_a", "class_b", "typical", "bitmap", "mask", "short"])

    return texts.mapInArrow(summarise, "doc_id long, n long, class_a long, class_b long, typical long, bitmap binary, mask array<long>, short array<long>")


def _ids_in(pairs: DataFrame) -> DataFrame:
    return small_side(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow the threshold.

    A remainder seen in one set only stands for at least one n-gram that the other lacks, so
    the overlap is at most a set's size less its number of such remainders.
    """

    @F.pandas_udf("boolean")
    def allowed(size_a: pd.Series, size_b: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left), dtype=bool)
        for k, (m, n, x, y) in enumerate(zip(size_a, size_b, left, right, strict=True)):
            x, y = np.frombuffer(x, dtype=np.uint8), np.frombuffer(y, dtype=np.uint8)
            size = min(len(x), len(y))
            x, y = _halved_to(x, size), _halved_to(y, size)
            shared = min(m - int(np.bitwise_count(x & ~y).sum()), n - int(np.bitwise_count(y & ~x).sum()))
            out[k] = 100 * shared >= percent * (m + n - shared)
        return pd.Series(out)

    known = sets.select("doc_id", "n", "bitmap").join(_ids_in(pairs), "doc_id", "left_semi")
    a, b = (known.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bitmap").alias(f"bitmap_{k}")) for k in "ab")
    return pairs.join(b, "b").join(a, "a").where(allowed("n_a", "n_b", "bitmap_a", "bitmap_b")).select("a", "b").distinct()


def _overlapping(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold, by binary search in the partner's sorted set."""
    pairs = settled(_not_ruled_out(settled(pairs), sets, percent))
    ids = _ids_in(pairs)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([ngrams.tobytes() for _, ngrams in _sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "ngrams"])

    whole = settled(texts.join(ids, "doc_id", "left_semi").mapInArrow(whole_sets, "doc_id long, ngrams binary"))

    @F.pandas_udf("boolean")
    def reaches(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left), dtype=bool)
        for k, (x, y) in enumerate(zip(left, right, strict=True)):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            if len(x) > len(y):
                x, y = y, x
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            out[k] = 100 * shared >= percent * (len(x) + len(y) - shared)
        return pd.Series(out)

    a, b = (whole.select(F.col("doc_id").alias(k), F.col("ngrams").alias(f"ngrams_{k}")) for k in "ab")
    return pairs.join(b, "b").join(a, "a").where(reaches("ngrams_a", "ngrams_b")).select("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(doc_id, component) for the ids in edges (a, b): the smallest id each can reach.

    Alternates two steps until nothing changes: every id links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. Each step shuffles links only.
    """
    links = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    before = None
    while True:
        both = links.select("v", "u").union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        lower = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(lower, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("u <> v").union(lower.select("v", F.col("m").alias("u"))).distinct()
        links = settled(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("v").alias("doc_id"), F.col("u").alias("component"))
        before = now


def ngram_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles (its distinct n-grams) and component_id.

    Words are runs without white space, ASCII case ignored. ``component_id`` is the smallest
    doc_id that links reach from the document, itself included. Documents with no words, or
    null text, have no n-grams and are linked with nothing. Rows that share a doc_id are one
    document; rows without doc_id are linked with nothing and have no component. Only the
    columns doc_id and text are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = settled(_short_lists(texts, words, percent))
    named = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("class_a", "class_b").agg(F.min("doc_id").alias("first_id"))
    firsts = named.join(small_side(classes.select(F.col("first_id").alias("doc_id")).distinct()), "doc_id", "left_semi")

    on_list = Window.partitionBy("ngram")
    # n, place and typical share one number, as most of these rows only travel to be found alone on their list
    spot = F.shiftleft("n", 32) + F.shiftleft(F.col("place").cast("long"), 8) + F.col("typical")
    n, place = F.shiftright("spot", 32), F.shiftright(F.col("spot").bitwiseAND(0xFFFFFFFF), 8)
    lists = settled(
        firsts.select("doc_id", "n", "typical", F.posexplode("short").alias("place", "ngram"))
        .select("doc_id", "ngram", spot.alias("spot"))
        .withColumn("length", F.count("*").over(on_list))
        .withColumn("leader", F.max(F.struct(F.col("spot").bitwiseAND(255), "doc_id", n.alias("n"))).over(on_list))
        .where("length > 1")
        .select("doc_id", "ngram", n.alias("n"), place.alias("place"), F.col("leader.doc_id").alias("leader"), F.col("leader.n").alias("leader_n"))
    )
    reached = components(_overlapping(_best_leaders(lists, percent), sets, texts, words, percent))
    found = _overlapping(_remaining_pairs(_with_masks(_still_open(lists, reached), firsts), percent), sets, texts, words, percent)
    reached = components(reached.select(F.col("component").alias("a"), F.col("doc_id").alias("b")).union(found))

    by_class = classes.join(reached.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select("class_a", "class_b", F.coalesce("component", "first_id").alias("component"))
    return sets.drop("short", "typical", "bitmap", "mask").join(by_class, ["class_a", "class_b"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id")).alias("component_id"))


def _least_meetings(na: Column, nb: Column, percent: int) -> Column:
    """On how many short lists two linked sets must meet: the required overlap less all that the long lists could add."""
    overlap = F.ceil((na + nb) * percent / (100 + percent) - 1e-9)
    return overlap - F.ceil(F.greatest(na, nb) * percent / 100 - 1e-9) + 1


def _similar_size(na: Column, nb: Column, percent: int) -> Column:
    return (na * 100 >= nb * percent) & (nb * 100 >= na * percent)


def _best_leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Each document with the leader it meets most, if that is often enough.

    A list is led by the document with the largest part of frequent n-grams: in a group of
    edited copies, the one closest to all others. A leader leads only some of the lists it is
    on, so pairs may be missed here; the lists that stay open are merged in full later.
    """
    met = lists.where("doc_id <> leader").groupBy("doc_id", "n", "leader", "leader_n").agg(F.count("*").alias("c"))
    often = _similar_size(F.col("n"), F.col("leader_n"), percent) & (F.col("c") >= _least_meetings(F.col("n"), F.col("leader_n"), percent))
    best = met.where(often).groupBy("doc_id").agg(F.max_by("leader", F.struct("c", -F.col("leader"))).alias("leader"))
    return best.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))


def _still_open(lists: DataFrame, reached: DataFrame) -> DataFrame:
    """The lists whose documents lie in several components."""
    on_list = Window.partitionBy("ngram")
    return (
        lists.drop("leader", "leader_n")
        .join(small_side(reached), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn("low", F.min("component").over(on_list))
        .withColumn("high", F.max("component").over(on_list))
        .where("low <> high")
        .drop("low", "high")
    )


def _with_masks(open_lists: DataFrame, sets: DataFrame) -> DataFrame:
    """``open_lists`` with the masks of the documents on crowded lists, null on all others."""
    counted = settled(open_lists.withColumn("on_list", F.count("*").over(Window.partitionBy("ngram"))))
    crowded = counted.where(F.col("on_list") >= CROWDED).join(sets.select("doc_id", "mask"), "doc_id")
    return counted.where(F.col("on_list") < CROWDED).withColumn("mask", F.lit(None).cast("array<long>")).unionByName(crowded).drop("on_list")


def _masks_allow(percent: int) -> Column:
    """Whether two sets may be similar enough by their masks: a bit in one only is an n-gram that the other lacks."""

    def only_in(one: str, other: str) -> Column:
        bits = [F.bit_count(F.get(one, F.lit(k)).bitwiseAND(F.bitwise_not(F.get(other, F.lit(k))))) for k in range(MASK_WORDS)]
        return sum(bits[1:], bits[0])

    shared = F.least(F.col("na") - only_in("mask_a", "mask_b"), F.col("nb") - only_in("mask_b", "mask_a"))
    return F.coalesce(100 * shared >= percent * (F.col("na") + F.col("nb") - shared), F.lit(True))


def _remaining_pairs(open_lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that may still be linked.

    Linked sets meet on at least m short lists. The first of these lists, in the common order,
    has m - 1 others after it in both sets, so it is not among the last m - 1 of either: only
    meetings on such lists count. An edited copy begins with its own rare n-grams, which
    nobody shares, and so meets few others here. On crowded lists, where a family of looser
    copies would pair up in full, masks rule out most pairs before they are formed.
    """

    def side(k: str) -> DataFrame:
        short = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1
        return open_lists.select("ngram", F.col("doc_id").alias(k), F.col("n").alias(f"n{k}"), F.col("component").alias(f"c{k}"), (short - F.col("place")).alias(f"after_{k}"), F.col("mask").alias(f"mask_{k}"))

    least = _least_meetings(F.col("na"), F.col("nb"), percent)
    may_link = _similar_size(F.col("na"), F.col("nb"), percent) & (F.col("after_a") >= least) & (F.col("after_b") >= least)
    return side("a").join(side("b"), "ngram").where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & may_link & _masks_allow(percent)).select("a", "b").distinct()
