"""SentencePiece encoding and decoding with a given model, as a relational lattice over words.

Text is cut into words, each with the spaces before it, which no piece crosses. For the
corpus's frequent words a lattice is built with Spark: all substrings up to the longest
piece, joined to the piece table, give a word's edges; they are grouped by word, and a fold
picks the path. A unigram model takes the path of the highest score (Viterbi); a BPE model
takes the one that its merges lead to, best score first. The resulting table of words has a
fixed size bound, so every task gets it whole. Words beyond it are encoded by the
sentencepiece library where they occur, which gives the same pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

#: Words in the table of encoded words, at most, and the characters of its longest word.
FREQUENT = 100_000
LONGEST_WORD = 40
#: Tasks that share the lattice of the frequent words.
LATTICE_TASKS = 64
#: Distinct words counted together before their counts are given out.
COUNTED_TOGETHER = 100_000
#: Rare words a task remembers.
REMEMBERED = 50_000

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
NORMAL, USER_DEFINED, BYTE = 1, 4, 6


@dataclass(frozen=True)
class PieceModel:
    """A model file's content, shared with tasks as bytes."""

    content: bytes

    @classmethod
    def read(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls(file.read())

    def parsed(self):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.content)
        plain = model.normalizer_spec
        if plain.precompiled_charsmap or plain.remove_extra_whitespaces or not plain.add_dummy_prefix or not model.trainer_spec.byte_fallback:
            raise ValueError("only models with identity normalisation, dummy prefix and byte fallback are supported")
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p.piece) for p in model.pieces):
            raise ValueError("the model has pieces that cross words")
        return model


def words_of(text: str) -> list[str]:
    return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The most frequent words of all texts, as a table (word)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def given() -> pa.RecordBatch:
            often = [(w, n) for w, n in counts.items() if n > 2 and len(w) <= LONGEST_WORD]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "found"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py() or ""))
                if len(counts) > COUNTED_TOGETHER:
                    yield given()
                    counts.clear()
        yield given()

    return texts.select("text").mapInArrow(count, "word string, found long").groupBy("word").agg(F.sum("found").alias("found")).orderBy(F.desc("found"), "word").limit(most).select("word")


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """(word, ids) for a table of distinct words, by the lattice."""
    parsed = model.parsed()
    rows = [(p.piece, i, float(p.score)) for i, p in enumerate(parsed.pieces) if p.type in (NORMAL, USER_DEFINED)]
    pieces = words.sparkSession.createDataFrame(rows, "piece string, id int, score double")
    by_byte = {p.piece: i for i, p in enumerate(parsed.pieces) if p.type == BYTE}
    bytes_ids = F.array(*[F.lit(by_byte[f"<0x{b:02X}>"]) for b in range(256)])
    longest = max(len(piece) for piece, _, _ in rows)
    lowest = min(score for _, _, score in rows) - 10

    size = F.length("word")
    starts = words.repartition(LATTICE_TASKS, "word").select("word", F.explode(F.sequence(F.lit(1), size)).alias("a"))
    spans = starts.select("word", "a", F.explode(F.sequence(F.col("a") + 1, F.least(F.col("a") + longest, size + 1))).alias("b"))
    joined = spans.withColumn("piece", F.substring("word", F.col("a"), F.col("b") - F.col("a"))).join(F.broadcast(pieces), "piece", "left").where("id IS NOT NULL OR b = a + 1")
    code = F.hex(F.encode("piece", "UTF-8"))
    spelled = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda k: F.get(bytes_ids, F.conv(F.substring(code, k, F.lit(2)), 16, 10).cast("int")))
    edges = joined.select("word", "a", "b", F.coalesce("score", F.lit(lowest)).alias("score"), F.when(F.col("id").isNotNull(), F.array("id")).otherwise(spelled).alias("ids"))
    lattice = edges.groupBy("word").agg(F.collect_list(F.struct("a", "b", "score", "ids")).alias("edges"))
    if parsed.trainer_spec.model_type == 1:
        return lattice.select("word", _best_path(F.col("edges"), F.length("word")).alias("ids"))
    by_ends = F.map_from_entries(F.transform("edges", lambda e: F.struct(e["a"] * 1000 + e["b"], F.struct(e["score"], e["ids"].alias("ids")))))
    return lattice.select("word", by_ends.alias("table")).select("word", _merged_path(F.col("table"), F.length("word")).alias("ids"))


def _best_path(edges: Column, size: Column) -> Column:
    """Viterbi: for each position in turn, the highest-scored way to reach it."""
    way = "array<struct<score: double, ids: array<int>>>"

    def reach(ways: Column, at: Column) -> Column:
        ending = F.filter(edges, lambda e: e["b"] == at)
        options = F.transform(ending, lambda e: F.struct((F.get(ways, e["a"] - 1)["score"] + e["score"]).alias("score"), F.concat(F.get(ways, e["a"] - 1)["ids"], e["ids"]).alias("ids")))
        return F.concat(ways, F.array(F.array_max(options)).cast(way))

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids"))).cast(way)
    return F.aggregate(F.sequence(F.lit(2), size + 1), start, reach, lambda ways: F.get(ways, size)["ids"])


def _merged_path(table: Column, size: Column) -> Column:
    """Byte-pair merges: from single characters, join the best-scored neighbours until none form a piece.

    ``table`` maps 1000 * start + end of each edge to its score and ids.
    """

    def merge(cuts: Column, _: Column) -> Column:
        inner = F.slice(cuts, F.lit(2), F.greatest(F.size(cuts) - 2, F.lit(0)))
        options = F.transform(inner, lambda cut, k: F.struct(F.try_element_at(table, F.get(cuts, k) * 1000 + F.get(cuts, k + 2))["score"].alias("score"), (-cut).alias("cut")))
        best = F.array_max(F.filter(options, lambda o: o["score"].isNotNull()))
        return F.when(best.isNull(), cuts).otherwise(F.filter(cuts, lambda cut: cut != -best["cut"]))

    def ids(cuts: Column) -> Column:
        return F.flatten(F.transform(F.slice(cuts, F.lit(1), F.size(cuts) - 1), lambda cut, k: F.try_element_at(table, cut * 1000 + F.get(cuts, k + 1))["ids"]))

    return F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(1), size + 1), merge, ids)


@lru_cache(maxsize=2)
def _library(content: bytes) -> tuple[SentencePieceProcessor, int]:
    library = SentencePieceProcessor(model_proto=content)
    return library, len(library.encode("\n"))


class _Words(dict):
    """Word to piece ids (as int32 bytes); words outside the table are encoded when first asked for."""

    def __init__(self, table: dict[str, bytes], content: bytes):
        super().__init__(table)
        self.table, (self.library, self.lead) = table, _library(content)

    def __missing__(self, word: str) -> bytes:
        # the library puts a space before any text, so other words go after a line break that is then taken off
        ids = self.library.encode(word[1:].replace(SPACE, " ")) if word[0] == SPACE and len(word) > 1 else self.library.encode("\n" + word.replace(SPACE, " "))[self.lead :]
        found = np.array(ids, dtype=np.int32).tobytes()
        if len(self) > len(self.table) + REMEMBERED:
            self.clear()
            self.update(self.table)
        self[word] = found
        return found


def spellings(model: PieceModel) -> list[bytes]:
    """The bytes that each piece stands for."""
    return [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b"" for p in model.parsed().pieces]


def _spell(ids: np.ndarray, spelled: list[bytes]) -> str:
    return b"".join([spelled[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model: PieceModel, most: int = FREQUENT) -> Column:
    """A struct column for each whole ``text`` in ``docs``: ids (its pieces), and restored: whether they spell the text again.

    Null and empty texts have no pieces. Each text is decoded where it was encoded, so no second worker reads the ids.
    """
    table = encode_words(frequent_words(docs, most), model).toPandas()
    known = {word: np.asarray(ids, dtype=np.int32).tobytes() for word, ids in zip(table["word"], table["ids"], strict=True)}
    shared = docs.sparkSession.sparkContext.broadcast((known, model.content))
    spelled = spellings(model)

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _Words(*shared.value)
        for texts in batches:
            found, restored = [], []
            for text in texts:
                text = text.as_py() or ""
                found.append(b"".join([words[w] for w in words_of(text)]))
                restored.append(_spell(np.frombuffer(found[-1], dtype=np.int32), spelled) == text)
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
            yield pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], ["ids", "restored"])

    return encode(F.col("text"))


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """The text that a column of piece ids stands for."""
    spelled = spellings(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        return pa.array([_spell(flat[a:b], spelled) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return decode(ids)


def encoded_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: doc_id, ids, n_tokens, and restored: whether decoding gives back the text.

    Null texts count as empty ones, which have no pieces.
    """
    found = docs.select("doc_id", encode_texts(docs, model).alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").alias("n_tokens"), "found.restored")
