"""From raw documents to an encoded training corpus, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last keep the columns of
``docs``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermap.llm.jobs import ratings, table
from covermap.llm.line_dedup import without_repeated_lines
from covermap.llm.mixing import mixed
from covermap.llm.ngram_join import ngram_components
from covermap.llm.pieces import PieceModel, encoded_documents
from covermap.llm.quality import tail_probabilities, train_quality
from covermap.llm.storage import small_side
from covermap.session import scratch_path


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents more likely junk than readable.

    Each row is judged by its own text, so repeated rows and those without an id fare alike;
    null and empty texts are dropped.
    """
    model = train_quality(docs, ratings(table(spark, tables_dir, "labels")))
    return docs.where(F.get(tail_probabilities(model, F.col("text")), F.lit(0)) >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages found earlier in the corpus; drop documents left without text.

    Rows without an id count as the earliest. Repeated rows are one document and stay alike.
    """
    cut = without_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of it.

    Rows without an id can't be told apart and all stay.
    """
    others = ngram_components(docs).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)
    repeated = small_side(kept.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents, each once at most, so that sources, languages and topics come closer to even shares.

    A document without an id is sampled by a hash of its text; repeated rows stay or go together.
    """
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    sampled = mixed(keyed.select(F.col("__key").alias("doc_id"), "text", "source", "lang"), repeat=False).where("sampled")
    return keyed.join(small_side(sampled.select(F.col("doc_id").alias("__key"))), "__key", "left_semi").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each row's text, with the model in the folder that TOKENIZER_DIR names; null texts have none."""
    return encoded_documents(docs, PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", keep_readable),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is kept in the shared checkpoint folder."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
