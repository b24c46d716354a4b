"""Training-data jobs over the tables in a folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .centroids import clustered
from .line_dedup import without_repeated_lines
from .mixing import mixed
from .ngram_join import ngram_components
from .pieces import PieceModel, encoded_documents
from .quality import graded_documents
from .toxicity import scored_toxicity
from .url_filter import Rule, judged_urls, path_of
from .voronoi_join import top_inner_products
from .vp_tree import nearest_by_inner_product
from .warc import read_archives, write_archives

#: Verdicts that hold whatever the reputation of a host.
URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for junk, 1 for readable but toxic text, 2 for good text."""
    return labels.select("doc_id", (F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))).alias("grade"))


def vector_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of each vector whose id is divisible by 20."""
    return nearest_by_inner_product(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def vector_top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products with other vectors, for each vector whose id is divisible by 50."""
    return top_inner_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    records = read_archives(write_archives(table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def encoded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, with the model in the folder that TOKENIZER_DIR names."""
    model = PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded_documents(table(spark, tables_dir, "documents"), model)


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling rates that even out sources, languages and topics, and the documents they select."""
    return mixed(table(spark, tables_dir, "documents"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of passages that repeat over several lines or one long one."""
    return without_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text")


def document_grades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade, tail probabilities and selection of every document."""
    return graded_documents(table(spark, tables_dir, "documents"), ratings(table(spark, tables_dir, "labels")))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    return scored_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate component: five-word shingles, Jaccard similarity from 0.8."""
    return ngram_components(table(spark, tables_dir, "documents"))


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 64-component vectors in 40 clusters, after five rounds of moving the centroids."""
    return clustered(table(spark, tables_dir, "embeddings"), size=64)


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Whether a page's text is readable and not toxic, where that is known: page_id, good.

    The last part of a page's path starts with the number of the document it shows; the
    document's labels are the page's outcome.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})[^/]*/?$", 1)
    shown = pages.select("page_id", F.when(number != "", number).cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    return shown.join(ratings(labels), "doc_id").select("page_id", (F.col("grade") == 2).alias("good"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's share of good pages."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_urls(pages, page_outcomes(pages, table(spark, tables_dir, "labels")), URL_RULES)
