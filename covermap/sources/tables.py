"""Readers for the raw input tables, stored as one parquet dataset per table.

Every job reads through these functions, so column pruning and filter
pushdown reach the parquet scan: callers select only the columns they need
and Catalyst pushes their filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUPPLIER_EXTRACTS = "supplier_extracts"
PARTNER_ROWS = "partner_rows"
PCN_FEATURES = "pcn_features"
CRAWLED_PAGES = "crawled_pages"
CRAWL_ENTRIES = "crawl_entries"
BUNDLE_FILES = "bundle_files"
WEEKLY_BUNDLES = "weekly_bundles"

# Columns of the monthly practice-to-supplier extract lines.
EXTRACT_COLUMNS = [
    "source_file",
    "line_no",
    "publication",
    "extract_date",
    "practice_code",
    "practice_name",
    "practice_postcode",
    "sub_icb_code",
    "pcn_code",
    "pcn_name",
    "supplier_name",
    "ingested_at",
]

EXTRACT_SCHEMA = (
    "source_file STRING, line_no BIGINT, publication STRING, extract_date STRING, "
    "practice_code STRING, practice_name STRING, practice_postcode STRING, "
    "sub_icb_code STRING, pcn_code STRING, pcn_name STRING, supplier_name STRING, "
    "ingested_at TIMESTAMP_NTZ"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def supplier_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SUPPLIER_EXTRACTS)


def partner_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PARTNER_ROWS)


def pcn_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PCN_FEATURES)


def crawled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CRAWLED_PAGES)


def crawl_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CRAWL_ENTRIES)


def bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BUNDLE_FILES)


def weekly_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WEEKLY_BUNDLES)
