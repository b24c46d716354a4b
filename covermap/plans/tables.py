"""Maintained tables: the latest line per practice kept by upserts, and membership history.

Both are parquet tables that ``sources.sinks`` merges batches into; merging a
batch again leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermap.operators import extracts as ext
from covermap.operators import graph
from covermap.operators import memberships as mem
from covermap.operators import sketches
from covermap.session import scratch_path
from covermap.sources import sinks
from covermap.sources import tables

LATEST_COLUMNS = ["practice_code", "source_file", "line_no", "supplier_name", "pcn_code", "sub_icb_code"]
HISTORY_KEY = ["practice_code", "pcn_code", "start_date"]
HISTORY_COLUMNS = [
    "practice_code",
    "pcn_code",
    "start_date",
    "end_date",
    "valid_from",
    "valid_to",
    "is_current",
    "first_sheet_row",
]


def keep_latest_line(rows: DataFrame) -> DataFrame:
    """Merge rule of the latest-line table: per practice the greatest (source_file, line_no).

    Arrival order never matters, so a late line of an older file cannot
    replace a newer one, and merging a batch twice changes nothing.
    """
    return ext.latest_line_per_practice(rows, LATEST_COLUMNS).select(*LATEST_COLUMNS)


def merge_latest_lines(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Upsert a batch of extract lines into the latest-line table at ``table_path``."""
    lines = batch.filter(F.col("practice_code").isNotNull()).select(*LATEST_COLUMNS)
    sinks.upsert_keyed(spark, lines, table_path, keep_latest_line)


def latest_supplier_upsert_job(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, merge_unit: str = "quarter"
) -> DataFrame:
    """Keep the latest line per practice current by merging the lines in arrival-day batches.

    Batches are the lines of one calendar day of ``ingested_at``, merged in
    ascending day order. Because the merge keeps the greater (source_file,
    line_no) per practice, which is associative and ignores order, the days
    of one arrival month are merged in one pass: the table after that pass
    equals the table after merging those days one by one, at a fraction of
    the jobs. ``merge_unit`` is the run of days merged per pass ('quarter',
    'month', 'week' or 'day'); only the list of those periods reaches the
    driver, and each pass scans the lines of its own time range.
    """
    table_path = table_path or scratch_path(spark, f"latest-upsert-{uuid.uuid4().hex}")
    lines = tables.supplier_extracts(spark, tables_dir)
    period = F.date_trunc(merge_unit, F.to_date("ingested_at")).cast("date")
    length = {"quarter": "3 months", "month": "1 month", "week": "7 days", "day": "1 day"}[merge_unit]
    periods = [r.p for r in lines.select(period.alias("p")).distinct().orderBy("p").collect()]
    for start in periods:
        if start is None:
            batch = lines.filter(F.col("ingested_at").isNull())
        else:
            begin = F.lit(start).cast("timestamp_ntz")
            batch = lines.filter((F.col("ingested_at") >= begin) & (F.col("ingested_at") < begin + F.expr(f"INTERVAL {length}")))
        merge_latest_lines(spark, batch, table_path)
    if not periods:
        merge_latest_lines(spark, lines, table_path)
    return sinks.read_keyed(spark, table_path).select(*LATEST_COLUMNS)


def merge_history(old_and_new: DataFrame) -> DataFrame:
    """Merge rule of the membership history table.

    Rows are distinct (practice, network, start, end). The rows that a sheet
    holds for a practice, network and start (nulls equal) replace all stored
    ones, so a corrected, added or removed end date leaves no old row behind;
    ``first_sheet_row`` is the smallest sheet row of the combination.
    """
    rows = old_and_new.groupBy(*HISTORY_KEY, "end_date", "_incoming").agg(
        F.first("valid_from").alias("valid_from"),
        F.first("valid_to").alias("valid_to"),
        F.first("is_current").alias("is_current"),
        F.min("first_sheet_row").alias("first_sheet_row"),
    )
    reloaded = F.max("_incoming").over(Window.partitionBy(*HISTORY_KEY))
    return (
        rows.withColumn("_reloaded", reloaded)
        .filter(F.col("_incoming") == F.col("_reloaded"))
        .drop("_reloaded")
        .withColumn("_incoming", F.lit(False))
    )


def merge_membership_sheet(spark: SparkSession, partner_rows: DataFrame, table_path: str) -> None:
    """Merge one load of the partner sheet into the history table at ``table_path``."""
    incoming = mem.membership_intervals(partner_rows).withColumn("_incoming", F.lit(True))
    sinks.upsert_keyed(spark, incoming, table_path, merge_history)


def membership_history_job(
    spark: SparkSession, tables_dir: str, table_path: str | None = None
) -> DataFrame:
    """Membership intervals with parsed dates, kept as a merged history table."""
    table_path = table_path or scratch_path(spark, f"membership-history-{uuid.uuid4().hex}")
    merge_membership_sheet(spark, tables.partner_rows(spark, tables_dir), table_path)
    return sinks.read_keyed(spark, table_path).select(*HISTORY_COLUMNS)


def network_merge_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks linked through practices that moved between them, by connected component."""
    return graph.network_components(tables.partner_rows(spark, tables_dir))


def distinct_practices_between_job(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Different practices in every range of monthly files, from one stored sketch per file."""
    table_path = table_path or scratch_path(spark, f"practice-sketches-{uuid.uuid4().hex}")
    sketches.store_sketches(tables.supplier_extracts(spark, tables_dir), table_path)
    return sketches.distinct_practices_between(sketches.stored_sketches(spark, table_path))
