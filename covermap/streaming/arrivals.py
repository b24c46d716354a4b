"""The daily intake of extract lines, kept while they stream in.

``folder`` holds four tables: ``lines`` (what arrived, with the number of copies), ``files``
(each file's first arrival), ``late_lines`` and ``days``, the result. Each batch adds its lines
and then works out the months anew that it touches. Every write replaces what the same batch
wrote before, so a restart neither loses nor doubles a line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covermap.operators.extracts import LINE_KEY, per_file
from covermap.sources import sinks

#: Lines that come so many days after their file's first line are late.
LATE_AFTER_DAYS = 14
MONTH = "arrival_month"
LINES = "source_file string, line_no long, practice_code string, ingested_at timestamp_ntz, copies long, arrival_month date, batch long"
DAYS = "arrival_day date, on_time_lines long, late_lines long, repeated_lines long, new_files long"


def _first_arrivals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(F.min("first_line_at").alias("first_line_at"))


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions that ``rows`` fall into; a month that holds most rows is written by several tasks."""
    rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def late_line_table(spark: SparkSession, folder: str) -> DataFrame:
    """The late lines, with the first arrival of their file."""
    return spark.read.schema(f"{LINES.rsplit(', ', 2)[0]}, first_line_at timestamp_ntz, {MONTH} date").parquet(f"{folder}/late_lines")


def intake_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day on which lines arrived."""
    return spark.read.schema(f"{DAYS}, {MONTH} date").parquet(f"{folder}/days").drop(MONTH)


def _refresh(spark: SparkSession, folder: str, months: list, files: DataFrame) -> None:
    """Work out the late lines and day counts of some months from the stored lines."""
    stored = spark.read.schema(LINES).parquet(f"{folder}/lines").where(F.col(MONTH).isin(months))
    lines = stored.groupBy(*LINE_KEY, "practice_code", "ingested_at", MONTH).agg(F.sum("copies").alias("copies"))
    late = F.col("ingested_at") > F.col("first_line_at") + F.make_dt_interval(days=F.lit(LATE_AFTER_DAYS))
    lines = lines.join(per_file(files), "source_file").withColumn("late", late)
    _replace(lines.where("late").drop("late"), f"{folder}/late_lines", MONTH)
    counts = lines.groupBy(F.to_date("ingested_at").alias("arrival_day"), MONTH).agg(
        F.count_if(~F.col("late")).alias("on_time_lines"), F.count_if("late").alias("late_lines"), F.sum(F.col("copies") - 1).alias("repeated_lines")
    )
    new = files.groupBy(F.to_date("first_line_at").alias("arrival_day")).agg(F.count(F.lit(1)).alias("new_files"))
    days = counts.join(new, "arrival_day", "left").withColumn("new_files", F.coalesce("new_files", F.lit(0)))
    _replace(days, f"{folder}/days", MONTH)


def arrivals_per_day(spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the intake per day and the table of late lines while extract lines stream in.

    Lines may come in any order. When a batch brings an earlier first line of a known file,
    the months that hold lines of that file are worked out anew as well.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            arrived = batch.groupBy(*LINE_KEY, "practice_code", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
            month = F.trunc(F.to_date("ingested_at"), "month")
            _replace(arrived.select("*", month.alias(MONTH), F.lit(batch_id).alias("batch")), f"{folder}/lines", MONTH, "batch")
            firsts = _first_arrivals(batch.select("source_file", F.col("ingested_at").alias("first_line_at")))
            months = {row[MONTH] for row in batch.select(month.alias(MONTH)).distinct().collect()}
            files = firsts
            if sinks.has_been_merged(spark, f"{folder}/files"):
                known = sinks.read_keyed(spark, f"{folder}/files")
                files = _first_arrivals(known.unionByName(firsts))
                moved = firsts.join(known.withColumnRenamed("first_line_at", "known_at"), "source_file").where("first_line_at < known_at")
                theirs = spark.read.schema(LINES).parquet(f"{folder}/lines").join(per_file(moved), "source_file", "left_semi")
                months |= {row[MONTH] for row in theirs.select(MONTH).distinct().collect()}
            _refresh(spark, folder, sorted(months), files)
            # Last, so that a batch that is sent again finds the files as they were.
            sinks.upsert_keyed(spark, firsts, f"{folder}/files", _first_arrivals)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
