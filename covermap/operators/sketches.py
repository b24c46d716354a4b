"""Stored summaries of the practices in each monthly file, from which any range of files is counted.

A summary is a HyperLogLog sketch: a fixed number of bytes whatever the size of the file.
Sketches of several files merge into the sketch of their union, so a practice that appears in
all of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's size in bytes: a standard error of 0.4 percent.
SKETCH_SIZE = 16
SCHEMA = "sketch binary, source_file string"


def file_sketches(extracts: DataFrame) -> DataFrame:
    """One sketch of the practice codes of each file: source_file, sketch."""
    return extracts.groupBy("source_file").agg(F.hll_sketch_agg("practice_code", SKETCH_SIZE).alias("sketch"))


def store_sketches(extracts: DataFrame, path: str) -> None:
    """Store the sketch of every file among ``extracts``; those of other files stay as they are."""
    file_sketches(extracts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path)


def stored_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def distinct_practices_between(sketches: DataFrame) -> DataFrame:
    """The estimated number of different practices in each range of files, from their sketches alone.

    Per first file, the later files' sketches are merged one after another. There is one
    sketch per monthly file, so the table grows with the calendar only.
    """
    names = F.lit(sorted(row["source_file"] for row in sketches.select("source_file").collect())).cast("array<string>")
    ranges = sketches.select(F.explode(F.filter(names, lambda name: name <= F.col("source_file"))).alias("from_file"), F.col("source_file").alias("to_file"), "sketch")
    onward = Window.partitionBy("from_file").orderBy("to_file").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("from_file", "to_file", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(onward)).cast("double").alias("approx_practices"))
