"""Writers for job outputs.

* ``write_csv``        headed CSV, quoting as spreadsheet tools expect.
* ``write_lines``      pre-formatted text lines as one ordered file.
* ``write_partitioned`` parquet partitioned by a column, hot values spread.
* ``upsert_keyed``     merge a batch into a maintained table.
* ``read_keyed``       the current rows of such a table.

A maintained table has two copies. A merge reads the newer one and overwrites the other, which
becomes the newer one once its write has completed. A merge that stops halfway thus changes
nothing, and old rows never pile up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPIES = ("copy_a", "copy_b")
MERGES = "_merges"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headed CSV; doubled quotes, no trimming, empty stays empty."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "line") -> None:
    """Overwrite ``path`` with one text file holding ``text_col`` ordered by ``order_col``.

    The output is a single file by design (an export for people and
    spreadsheet tools), so one task writes it. That task reads finished lines
    only: they are made by as many tasks as their own plan has.
    """
    (
        lines.select(order_col, text_col)
        .repartition(1)
        .sortWithinPartitions(order_col)
        .select(text_col)
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, spread_by: str, tasks_per_value: int = 16
) -> None:
    """Overwrite ``path`` with ``df`` as parquet partitioned by ``partition_col``.

    Rows of one partition value go to up to ``tasks_per_value`` write tasks
    (chosen by a hash of ``spread_by``), so a hot value is not one task.
    """
    spread = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(tasks_per_value))
    (
        df.repartition(F.col(partition_col), spread)
        .write.mode("overwrite")
        .partitionBy(partition_col)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has completed; a half-written folder is no table."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def _newest_copy(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The number of merges so far and the copy that holds their result."""
    found = [(0, None)]
    for copy in COPIES:
        if table_exists(spark, f"{path}/{copy}"):
            first = spark.read.parquet(f"{path}/{copy}").select(MERGES).first()
            found.append((first[MERGES] if first else 0, copy))
    return max(found, key=lambda f: (f[0], f[1] or ""))


def upsert_keyed(spark: SparkSession, batch: DataFrame, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the maintained table at ``path``.

    ``merge(old_and_new)`` receives the stored rows and the batch (same columns) and returns
    the rows to store. Merging a batch again leaves the table as it was if ``merge`` is
    idempotent, for example when it keeps the greatest version of a key. A table takes one
    writer at a time.
    """
    merges, newest = _newest_copy(spark, path)
    if newest:
        batch = read_keyed(spark, path).unionByName(batch)
    other = COPIES[0] if newest != COPIES[0] else COPIES[1]
    merge(batch).withColumn(MERGES, F.lit(merges + 1)).write.mode("overwrite").parquet(f"{path}/{other}")


def has_been_merged(spark: SparkSession, path: str) -> bool:
    """Whether a maintained table has been started at ``path``."""
    return _newest_copy(spark, path)[1] is not None


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a maintained table; they can be read until the second merge from now."""
    return spark.read.parquet(f"{path}/{_newest_copy(spark, path)[1]}").drop(MERGES)
