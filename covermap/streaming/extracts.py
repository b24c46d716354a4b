"""Structured Streaming jobs over supplier extract lines.

Lines are read with ``readStream`` and a declared schema from a folder (or
glob) where extract files land. Every job keeps its progress in a
checkpoint location under the shared checkpoint folder, so a stopped or
failed query restarts from its last committed micro-batch.

* ``ingest_lines``        exactly-once clean line table, partitioned by file.
* ``latest_supplier``     latest line per practice, as a streaming aggregate
                          whose state is kept in the checkpoint.
* ``coverage_counts``     the coverage table, rewritten after each batch from
                          the latest-line state and the membership sheet.

None of them uses a watermark on arrival time: a late line of any delay
must still count, and every piece of state is bounded by the number of
practices or of (file, line) keys already written to the output table, not
by a time window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from covermap.operators import coverage as cov
from covermap.operators import memberships as mem
from covermap.operators.extracts import LINE_KEY, with_parsed_extract_date
from covermap.sources import sinks
from covermap.sources.tables import EXTRACT_SCHEMA

INGEST_COLUMNS = [
    "source_file",
    "line_no",
    "practice_code",
    "supplier_name",
    "pcn_code",
    "extract_date",
    "parsed_extract_date",
    "ingested_at",
]
LATEST_COLUMNS = ["practice_code", "source_file", "line_no", "supplier_name"]


def read_extract_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract lines as a stream from the parquet files in ``folder``, with the declared schema.

    ``name_glob`` limits the stream to matching file names; files landing
    later in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def keep_later(rows: DataFrame) -> DataFrame:
    """Per practice the line with the greatest (source_file, line_no).

    Used both as the streaming aggregate and as the merge rule of the keyed
    table, so applying it twice or in any order gives the same rows.
    """
    return (
        rows.groupBy("practice_code")
        .agg(F.max(F.struct(*LINE_KEY, "supplier_name")).alias("l"))
        .select("practice_code", "l.source_file", "l.line_no", "l.supplier_name")
    )


def ingest_lines(
    spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each (source_file, line_no) once to a table partitioned by source_file.

    Each micro-batch drops repeats inside itself and then anti-joins the
    keys already in the table, reading only the partitions of the files the
    batch touches. The table is the deduplication state, so the query keeps
    no growing state store, and a replayed batch appends nothing new: with
    the checkpoint's offsets this makes the sink exactly-once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (its files, then the write); keep it once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean = with_parsed_extract_date(batch).select(*INGEST_COLUMNS).dropDuplicates(LINE_KEY)
            # Files of a first write that stopped halfway are no table yet; this write replaces them.
            started = sinks.table_exists(spark, table_path)
            if started:
                files = [r.source_file for r in clean.select("source_file").distinct().collect()]
                stored = spark.read.parquet(table_path).filter(F.col("source_file").isin(files))
                clean = clean.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti")
            clean.write.mode("append" if started else "overwrite").partitionBy("source_file").parquet(table_path)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The table that ``ingest_lines`` fills; empty as long as no line has come."""
    parsed = with_parsed_extract_date(spark.createDataFrame([], EXTRACT_SCHEMA))
    return spark.read.schema(parsed.select(*INGEST_COLUMNS).schema).parquet(table_path)


def latest_supplier(
    spark: SparkSession, lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the latest line per practice in a keyed table while lines stream in.

    A streaming aggregate (``max`` of the line ordering struct per practice,
    update mode) holds one row of state per practice in the checkpoint;
    each batch's changed practices are upserted into the keyed table with
    the same keep-the-later rule, so replays and late lines are harmless.
    """
    latest = keep_later(lines.filter(F.col("practice_code").isNotNull()))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_keyed(spark, batch, table_path, keep_later)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def coverage_counts(
    spark: SparkSession,
    lines: DataFrame,
    partner_rows: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the coverage table current while lines stream in.

    The membership sheet is checked once at start (two active rows for one
    practice stop the job). Each batch updates the latest line of the
    practices it touches (streaming aggregate state), stores them in a keyed
    latest-line table beside the output, and then rewrites the coverage
    table from that table and the sheet. A practice that moves to another
    supplier therefore leaves its old count: counts can fall as well as rise.
    """
    mem.assert_unique_active(partner_rows)
    latest_path = f"{table_path.rstrip('/')}_latest"
    latest = keep_later(lines.filter(F.col("practice_code").isNotNull()))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.upsert_keyed(spark, batch, latest_path, keep_later)
        current = sinks.read_keyed(spark, latest_path)
        table = cov.coverage_table(partner_rows, current)
        table.write.mode("overwrite").parquet(table_path)

    writer = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
