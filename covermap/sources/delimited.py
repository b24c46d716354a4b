"""Headed CSV files read into rows of text, keeping their line order.

Two entry points:

* ``read_csv_lines`` reads CSV files on storage with ``spark.read.csv``
  (splittable, no schema inference, so every value stays text) and numbers
  each file's records from the scan's own position.
* ``csv_member_rows`` parses files already held as binary members (e.g.
  inside zip bundles) with the standard ``csv`` module in a Spark task.

Both keep codes like ``70F`` or ``0123`` as text, keep quoted text exactly,
bind columns by header name and read the usual missing-value markers as null.
"""

from __future__ import annotations

import csv
import fnmatch
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing, as common spreadsheet and dataframe tools do.
NULL_TEXTS = frozenset(
    [
        "",
        "NA",
        "N/A",
        "n/a",
        "NULL",
        "null",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "None",
        "<NA>",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "1.#IND",
        "1.#QNAN",
        "-1.#IND",
        "-1.#QNAN",
    ]
)

# Columns of the practice-to-supplier mapping CSV: header name -> output name.
EXTRACT_CSV_COLUMNS = {"PRACTICE_CODE": "practice_code", "SUPPLIER_NAME": "supplier_name"}


class CsvHeaderError(ValueError):
    """Raised when a required header is missing."""


def read_csv_lines(spark, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Rows of the headed CSV files matching ``path`` (a file, folder or glob).

    Columns: source_file (file name), line_no (the record's position in its
    file, the first data record being 2), then ``columns`` (header name ->
    output name; default: every header, lower-cased). No schema is inferred,
    so every value is text; missing-value markers become null. All files need
    the same header; one with other names or another order stops the job.

    File order comes from the scan itself: the split's start offset in the
    file, then the row's position within the split. Numbering is a window
    per file, so one file's rows meet in one task; scale comes from many
    files, as with monthly extracts.
    """
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    wanted = columns or {c: c.lower() for c in raw.columns}
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise CsvHeaderError(f"CSV lacks headers {missing!r}")
    nulls = sorted(NULL_TEXTS - {""})
    located = raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        *[F.when(~F.col(f"`{h}`").isin(nulls), F.col(f"`{h}`")).alias(n) for h, n in wanted.items()],
    )
    order = Window.partitionBy("source_file").orderBy("_block", "_pos")
    return located.select(
        "source_file",
        (F.row_number().over(order) + 1).cast("bigint").alias("line_no"),
        *wanted.values(),
    )


def csv_records(blob: bytes, columns: dict[str, str]) -> list[tuple[int, list[str | None]]]:
    """(line_no, values) per data record; line_no is the record's first line (header = 1)."""
    text = blob.decode("utf-8-sig")
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
    header = next(reader, None)
    if header is None:
        return []
    index = {name: i for i, name in enumerate(header)}
    missing = [c for c in columns if c not in index]
    if missing:
        raise CsvHeaderError(f"CSV lacks headers {missing!r}")
    wanted = [index[c] for c in columns]
    out = []
    start = reader.line_num + 1
    for rec in reader:
        if rec:
            vals = [rec[i] if i < len(rec) else None for i in wanted]
            out.append((start, [None if v is None or v in NULL_TEXTS else v for v in vals]))
        start = reader.line_num + 1
    return out


def csv_member_rows(
    members: DataFrame, name_glob: str = "regmap-*.csv", columns: dict[str, str] | None = None
) -> DataFrame:
    """Rows of every member whose final name matches ``name_glob``."""
    columns = columns or EXTRACT_CSV_COLUMNS
    names = list(columns.values())
    schema = T.StructType(
        [
            T.StructField("bundle_id", T.LongType()),
            T.StructField("member_path", T.StringType()),
            T.StructField("line_no", T.LongType()),
        ]
        + [T.StructField(n, T.StringType()) for n in names]
    )
    base = F.substring_index(F.col("member_path"), "/", -1)
    like = "^" + fnmatch.translate(name_glob)
    files = members.filter(base.rlike(like)).select("bundle_id", "member_path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for bid, path, blob in zip(pdf["bundle_id"], pdf["member_path"], pdf["content"]):
                recs = csv_records(bytes(blob), columns)
                yield pd.DataFrame(
                    [(int(bid), path, n, *vals) for n, vals in recs],
                    columns=[f.name for f in schema.fields],
                )

    return files.mapInPandas(parse, schema)
