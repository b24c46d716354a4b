"""One named sheet of XLSX workbooks as rows of text, with the standard library only.

An XLSX file is a zip of XML parts. The workbook part lists sheets by name
and relationship id; the relationships part maps that id to the sheet's
XML; strings live either in the shared-strings part (plain or rich-text
runs) or inline in the cell. Values are returned as the text stored in the
cell; numbers are not reformatted. Runs inside Spark tasks, one workbook at
a time.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


class SheetError(ValueError):
    """Raised when the named sheet or a required header is missing."""


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of ``t`` elements, skipping phonetic runs."""
    if node.tag == f"{NS_MAIN}t":
        return node.text or ""
    return "".join(_text_of(child) for child in node if child.tag != f"{NS_MAIN}rPh")


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    root = ET.fromstring(zf.read(path))
    out = []
    for si in root.iter(f"{NS_MAIN}si"):
        parts = []
        for child in si:
            if child.tag == f"{NS_MAIN}t":
                parts.append(child.text or "")
            elif child.tag == f"{NS_MAIN}r":
                parts.append("".join((t.text or "") for t in child.iter(f"{NS_MAIN}t")))
        out.append("".join(parts))
    return out


def _sheet_paths(zf: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets, shared = {}, None
    for rel in rels.iter(f"{NS_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared = path
    sheets = {}
    for sheet in wb.iter(f"{NS_MAIN}sheet"):
        rid = sheet.get(f"{NS_REL}id")
        sheets[sheet.get("name")] = targets.get(rid)
    return sheets, shared


def read_sheet(blob: bytes, sheet_name: str) -> list[tuple[int, dict[int, str]]]:
    """(row_number, {column_index: text}) for every row element holding a cell."""
    with zipfile.ZipFile(io.BytesIO(blob)) as zf:
        sheets, shared_path = _sheet_paths(zf)
        if sheet_name not in sheets or sheets[sheet_name] not in zf.namelist():
            raise SheetError(f"workbook has no sheet named {sheet_name!r}")
        shared = _shared_strings(zf, shared_path)
        root = ET.fromstring(zf.read(sheets[sheet_name]))
    rows = []
    next_row = 1
    for row in root.iter(f"{NS_MAIN}row"):
        rnum = int(row.get("r")) if row.get("r") else next_row
        next_row = rnum + 1
        cells: dict[int, str] = {}
        next_col = 0
        any_cell = False
        for c in row.iter(f"{NS_MAIN}c"):
            any_cell = True
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _col_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t")
            if kind == "inlineStr":
                node = c.find(f"{NS_MAIN}is")
                value = _text_of(node) if node is not None else None
            else:
                v = c.find(f"{NS_MAIN}v")
                raw = v.text if v is not None else None
                if kind == "s" and raw is not None:
                    value = shared[int(raw)]
                else:
                    value = raw
            if value is not None:
                cells[col] = value
        if any_cell:
            rows.append((rnum, cells))
    return rows


def sheet_records(
    blob: bytes, sheet_name: str, headers: dict[str, str]
) -> list[tuple[int, list[str | None]]]:
    """Rows after the header row, with the columns whose header text matches ``headers``.

    ``headers`` maps exact header text (line breaks as ``\\n``) to output
    names; the result lists values in the order of ``headers``.
    """
    rows = read_sheet(blob, sheet_name)
    header = next((cells for rnum, cells in rows if rnum == 1), None)
    if header is None:
        raise SheetError(f"sheet {sheet_name!r} has no header row")
    by_text = {text.replace("\r\n", "\n"): col for col, text in header.items()}
    missing = [h for h in headers if h not in by_text]
    if missing:
        raise SheetError(f"sheet {sheet_name!r} lacks headers {missing!r}")
    cols = [by_text[h] for h in headers]
    return [(rnum, [cells.get(c) for c in cols]) for rnum, cells in rows if rnum > 1]


# Membership sheet of the partner workbook and its required headers
# (exact text; line breaks are part of the header).
PARTNER_SHEET = "Core Partner Details"
PARTNER_HEADERS = {
    "Partner\nOrganisation\nCode": "practice_code",
    "PCN Code": "pcn_code",
    "Practice\nParent\nSub ICB Loc Code": "sub_icb_code",
    "Practice to PCN\nRelationship\nEnd Date": "end_date",
}


def workbook_files(spark, path: str) -> DataFrame:
    """Workbooks on storage (file, folder or glob) as member rows for ``partner_sheet_rows``.

    Each file is one row, read whole by Spark's binary file source; the
    bundle id is null and the member path is the file's path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return files.select(
        F.lit(None).cast("bigint").alias("bundle_id"),
        F.col("path").alias("member_path"),
        "content",
    )


def partner_sheet_rows(
    members: DataFrame, sheet_name: str = PARTNER_SHEET, headers: dict[str, str] | None = None
) -> DataFrame:
    """Membership rows of every ``.xlsx`` member: bundle_id, member_path, row_number, mapped columns."""
    headers = headers or PARTNER_HEADERS
    names = list(headers.values())
    schema = T.StructType(
        [
            T.StructField("bundle_id", T.LongType()),
            T.StructField("member_path", T.StringType()),
            T.StructField("row_number", T.IntegerType()),
        ]
        + [T.StructField(n, T.StringType()) for n in names]
    )
    books = members.filter(F.col("member_path").endswith(".xlsx")).select(
        "bundle_id", "member_path", "content"
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for bid, path, blob in zip(pdf["bundle_id"], pdf["member_path"], pdf["content"]):
                recs = sheet_records(bytes(blob), sheet_name, headers)
                bundle = None if pd.isna(bid) else int(bid)
                yield pd.DataFrame(
                    [(bundle, path, rnum, *vals) for rnum, vals in recs],
                    columns=[f.name for f in schema.fields],
                )

    return books.mapInPandas(parse, schema)
