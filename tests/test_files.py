"""Format round trips: tables written as CSV files and a workbook on disk, read back with Spark."""

from __future__ import annotations

import csv
import os

import pytest

from covermap.sources import delimited, tables, xlsx

from compare import spark_rows
from test_bundles import workbook

HEADER = ["PUBLICATION", "EXTRACT_DATE", "PRACTICE_CODE", "PRACTICE_NAME", "PRACTICE_POSTCODE",
          "SUB_ICB_CODE", "PCN_CODE", "SUPPLIER_NAME"]


def test_csv_files_keep_line_order_across_splits(spark, sf0001, scratch):
    lines = tables.supplier_extracts(spark, sf0001).orderBy("source_file", "line_no").collect()
    written = {}
    for r in lines:
        written.setdefault(r.source_file, []).append(r)
    folder = os.path.join(scratch, "extracts")
    os.makedirs(folder)
    for name, rows in written.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            w = csv.writer(f, lineterminator="\n")
            w.writerow(HEADER)
            for r in rows:
                w.writerow([r.publication, r.extract_date, r.practice_code, r.practice_name,
                            r.practice_postcode, r.sub_icb_code, r.pcn_code, r.supplier_name])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Small splits, so one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = delimited.read_csv_lines(spark, os.path.join(folder, "*.csv")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r.source_file, []).append(r)
    assert set(by_file) == set(written)
    for name, rows in written.items():
        back = sorted(by_file[name], key=lambda r: r.line_no)
        assert [r.line_no for r in back] == list(range(2, len(rows) + 2))
        assert [(r.practice_code, r.supplier_name) for r in back] == [(r.practice_code, r.supplier_name) for r in rows]


def test_csv_files_read_markers_as_null_and_codes_as_text(spark, scratch):
    path = os.path.join(scratch, "regmap-x.csv")
    with open(path, "w") as f:
        # Made-up lines: a numeric-looking code, a missing-value marker and a quoted comma.
        f.write('PRACTICE_CODE,SUPPLIER_NAME\n0123,NA\n70F,"EMIS, new"\nP1,\nP2, TPP\n')
    got = [tuple(r) for r in delimited.read_csv_lines(spark, path, delimited.EXTRACT_CSV_COLUMNS).orderBy("line_no").collect()]
    assert got == [
        ("regmap-x.csv", 2, "0123", None),
        ("regmap-x.csv", 3, "70F", "EMIS, new"),
        ("regmap-x.csv", 4, "P1", None),
        ("regmap-x.csv", 5, "P2", " TPP"),
    ]


def test_workbook_file_round_trip(spark, sf0001, scratch):
    sheet = tables.partner_rows(spark, sf0001).orderBy("sheet_row").collect()
    rows = [
        (r.partner_org_code, r.partner_name, r.pcn_code, r.pcn_name, r.sub_icb_code, r.start_date, r.end_date)
        for r in sheet
    ]
    escaped = [tuple(x.replace("&", "&amp;").replace("<", "&lt;") if x else x for x in r) for r in rows]
    path = os.path.join(scratch, "partners.xlsx")
    with open(path, "wb") as f:
        f.write(workbook(escaped))
    got = xlsx.partner_sheet_rows(xlsx.workbook_files(spark, scratch)).orderBy("row_number").collect()
    assert [(r.practice_code, r.pcn_code, r.sub_icb_code, r.end_date) for r in got] == [
        (r.partner_org_code, r.pcn_code, r.sub_icb_code, r.end_date) for r in sheet
    ]
    assert all(r.bundle_id is None and r.member_path.endswith("partners.xlsx") for r in got)


def test_partitioned_write_keeps_every_line(spark, odd, scratch):
    from covermap.plans import extracts

    out = os.path.join(scratch, "clean_lines")
    clean = extracts.extract_dedup_job(spark, odd, output_path=out)
    back = spark.read.parquet(out).select(*clean.columns)
    assert spark_rows(back) == spark_rows(clean)


def test_csv_files_with_differing_headers_are_refused(spark, scratch):
    # Made-up files whose columns stand in different orders.
    for name, text in (("a.csv", "PRACTICE_CODE,SUPPLIER_NAME\nP1,TPP\n"), ("b.csv", "SUPPLIER_NAME,PRACTICE_CODE\nEMIS,P2\n")):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="header"):
        delimited.read_csv_lines(spark, scratch, delimited.EXTRACT_CSV_COLUMNS).collect()
