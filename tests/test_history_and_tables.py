"""Extract histories, date parsing, maintained tables and streaming restarts on small rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from covermap.operators import extracts as ext
from covermap.operators import history as hist
from covermap.plans import tables as tbl
from covermap.sources import sinks
from covermap.sources.tables import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from covermap.streaming import extracts as stream

T0 = dt.datetime(2025, 1, 1)


def line(spark_rows):
    """Full extract rows from (file, line_no, code, supplier, days after T0)."""
    out = []
    for f, n, code, supplier, days in spark_rows:
        out.append(
            (f, n, "pub", "2025-01-01", code, "name", "pc", "X1", "G1", "net", supplier, T0 + dt.timedelta(days=days))
        )
    return out


@pytest.fixture()
def history(spark):
    rows = [
        ("m1.csv", 1, "A", "EMIS", 0),
        ("m1.csv", 2, "B", "TPP", 0),
        ("m2.csv", 1, "A", "EMIS", 30),
        ("m2.csv", 1, "A", "EMIS", 30),
        ("m2.csv", 5, "A", None, 30),
        ("m3.csv", 1, "A", "emis", 60),
        ("m3.csv", 2, "B", "TPP", 60),
        ("m4.csv", 1, "A", "emis", 90),
        ("m4.csv", 2, None, "TPP", 90),
        ("m1.csv", 9, "C", "TPP", 200),
    ]
    return spark.createDataFrame(line(rows), EXTRACT_SCHEMA)


def test_switches_skip_null_files_and_compare_exact_text(history):
    got = [tuple(r) for r in hist.supplier_switches(history).collect()]
    assert got == [("A", "m1.csv", "m3.csv", "EMIS", "emis")]


def test_switch_rate_counts_exact_text_changes(history):
    got = {tuple(r) for r in hist.monthly_switch_rate(history).collect()}
    # m2 has no practice with a supplier on its last line there, so it has no row.
    assert got == {
        ("m1.csv", 3, 0, 0, 0, 0.0),
        ("m3.csv", 2, 1, 0, 0, 0.5),
        ("m4.csv", 1, 0, 0, 0, 0.0),
    }


def test_switch_flows_count_moves_by_landing_file(history):
    got = {tuple(r) for r in hist.supplier_switch_flows(history).collect()}
    assert got == {("m3.csv", "EMIS", "emis", 1)}


def test_stints(history):
    got = {tuple(r) for r in hist.practice_supplier_stints(history).collect()}
    assert got == {
        ("A", "m1.csv", "EMIS", "m1.csv", 1),
        ("A", "m3.csv", "emis", "m4.csv", 2),
        ("B", "m1.csv", "TPP", "m3.csv", 2),
        ("C", "m1.csv", "TPP", "m1.csv", 1),
    }


def brute_tenure(rows):
    """Completed stint lengths per supplier, by plain Python over (file, line_no, code, supplier)."""
    last = {}
    for f, n, code, supplier, _ in rows:
        if code is not None and ((f, code) not in last or n >= last[(f, code)][0]):
            last[(f, code)] = (n, supplier)
    per_practice = {}
    for (f, code), (_, supplier) in sorted(last.items()):
        if supplier is not None:
            per_practice.setdefault(code, []).append(supplier)
    lengths = {}
    for suppliers in per_practice.values():
        runs = []
        for s in suppliers:
            if runs and runs[-1][0] == s:
                runs[-1][1] += 1
            else:
                runs.append([s, 1])
        for s, n in runs[:-1]:
            lengths.setdefault(s, []).append(n)
    out = {}
    for s, ns in lengths.items():
        ns.sort()
        k = len(ns)
        out[s] = (k, ns[0], ns[(k + 1) // 2 - 1], ns[(9 * k + 9) // 10 - 1], ns[-1], sum(ns) / k)
    return out


def test_tenure_summary_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    suppliers = ["EMIS", "TPP", "emis", "Unknown", None]
    rows = []
    for code in [f"P{i}" for i in range(40)] + [None]:
        supplier = rnd.choice(suppliers)
        for m in range(1, 10):
            if rnd.random() < 0.3:
                supplier = rnd.choice(suppliers)
            if rnd.random() < 0.15:
                continue
            n = rnd.randint(1, 50)
            rows.append((f"m{m:02d}.csv", n, code, supplier, m * 30))
            if rnd.random() < 0.2:
                rows.append((f"m{m:02d}.csv", n, code, supplier, m * 30))
    # One code holding many lines in every file, with a changing supplier.
    for m in range(1, 10):
        for n in range(100, 130):
            rows.append((f"m{m:02d}.csv", n, "HOT", ["EMIS", "TPP"][(m // 3) % 2], m * 30))
    lines = spark.createDataFrame(line(rows), EXTRACT_SCHEMA)
    got = {
        r["supplier_name"]: (
            r["n_completed_stints"],
            r["min_files"],
            r["median_files"],
            r["p90_files"],
            r["max_files"],
            r["mean_files"],
        )
        for r in hist.practice_tenure_summary(lines).collect()
    }
    want = brute_tenure(rows)
    assert got.keys() == want.keys()
    for s in want:
        assert got[s][:5] == want[s][:5]
        assert got[s][5] == pytest.approx(want[s][5])


def test_presence_gaps_and_new_and_closed(history):
    assert {tuple(r) for r in hist.practice_presence_gaps(history).collect()} == {("B", "m2.csv")}
    got = {r.source_file: (r.n_present, r.n_new, r.n_gone, r.n_returning)
           for r in hist.monthly_new_and_closed_practices(history).collect()}
    assert got == {"m1.csv": (3, 3, 0, 0), "m2.csv": (1, 0, 2, 0), "m3.csv": (2, 0, 0, 1), "m4.csv": (1, 0, 1, 0)}


def test_late_lines(history):
    got = {(r.source_file, r.line_no): (round(r.delay_days, 6), r.later_files_before)
           for r in ext.late_lines(history, 14.0).collect()}
    assert got == {("m1.csv", 9): (200.0, 3)}


def test_per_file_share_counts_use_last_line(history):
    got = {r.source_file: (r.n_practices, r.EMIS, r.TPP, r.missing) for r in ext.national_share_by_month(history).collect()}
    assert got["m2.csv"] == (1, 0, 0, 1)
    assert got["m1.csv"] == (3, 1, 2, 0)


def test_upsert_keeps_later_lines_whatever_the_arrival(spark, scratch):
    path = os.path.join(scratch, "latest")
    newer = spark.createDataFrame(line([("m2.csv", 1, "A", "TPP", 0), ("m1.csv", 1, "B", "EMIS", 0)]), EXTRACT_SCHEMA)
    late_old = spark.createDataFrame(line([("m1.csv", 7, "A", "EMIS", 90), ("m3.csv", 1, "B", None, 90)]), EXTRACT_SCHEMA)
    tbl.merge_latest_lines(spark, newer, path)
    tbl.merge_latest_lines(spark, late_old, path)
    first = {r.practice_code: (r.source_file, r.supplier_name) for r in sinks.read_keyed(spark, path).collect()}
    assert first == {"A": ("m2.csv", "TPP"), "B": ("m3.csv", None)}
    tbl.merge_latest_lines(spark, late_old, path)
    again = {r.practice_code: (r.source_file, r.supplier_name) for r in sinks.read_keyed(spark, path).collect()}
    assert again == first


def test_membership_history_merge(spark, scratch):
    path = os.path.join(scratch, "history")
    schema = "sheet_row BIGINT, partner_org_code STRING, partner_name STRING, pcn_code STRING, pcn_name STRING, sub_icb_code STRING, start_date STRING, end_date STRING"
    load1 = spark.createDataFrame(
        [(1, "P1", "n", "G1", "g", "X", "2019-07-01", None), (2, "P2", "n", "G1", "g", "X", "2019-07-01", "31/03/2021"),
         (3, "P2", "n", "G1", "g", "X", "2019-07-01", "31/03/2021")],
        schema,
    )
    tbl.merge_membership_sheet(spark, load1, path)
    rows1 = {(r.practice_code, r.end_date, r.valid_to, r.is_current, r.first_sheet_row)
             for r in sinks.read_keyed(spark, path).collect()}
    assert rows1 == {("P1", None, None, True, 1), ("P2", "31/03/2021", dt.date(2021, 3, 31), False, 2)}
    tbl.merge_membership_sheet(spark, load1, path)
    assert {(r.practice_code, r.end_date, r.valid_to, r.is_current, r.first_sheet_row)
            for r in sinks.read_keyed(spark, path).collect()} == rows1
    load2 = spark.createDataFrame([(1, "P1", "n", "G1", "g", "X", "2019-07-01", "2026-01-31")], schema)
    tbl.merge_membership_sheet(spark, load2, path)
    rows2 = {(r.practice_code, r.end_date, r.is_current) for r in sinks.read_keyed(spark, path).collect()}
    assert rows2 == {("P1", "2026-01-31", False), ("P2", "31/03/2021", False)}


def test_membership_history_corrections_replace_stored_rows(spark, scratch):
    path = os.path.join(scratch, "corrected-history")
    schema = "sheet_row BIGINT, partner_org_code STRING, pcn_code STRING, start_date STRING, end_date STRING"

    def load(rows):
        tbl.merge_membership_sheet(spark, spark.createDataFrame(rows, schema), path)
        stored = sinks.read_keyed(spark, path).collect()
        return sorted((r.practice_code, r.pcn_code or "", r.end_date or "", r.is_current) for r in stored)

    load([(1, "P1", "G1", "2019-07-01", "2021-03-31"), (2, "P2", None, "2019-07-01", None),
          (3, "P3", "G1", "2019-07-01", "2022-01-01"), (4, "P4", "G1", None, None)])
    second = [(1, "P1", "G1", "2019-07-01", "2021-04-30"), (2, "P2", None, "2019-07-01", "2023-01-01"),
              (3, "P3", "G1", "2019-07-01", None), (4, "P3", "G1", "2019-07-01", "2020-01-01")]
    expected = [("P1", "G1", "2021-04-30", False), ("P2", "", "2023-01-01", False), ("P3", "G1", "", True),
                ("P3", "G1", "2020-01-01", False), ("P4", "G1", "", True)]
    assert load(second) == expected
    assert load(second) == expected


def test_latest_supplier_upsert_by_day_equals_by_quarter(spark, scratch):
    folder = os.path.join(scratch, "upsert-tables")
    lines = spark.createDataFrame(
        [("2024-02.csv", 1, "P1", "B", dt.datetime(2024, 3, 31, 23, 59)), ("2024-01.csv", 1, "P1", "A", dt.datetime(2024, 4, 1)),
         ("2024-01.csv", 2, "P2", None, dt.datetime(2024, 1, 5, 8)), ("2024-01.csv", 3, None, "A", dt.datetime(2024, 1, 5, 8)),
         ("2024-01.csv", 4, "P3", "A", None)],
        "source_file STRING, line_no BIGINT, practice_code STRING, supplier_name STRING, ingested_at TIMESTAMP_NTZ",
    )
    for name in ("practice_name", "pcn_code", "sub_icb_code"):
        lines = lines.withColumn(name, F.lit("x"))
    lines.write.parquet(f"{folder}/supplier_extracts.parquet")
    for unit in ("day", "quarter"):
        got = tbl.latest_supplier_upsert_job(spark, folder, f"{folder}/{unit}", merge_unit=unit).collect()
        assert sorted((r.practice_code, r.source_file, r.supplier_name or "") for r in got) == [
            ("P1", "2024-02.csv", "B"), ("P2", "2024-01.csv", ""), ("P3", "2024-01.csv", "A")]


def write_landing(spark, folder, name, rows):
    spark.createDataFrame(line(rows), EXTRACT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name)
    )


def test_ingest_restarts_without_loss_or_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    write_landing(spark, landing, "day1", [("m1.csv", 1, "A", "EMIS", 0), ("m1.csv", 2, "B", "TPP", 0)])
    stream.ingest_lines(spark, stream.read_extract_stream(spark, landing + "/*"), table, ckpt).awaitTermination()
    # The second delivery repeats a line of the first, as repeated deliveries do.
    write_landing(spark, landing, "day2", [("m1.csv", 2, "B", "TPP", 0), ("m2.csv", 1, "A", "TPP", 30)])
    stream.ingest_lines(spark, stream.read_extract_stream(spark, landing + "/*"), table, ckpt).awaitTermination()
    got = sorted((r.source_file, r.line_no) for r in spark.read.parquet(table).collect())
    assert got == [("m1.csv", 1), ("m1.csv", 2), ("m2.csv", 1)]


def test_streaming_latest_supplier_accepts_late_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "latest"), os.path.join(scratch, "ckpt")
    write_landing(spark, landing, "day1", [("m2.csv", 1, "A", "TPP", 0)])
    stream.latest_supplier(spark, stream.read_extract_stream(spark, landing + "/*"), table, ckpt).awaitTermination()
    write_landing(spark, landing, "day2", [("m1.csv", 3, "A", "EMIS", 300), ("m3.csv", 1, "B", None, 300)])
    stream.latest_supplier(spark, stream.read_extract_stream(spark, landing + "/*"), table, ckpt).awaitTermination()
    got = {r.practice_code: (r.source_file, r.supplier_name) for r in sinks.read_keyed(spark, table).collect()}
    assert got == {"A": ("m2.csv", "TPP"), "B": ("m3.csv", None)}


def test_streaming_coverage_retracts_old_supplier(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "coverage"), os.path.join(scratch, "ckpt")
    sheet = spark.createDataFrame(
        [(1, "A", "G1", "X1", None), (2, "B", "G1", "X2", None)],
        "sheet_row BIGINT, partner_org_code STRING, pcn_code STRING, sub_icb_code STRING, end_date STRING",
    )
    write_landing(spark, landing, "day1", [("m1.csv", 1, "A", "EMIS", 0), ("m1.csv", 2, "B", "EMIS", 0)])
    stream.coverage_counts(spark, stream.read_extract_stream(spark, landing + "/*"), sheet, table, ckpt).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("G1", 2, 0, 0, "X1")]
    write_landing(spark, landing, "day2", [("m2.csv", 1, "A", "TPP", 30)])
    stream.coverage_counts(spark, stream.read_extract_stream(spark, landing + "/*"), sheet, table, ckpt).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("G1", 1, 1, 0, "X1")]


def test_extract_columns_match_schema():
    assert [c.split()[0] for c in EXTRACT_SCHEMA.split(", ")] == EXTRACT_COLUMNS


def test_half_written_merge_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "stopped")
    first = spark.createDataFrame(line([("m1.csv", n, f"P{n}", "TPP", 0) for n in range(40)]), EXTRACT_SCHEMA)
    tbl.merge_latest_lines(spark, first, path)
    before = sorted(sinks.read_keyed(spark, path).collect())
    later = spark.createDataFrame(line([("m2.csv", 1, "P1", "EMIS", 0)]), EXTRACT_SCHEMA)
    tbl.merge_latest_lines(spark, later, path)
    merged = sorted(sinks.read_keyed(spark, path).collect())
    assert len(merged) == 40 and len(set(merged) - set(before)) == 1
    # A merge that stopped before its end: files without the mark of a completed write.
    half = os.path.join(path, "copy_a")
    assert sinks._newest_copy(spark, path) == (2, "copy_b")
    spark.createDataFrame(merged[:3]).withColumn("_merges", F.lit(3)).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert not os.path.exists(os.path.join(half, "_SUCCESS"))
    assert sorted(sinks.read_keyed(spark, path).collect()) == merged
    tbl.merge_latest_lines(spark, later, path)
    assert sorted(sinks.read_keyed(spark, path).collect()) == merged


def test_a_first_write_that_stopped_halfway_is_replaced(spark, scratch):
    """The files of the first batch are there, but the write never completed and the restart sends the batch again."""
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "clean")
    rows = [("m1.csv", n, f"P{n}", "TPP", 0) for n in range(5)]
    write_landing(spark, landing, "day1", rows)
    half = ext.with_parsed_extract_date(spark.createDataFrame(line(rows), EXTRACT_SCHEMA)).select(*stream.INGEST_COLUMNS)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("source_file").parquet(table)
    stream.ingest_lines(spark, stream.read_extract_stream(spark, landing + "/*"), table, os.path.join(scratch, "ckpt")).awaitTermination()
    assert sorted(r.line_no for r in stream.clean_lines(spark, table).collect()) == [0, 1, 2, 3, 4]


def test_maintained_tables_keep_two_copies(spark, scratch):
    path = os.path.join(scratch, "copies")
    for month in range(1, 5):
        tbl.merge_latest_lines(spark, spark.createDataFrame(line([(f"m{month}.csv", 1, "A", "TPP", 0)]), EXTRACT_SCHEMA), path)
    assert sorted(os.listdir(path)) == ["copy_a", "copy_b"]
    assert [r.source_file for r in sinks.read_keyed(spark, path).collect()] == ["m4.csv"]
