"""Results worked out by hand on a few rows, for jobs over memberships, extract lines, features and fetches.

All rows are made up for the tests. Practices are A to G and Z, networks N1 to N9, parent areas X and Y.
"""

from __future__ import annotations

import datetime as dt

import pytest

from covermap.plans import coverage, extracts

from compare import normal, sort_key

MAY, JUNE = "regmap-2025-05.csv", "regmap-2025-06.csv"

#: sheet_row, practice, network, parent area, end date; the first five are active.
SHEET = [
    (1, "A", "N1", "X", None),
    (2, "B", "N1", "Y", None),
    (3, "C", "N2", "X", None),
    (4, "D", "N3", None, None),
    (5, "E", None, "X", None),
    (6, "B", "N2", "X", "2024-03-31"),
    (7, "C", "N2", "X", "31/12/2030"),
    (8, "F", "N2", "X", " 2024-02-30 "),
    (9, "G", "N3", None, ""),
    (10, "A", "N4", "X", "2025-01-02 03:04:05"),
]

#: file, line, extract date, practice, supplier, network, parent area; one line arrives twice.
LINES = [
    (MAY, 1, "2025-05-01", "A", "EMIS", "N1", "X"),
    (MAY, 2, "2025-05-01", "B", "TPP", "N1", "Y"),
    (MAY, 3, "01MAY2025", "C", "EMIS", "N2", "X"),
    (MAY, 3, "01MAY2025", "C", "EMIS", "N2", "X"),
    (MAY, 4, "bad", "Z", " emis", None, None),
    (JUNE, 1, "2025-06-01", "A", "TPP", "N1", "X"),
    (JUNE, 2, "2025-06-01", "A", "EMIS", "N1", "X"),
    (JUNE, 3, "01jun2025", "B", None, "N1", "Y"),
    (JUNE, 4, "2025-05-31", "C", "TPP", "N9", "X"),
    (JUNE, 5, "2025-06-01", "D", "Unknown", "N3", None),
    (JUNE, 6, "2025-06-01", "E", "EMIS", "N1", "X"),
    (JUNE, 7, "2025-06-01", None, "EMIS", "N1", "X"),
]

FEATURES = [(1, {"code": "N1"}), (2, {"code": "N1 "}), (3, {"name": "no code"}), (4, {"code": "N2"})]

EARLY, LATE = dt.datetime(2025, 6, 1, 8), dt.datetime(2025, 6, 2, 9)
FETCHES = [
    (1, "http://A.example/x", EARLY, 200, "é"),
    (2, "http://A.example/x", LATE, 500, None),
    (3, "http://u@a.example:80/y", LATE, 404, None),
    (3, "http://u@a.example:80/y", LATE, 404, None),
    (4, "http://u@a.example:80/y", LATE, 404, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand-worked"))
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, extract_date string, practice_code string, supplier_name string, pcn_code string, sub_icb_code string")
    texts = {c: "" for c in ("publication", "practice_name", "practice_postcode", "pcn_name")}
    written = {
        "partner_rows": spark.createDataFrame(SHEET, "sheet_row long, partner_org_code string, pcn_code string, sub_icb_code string, end_date string"),
        "supplier_extracts": lines.selectExpr("*", *[f"'{v}' AS {c}" for c, v in texts.items()], "timestamp_ntz '2025-06-03 00:00:00' AS ingested_at"),
        "pcn_features": spark.createDataFrame([(i, p, ("Point", "[0,50]")) for i, p in FEATURES], "feature_id long, properties map<string,string>, geometry struct<type:string,coordinates:string>"),
        "crawled_pages": spark.createDataFrame(FETCHES, "page_id long, url string, fetched_at timestamp, http_status int, html string"),
    }
    for name, df in written.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


COVERAGE = {
    coverage.active_memberships_job: [r[:4] for r in SHEET[:5]],
    coverage.latest_supplier_per_practice_job: [
        ("A", JUNE, 2, "EMIS", "N1", "X"),
        ("B", JUNE, 3, None, "N1", "Y"),
        ("C", JUNE, 4, "TPP", "N9", "X"),
        ("D", JUNE, 5, "Unknown", "N3", None),
        ("E", JUNE, 6, "EMIS", "N1", "X"),
        ("Z", MAY, 4, " emis", None, None),
    ],
    coverage.pcn_supplier_counts_job: [("N1", "EMIS", 1), ("N2", "TPP", 1), ("N3", "Unknown", 1)],
    coverage.coverage_table_job: [("N1", 1, 0, 0, "X"), ("N2", 0, 1, 0, "X"), ("N3", 0, 0, 1, None)],
    coverage.supplier_totals_job: [("EMIS", 1, "Total EMIS Practices: 1"), ("TPP", 1, "Total TPP Practices: 1")],
    coverage.share_bin_histogram_job: [(255, 1, 1, 0), (0, 1, 0, 1), (None, 1, 0, 0)],
    coverage.parent_supplier_rollup_job: [("parent", "X", 2, 1, 1, 0, 0.5), ("parent", None, 1, 0, 0, 1, None), ("all", None, 3, 1, 1, 1, 0.5)],
    coverage.network_supplier_mix_job: [("emis_only", 1, 1), ("tpp_only", 1, 1), ("both", 0, 0), ("neither", 1, 1)],
    coverage.top_pcns_by_practices_job: [(1, "N1", 2), (2, "N2", 1), (3, "N3", 1)],
    coverage.pcn_size_distribution_job: [(1, 2, 2 / 3), (2, 1, 1.0)],
    coverage.orphan_extract_practices_job: [("Z", 1, MAY, MAY)],
    coverage.pcn_parent_conflicts_job: [("N1", 2, ["X", "Y"], False, "X")],
    coverage.extract_vs_sheet_network_mismatch_job: [(3, "C", "N2", "N9", JUNE), (5, "E", None, "N1", JUNE)],
    coverage.membership_moves_job: [("B", 6, 2, "N2", "N1", "2024-03-31"), ("A", 10, 1, "N4", "N1", "2025-01-02 03:04:05")],
}

EXTRACTS = {
    extracts.supplier_monthly_trend_job: [(MAY, "EMIS", 2), (MAY, "TPP", 1), (MAY, " emis", 1), (JUNE, "EMIS", 2), (JUNE, None, 1), (JUNE, "TPP", 1), (JUNE, "Unknown", 1)],
    extracts.pcn_share_history_job: [(MAY, "N1", 2, 1, 1, 0.5), (MAY, "N2", 1, 1, 0, 1.0), (JUNE, "N1", 3, 2, 0, 1.0), (JUNE, "N9", 1, 0, 1, 0.0), (JUNE, "N3", 1, 0, 0, None)],
    extracts.parent_share_history_job: [(MAY, "X", 2, 2, 0, 1.0), (MAY, "Y", 1, 0, 1, 0.0), (JUNE, "X", 3, 2, 1, 2 / 3), (JUNE, "Y", 1, 0, 0, None)],
    extracts.supplier_name_profile_job: [("EMIS", 5, 3, "EMIS", True), ("TPP", 3, 3, "TPP", True), (" emis", 1, 1, "EMIS", False), (None, 1, 1, None, False), ("Unknown", 1, 1, "UNKNOWN", True)],
    extracts.extract_date_parse_audit_job: [
        (MAY, "2025-05-01", dt.date(2025, 5, 1), 2, "2025-05", True),
        (MAY, "01MAY2025", dt.date(2025, 5, 1), 1, "2025-05", True),
        (MAY, "bad", None, 1, "2025-05", None),
        (JUNE, "2025-06-01", dt.date(2025, 6, 1), 5, "2025-06", True),
        (JUNE, "01jun2025", dt.date(2025, 6, 1), 1, "2025-06", True),
        (JUNE, "2025-05-31", dt.date(2025, 5, 31), 1, "2025-06", False),
    ],
    extracts.end_date_parse_audit_job: [
        (6, "B", "2024-03-31", dt.date(2024, 3, 31), "iso", False),
        (7, "C", "31/12/2030", dt.date(2030, 12, 31), "dmy", True),
        (8, "F", " 2024-02-30 ", None, None, None),
        (9, "G", "", None, None, None),
        (10, "A", "2025-01-02 03:04:05", dt.date(2025, 1, 2), "iso_time", False),
    ],
    extracts.extract_line_conflicts_job: [(JUNE, "A", 2, 2, "EMIS", True)],
    extracts.heavy_hitter_practice_codes_job: [(1, "A", 3, 0.3), (2, "B", 2, 0.2), (3, "C", 2, 0.2), (4, "D", 1, 0.1), (5, "E", 1, 0.1), (6, "Z", 1, 0.1)],
}


def assert_rows(found, want) -> None:
    def ordered(rows):
        return sorted((tuple(normal(v) for v in r) for r in rows), key=sort_key)

    assert ordered(found.collect()) == ordered(want)


def test_coverage_of_an_earlier_file_replaces_only_its_folder(spark, tables, scratch):
    want = [("N1", 1, 1, 0, "X"), ("N2", 1, 0, 0, "X")]
    assert_rows(coverage.coverage_as_of_file_job(spark, tables, MAY, scratch), want)
    coverage.coverage_as_of_file_job(spark, tables, JUNE, scratch)
    coverage.coverage_as_of_file_job(spark, tables, JUNE, scratch)
    written = [spark.read.csv(f"{scratch}/{file}", header=True).count() for file in (MAY, JUNE)]
    assert written == [2, 3]


def test_month_differences(spark, tables):
    want = [("N1", 1, 2, 1, 0, 1, -1), ("N2", 1, 0, 0, 0, -1, 0), ("N9", 0, 0, 0, 1, 0, 1)]
    assert_rows(extracts.coverage_month_diff_job(spark, tables, MAY, JUNE), want)


def test_coverage_files(spark, tables, scratch):
    coverage.coverage_table_job(spark, tables, f"{scratch}/table")
    assert [r[0] for r in spark.read.text(f"{scratch}/table").collect()] == ["pcn_code,EMIS,TPP,Unknown,sub_icb_code", "N1,1,0,0,X", "N2,0,1,0,X", "N3,0,0,1,"]
    coverage.coverage_csv_export_job(spark, tables, f"{scratch}/export")
    assert [r[0] for r in spark.read.text(f"{scratch}/export").collect()] == ["pcn_code,EMIS,TPP,Unknown,sub_icb_code", "N1,1,0,0,X", "N2,0,1,0,X", "N3,0,0,1,"]
