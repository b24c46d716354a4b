"""Coverage as of many monthly files: hand-worked counts, and a plan whose size does not follow the number of files."""

from __future__ import annotations

import datetime

import pytest

from covermap.operators import as_of

FILES = ["m1.csv", "m2.csv", "m3.csv"]


@pytest.fixture()
def sheet(spark):
    rows = [(2, "A", "N1", "X", None), (3, "B", "N1", "Y", None), (4, "C", "N2", None, None), (5, "D", None, "X", None), (6, "A", "N2", "X", "2024-01-01")]
    return spark.createDataFrame(rows, "sheet_row long, partner_org_code string, pcn_code string, sub_icb_code string, end_date string")


@pytest.fixture()
def extracts(spark):
    def day(month, day=1):
        return datetime.datetime(2024, month, day)

    rows = [("m1.csv", 1, "A", "EMIS", day(1)), ("m1.csv", 2, "B", "TPP", day(1)), ("m1.csv", 3, "C", "EMIS", day(2, 20)), ("m2.csv", 1, "A", "TPP", day(2)), ("m3.csv", 1, "B", None, day(3)), ("m3.csv", 2, "D", "EMIS", day(3))]
    return spark.createDataFrame(rows, "source_file string, line_no long, practice_code string, supplier_name string, ingested_at timestamp_ntz")


def repeats(rows) -> int:
    """How many steps of the plan turn one row into several."""
    return rows._jdf.queryExecution().optimizedPlan().toString().count("Generate explode")


def test_coverage_as_of_each_file_leaves_the_sheet_as_it_is(sheet, extracts):
    found = as_of.coverage_as_of_files(sheet, as_of.lines_as_of(extracts, FILES))
    assert {tuple(r) for r in found.collect()} == {
        ("m1.csv", "N1", 1, 1, 0, "X"), ("m2.csv", "N1", 0, 2, 0, "X"), ("m3.csv", "N1", 0, 1, 0, "X"),
        ("m1.csv", "N2", 1, 0, 0, None), ("m2.csv", "N2", 1, 0, 0, None), ("m3.csv", "N2", 1, 0, 0, None),
    }
    assert repeats(found) == 1


def test_restatements_leave_the_sheet_as_it_is(sheet, extracts):
    found = as_of.coverage_restatements(sheet, extracts)
    # C's line came after m1 and m2 were published, and before m3 was.
    assert {tuple(r) for r in found.collect()} == {("m1.csv", "N2", 0, 1, 0, 0, 0, 0), ("m2.csv", "N2", 0, 1, 0, 0, 0, 0)}
    assert repeats(found) == 3


def test_parents_are_kept_once_per_network(sheet, extracts):
    """What joins the counts has a row per network, however many files there are."""
    found = as_of.coverage_as_of_files(sheet, as_of.lines_as_of(extracts, FILES))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    parents = plan[plan.index("min(struct(") :]
    assert as_of.AS_OF not in parents


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(as_of, "LINES_PER_TASK", 10)
    rows = [(f"m{k % 3 + 1}.csv", k, f"P{k // 3}", "EMIS") for k in range(600)]
    lines = as_of.lines_as_of(spark.createDataFrame(rows, "source_file string, line_no long, practice_code string, supplier_name string"), FILES)
    assert lines.rdd.getNumPartitions() > 60
    assert {(r["practice_code"], r["line_no"], *r[as_of.AS_OF]) for r in lines.collect()} == {(code, line, file) for file, line, code, _ in rows}


def test_lines_meet_their_network_before_they_are_repeated_per_file(sheet, extracts):
    found = as_of.coverage_as_of_files(sheet, as_of.lines_as_of(extracts, FILES))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join Inner")
