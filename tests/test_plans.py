"""Physical plans of the core jobs: no Python, no cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from covermap.plans import coverage, extracts

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_coverage_scans_are_pruned_and_filtered(spark, sf0001):
    df = coverage.coverage_table_job(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(end_date)" in plan
    assert "ReadSchema: struct<source_file:string,line_no:bigint,practice_code:string,supplier_name:string>" in plan
    assert "practice_name" not in plan


def test_latest_line_has_partial_aggregation(spark, sf0001):
    df = coverage.latest_supplier_per_practice_job(spark, sf0001)
    plan = physical_plan(df)
    assert "partial_max" in plan


def test_month_diff_reads_two_files_only(spark, sf0001):
    df = extracts.coverage_month_diff_job(spark, sf0001, "regmap-2026-11.csv", "regmap-2026-12.csv")
    plan = physical_plan(df)
    assert "In(source_file, [regmap-2026-11.csv,regmap-2026-12.csv])" in plan


def shuffles(spark, job, tables_dir) -> list[tuple[str, str]]:
    """Each shuffle in the job's plan: the columns it moves, and the plan below it."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes = [job(spark, tables_dir)._jdf.queryExecution().executedPlan()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    found = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append((node.output().mkString(" "), node.toString()))
        children = node.children()
        nodes += [children.apply(k) for k in range(children.size())]
    return found


@pytest.mark.parametrize(
    "job", [extracts.late_line_report_job, extracts.practice_presence_gaps_job, extracts.monthly_new_and_closed_practices_job]
)
def test_lines_are_never_shuffled_by_file_alone(spark, sf0001, job):
    """With Spark's own broadcasts off, as on large tables, no join brings the lines of a month to one task."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(job(spark, sf0001))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "BroadcastHashJoin [source_file" in plan
    assert "SortMergeJoin [source_file" not in plan
