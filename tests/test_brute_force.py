"""Jobs without a SQL statement, checked against brute-force versions on the sf0.01 tables."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import numpy as np
import pytest

from covermap.plans import coverage, extracts
from covermap.sources import tables

from compare import duck_connection


@pytest.fixture(scope="module")
def con(sf001):
    return duck_connection(sf001)


COVERAGE_SQL = """
WITH latest AS (
  SELECT practice_code, supplier_name FROM supplier_extracts WHERE practice_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT p.pcn_code, l.supplier_name, p.sheet_row, p.sub_icb_code
FROM partner_rows p JOIN latest l ON p.partner_org_code = l.practice_code
WHERE p.end_date IS NULL AND p.pcn_code IS NOT NULL AND l.supplier_name IS NOT NULL
"""


def test_approx_distinct_within_two_percent(spark, sf001, con):
    exact = dict(
        con.execute(
            "SELECT source_file, count(DISTINCT practice_code) FROM supplier_extracts GROUP BY 1"
        ).fetchall()
    )
    got = {r.source_file: r.approx_practices for r in extracts.approx_distinct_practices_per_month_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert abs(got[f] - n) <= 0.02 * n


def test_approx_quantiles_rank_bound(spark, sf001):
    shares = sorted(
        r.emis_share
        for r in coverage.pcn_share_colour_job(spark, sf001).collect()
        if r.emis_share is not None
    )
    n = len(shares)
    for r in coverage.approx_share_quantiles_job(spark, sf001).collect():
        assert r.value in shares
        at_or_below = sum(1 for s in shares if s <= r.value) / n
        below = sum(1 for s in shares if s < r.value) / n
        # Some occurrence of the value has a rank within 1% of q.
        assert below - 0.01 <= r.q <= at_or_below + 0.01


def test_csv_export_matches_python_csv_writer(spark, sf001, con):
    counted = con.execute(COVERAGE_SQL).fetchall()
    cats = sorted({s for _, s, _, _ in counted})
    counts = defaultdict(lambda: defaultdict(int))
    for pcn, s, _, _ in counted:
        counts[pcn][s] += 1
    parents = dict(
        con.execute(
            "SELECT pcn_code, sub_icb_code FROM partner_rows WHERE end_date IS NULL "
            "QUALIFY row_number() OVER (PARTITION BY pcn_code ORDER BY sheet_row) = 1"
        ).fetchall()
    )
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["pcn_code", *cats, "sub_icb_code"])
    for pcn in sorted(counts):
        w.writerow([pcn, *[counts[pcn][c] for c in cats], parents.get(pcn)])
    want = buf.getvalue().split("\n")[:-1]
    got = [r.line for r in sorted(coverage.coverage_csv_export_job(spark, sf001).collect(), key=lambda r: r.line_no)]
    assert got == want


def test_prediction_covers_every_target_and_is_accurate(spark, sf001, con):
    targets = con.execute(
        """
        WITH latest AS (
          SELECT practice_code, supplier_name FROM supplier_extracts WHERE practice_code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY practice_code ORDER BY source_file DESC, line_no DESC) = 1
        )
        SELECT p.sheet_row FROM partner_rows p LEFT JOIN latest l ON p.partner_org_code = l.practice_code
        WHERE p.end_date IS NULL AND (l.supplier_name IS NULL OR upper(trim(l.supplier_name)) = 'UNKNOWN')
        """
    ).fetchall()
    got = coverage.predict_unknown_supplier_job(spark, sf001).collect()
    assert sorted(r.sheet_row for r in got) == sorted(t[0] for t in targets)
    assert all(r.predicted_supplier is not None and r.basis is not None for r in got)
    accuracy = {r.basis: r.accuracy for r in coverage.supplier_prediction_accuracy_job(spark, sf001).collect()}
    assert accuracy["own_history"] > 0.9
