"""Published figures, their causes, bundle checks, the map grid and its GeoJSON file, on small rows and the tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import random

import numpy as np
import pytest

from covermap.functions.regions import Box, Region, covered_cells
from covermap.operators import raster
from covermap.plans import bundles, coverage, published
from covermap.plans import reference_sql
from covermap.sources import tables

from compare import duck_connection

T0 = dt.datetime(2026, 1, 1)
FIGURES = "bundle_id long, pcn_code string, EMIS long, TPP long, Unknown long, sub_icb_code string, fetched_at timestamp_ntz"


def test_versions_are_runs_of_equal_figures(spark):
    def row(bundle, network, day, emis, area="X"):
        return (bundle, network, emis, 0, 0, area, T0 + dt.timedelta(days=day))

    rows = [row(5, "N", 0, 1, None), row(3, "N", 7, 1, None), row(4, "N", 7, 1), row(9, "N", 14, 2), row(1, "N", 21, 1), row(1, "M", 21, 0)]
    found = {tuple(r) for r in published.published_versions(spark.createDataFrame(rows, FIGURES)).collect()}

    def at(day):
        return T0 + dt.timedelta(days=day)

    assert found == {
        ("N", 5, at(0), at(7), 1, 0, 0, None, 2),
        ("N", 4, at(7), at(14), 1, 0, 0, "X", 1),
        ("N", 9, at(14), at(21), 2, 0, 0, "X", 1),
        ("N", 1, at(21), None, 1, 0, 0, "X", 1),
        ("M", 1, at(21), None, 0, 0, 0, "X", 1),
    }


def test_history_does_not_depend_on_the_order_of_loading(spark, sf0001, scratch):
    weekly = tables.weekly_bundles(spark, sf0001)
    ids = [r["bundle_id"] for r in weekly.select("bundle_id").collect()]
    random.Random(1).shuffle(ids)
    for part in (ids[:3], ids[3:], ids[:2]):  # some are loaded again
        published.publish(spark, weekly.where(weekly["bundle_id"].isin(part)), scratch)
    at_once = published.published_coverage_history_job(spark, sf0001).collect()
    assert sorted(spark.read.parquet(f"{scratch}/versions").collect(), key=str) == sorted(at_once, key=str)
    status = {r["bundle_id"]: r["status"] for r in spark.read.parquet(f"{scratch}/status").collect()}
    assert set(status) == set(ids) and "repeated active practice" in status.values()


@pytest.fixture(scope="module")
def counted(spark, sf001):
    """Per bundle, by plain Python: active members with their last supplier, the networks named, and whether it is valid."""
    members = bundles.archives.bundle_members(tables.weekly_bundles(spark, sf001))
    sheet, lines = bundles.bundle_inputs(members)
    supplier = {}
    for r in sorted(lines.collect(), key=lambda r: (r["source_file"], r["line_no"])):
        supplier[r["bundle_id"], r["practice_code"]] = r["supplier_name"]
    active, named = collections.defaultdict(dict), collections.defaultdict(set)
    repeated = set()
    for r in sorted(sheet.collect(), key=lambda r: r["sheet_row"]):
        bundle, practice = r["bundle_id"], r["partner_org_code"]
        named[bundle].add(r["pcn_code"])
        if r["end_date"] is None:
            if practice in active[bundle]:
                repeated.add(bundle)
            active[bundle][practice] = (r["pcn_code"], supplier.get((bundle, practice)))
    fetched = {r["bundle_id"]: r["fetched_at"] for r in tables.weekly_bundles(spark, sf001).select("bundle_id", "fetched_at").collect()}
    order = [b for b in sorted(fetched, key=lambda b: (fetched[b], b)) if b not in repeated]
    return active, named, order


def test_causes_explain_every_change(spark, sf001, counted):
    active, named, order = counted
    want = set()
    for network in set().union(*named.values()) - {None}:
        for before, after in itertools.pairwise(b for b in order if network in named[b]):
            held = [{p: s for p, (n, s) in active[b].items() if n == network} for b in (before, after)]
            for practice in held[0] | held[1]:
                old, new = (side.get(practice) for side in held)
                if old != new:
                    cause = "switched" if old and new else {True: ("supplier_found", "supplier_lost"), False: ("joined", "left")}[practice in held[0] and practice in held[1]][new is None]
                    want.add((network, after, before, practice, old, new, cause))
    found = {tuple(r) for r in published.coverage_change_causes_job(spark, sf001).collect()}
    assert found == want and len({r[-1] for r in want}) >= 3


def test_drift_equals_the_coverage_sql_of_each_file(spark, sf001, counted):
    active, named, order = counted
    con, want = duck_connection(sf001), set()
    report = f"{published.scratch_path(spark, 'drift-report')}-{random.random()}"
    found = {tuple(r) for r in published.bundle_vs_table_drift_job(spark, sf001, report).collect()}
    files = {r["bundle_id"]: r for r in spark.read.parquet(report).collect()}
    figures = {(r["bundle_id"], r["pcn_code"]): r for r in published.Bundles(tables.weekly_bundles(spark, sf001)).figures().collect()}
    for bundle in order:
        sql = reference_sql("coverage_as_of_file").replace("regmap-2025-06.csv", files[bundle]["extract_file"])
        stored = {r[0]: r[1:] for r in con.execute(sql).fetchall()}
        for network in named[bundle] - {None}:
            counts = collections.Counter(s for n, s in active[bundle].values() if n == network)
            own = figures[bundle, network]
            assert (own["EMIS"], own["TPP"], own["Unknown"]) == (counts["EMIS"], counts["TPP"], counts["Unknown"])
            sides = list(zip(tuple(own)[2:], stored.get(network, (0, 0, 0, None)), strict=True))
            if any(a != b for a, b in sides):
                want.add((bundle, network, files[bundle]["extract_file"], *itertools.chain(*sides)))
    assert found == want and len(want) > 0
    assert {b for b, r in files.items() if r["compared"]} == set(order)


def test_freshness_counts_newer_files(spark):
    day = dt.timedelta(days=1)
    held = spark.createDataFrame([(1, T0), (2, T0 + 9 * day), (3, T0 - day)], "bundle_id long, fetched_at timestamp_ntz")
    extracts = spark.createDataFrame([(1, "regmap-2026-01.csv"), (3, "regmap-2026-01.csv")], "bundle_id long, extract_file string")
    sites = [("https://a/regmap-2026-02.zip?v=1", T0), ("https://a/regmap-2026-03.zip", T0 + day), ("https://b/regmap-2026-02.zip", T0 + 5 * day), ("https://b/other.zip", T0)]
    found = {r["bundle_id"]: tuple(r)[2:] for r in published.bundle_freshness(held, extracts, spark.createDataFrame(sites, "file_url string, fetched_at timestamp_ntz")).collect()}
    assert found == {
        1: ("regmap-2026-01", "regmap-2026-02", 1, True),
        2: (None, "regmap-2026-03", None, None),
        3: ("regmap-2026-01", None, 0, False),
    }


def test_cells_of_a_shape_with_a_hole():
    rings = [[(0.4, 0.4), (5.6, 0.4), (5.6, 4.6), (0.4, 4.6)], [(2, 1), (4, 1), (4, 3), (2, 3)]]
    flat = np.array([(0, r, x, y) for r, ring in enumerate(rings) for x, y in ring])
    found = covered_cells(Region.of_rings(*flat.T), 1.0, Box(0, 0, 5, 9))
    assert {tuple(c) for c in found} == {(x, y) for x in range(5) for y in range(5)} - {(2, 1), (3, 1), (2, 2), (3, 2)}


def test_winding_territories(spark):
    drawing = ["EEE.TT", "..E.TE", "EEE=EE", "E.TTT.", "EEEEE."]
    share = {"E": 0.9, "T": 0.1, "=": 0.5}
    cells = [(x, y, f"N{x % 2}", share[c]) for y, row in enumerate(drawing) for x, c in enumerate(row) if c != "."]
    found = {tuple(r) for r in raster.supplier_territories(spark.createDataFrame(cells, "grid_x int, grid_y int, pcn_code string, emis_share double")).collect()}
    assert found == {(0, 0, "EMIS", 13, 2), (4, 0, "TPP", 3, 2), (5, 1, "EMIS", 3, 2), (2, 3, "TPP", 3, 2)}


def test_pivot_fails_like_the_counts_on_a_repeated_practice(spark, sf0001, scratch):
    rows = tables.partner_rows(spark, sf0001)
    rows.union(rows.where("end_date IS NULL").limit(1)).write.parquet(f"{scratch}/partner_rows.parquet")
    tables.supplier_extracts(spark, sf0001).write.parquet(f"{scratch}/supplier_extracts.parquet")
    for job in (coverage.pcn_supplier_counts_job, coverage.pcn_supplier_pivot_job):
        with pytest.raises(coverage.mem.DuplicateActivePracticeError):
            job(spark, scratch)


def test_a_refresh_keeps_the_status_of_other_bundles(spark, sf0001, scratch):
    weekly = tables.weekly_bundles(spark, sf0001)
    ids = sorted(r["bundle_id"] for r in weekly.select("bundle_id").collect())[:2]
    for bundle in ids:
        bundles.bundle_refresh(spark, weekly.where(weekly["bundle_id"] == bundle), scratch)
    assert sorted(r["bundle_id"] for r in spark.read.parquet(f"{scratch}/status").collect()) == ids
