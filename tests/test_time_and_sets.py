"""Sessions, ranges of files, sheet reloads, as-of networks, overlapping memberships and rolling rates on small rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from covermap.operators import history, memberships, sketches
from covermap.plans import bundles
from covermap.sources.tables import EXTRACT_SCHEMA

T0 = dt.datetime(2025, 3, 30)


def fetch(page, url, minutes, status=200):
    return (page, url, T0 + dt.timedelta(minutes=minutes), status)


def line(file, number, practice, supplier=None, area="X1"):
    return (file, number, "p", "2025-01-01", practice, "n", None, area, None, None, supplier, T0)


def test_ranges_of_files_are_counted_from_stored_sketches(spark, scratch):
    rng = random.Random(2)
    files = {f"regmap-2025-0{m}.csv": {f"A{rng.randrange(6000)}" for _ in range(2500)} for m in range(1, 6)}

    def lines(chosen):
        return spark.createDataFrame([line(f, n, p) for f in chosen for n, p in enumerate([*files[f], *list(files[f])[:50]])], EXTRACT_SCHEMA)

    def check():
        found = {(r[0], r[1]): r[2] for r in sketches.distinct_practices_between(sketches.stored_sketches(spark, f"{scratch}/s")).collect()}
        want = {(a, b): len(set().union(*(files[f] for f in files if a <= f <= b))) for a, b in itertools.combinations_with_replacement(files, 2)}
        assert found == pytest.approx(want, rel=0.02)

    sketches.store_sketches(lines(files), f"{scratch}/s")
    check()
    files["regmap-2025-03.csv"] = {f"B{k}" for k in range(700)}  # reloaded with other practices
    sketches.store_sketches(lines(["regmap-2025-03.csv"]), f"{scratch}/s")
    check()


def test_sheet_changes_count_repeats_and_nulls(spark):
    days = {1: 5, 2: 3, 3: 9, 4: 9}
    held = [(1, "N1", "P1", None, None), (2, "N1", "P1", None, None), (1, "N1", "P1", None, None), (2, "N1", "P2", "X", None), (3, "N1", "P1", None, "2025-01-31"), (3, "N2", "P9", "X", None), (4, "N1", "P1", None, "2025-01-31"), (4, None, "P1", None, None)]
    sheet = spark.createDataFrame(held, "bundle_id long, pcn_code string, practice_code string, sub_icb_code string, end_date string")
    fetched = spark.createDataFrame([(b, T0 + dt.timedelta(days=d)) for b, d in days.items()], "bundle_id long, fetched_at timestamp_ntz")
    found = {tuple(r) for r in bundles.sheet_changes(sheet, fetched).collect()}
    assert found == {  # the bundles' order is 2, 1, 3, 4
        (1, 2, "N1", "P1", None, None, 1, 2),
        (1, 2, "N1", "P2", "X", None, 1, 0),
        (3, 1, "N1", "P1", None, None, 2, 0),
        (3, 1, "N1", "P1", None, "2025-01-31", 0, 1),
    }


def test_sheet_changes_of_the_given_bundles_equal_a_count(spark, sf0001):
    changes = bundles.sheet_reload_changes_job(spark, sf0001).collect()
    fetched = {r["bundle_id"]: r["fetched_at"] for r in spark.read.parquet(f"{sf0001}/weekly_bundles.parquet").select("bundle_id", "fetched_at").collect()}
    members = bundles.archives.bundle_members(spark.read.parquet(f"{sf0001}/weekly_bundles.parquet"))
    held = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    for r in bundles.xlsx.partner_sheet_rows(members).collect():
        if r["pcn_code"] is not None:
            held[r["pcn_code"]][r["bundle_id"]][r["practice_code"], r["sub_icb_code"], r["end_date"]] += 1
    want = set()
    for network, by_bundle in held.items():
        order = sorted(by_bundle, key=lambda b: (fetched[b], b))
        for before, after in itertools.pairwise(order):
            for content in by_bundle[before] | by_bundle[after]:
                counts = by_bundle[before][content], by_bundle[after][content]
                if counts[0] != counts[1]:
                    want.add((after, before, network, *content, *counts))
    assert len(changes) == len(want) > 0 and {tuple(r) for r in changes} == want


PARTNERS = "sheet_row long, partner_org_code string, partner_name string, pcn_code string, pcn_name string, sub_icb_code string, start_date string, end_date string"


def sheet(spark, rows):
    return spark.createDataFrame([(n, practice, "n", network, "n", "X1", start, end) for n, (practice, network, start, end) in enumerate(rows)], PARTNERS)


def test_overlaps_of_touching_open_and_unreadable_memberships(spark):
    partners = sheet(spark, [
        ("A", "N1", "2020-01-01", "31/03/2021"),
        ("A", "N2", "2021-03-31", "2021-12-31 00:00:00"),  # shares one day with row 0
        ("A", "N3", "2022-01-01", None),  # starts the day after
        ("A", "N1", "2025-01-01", None),
        ("A", "N1", "2020-01-01", "2021-03-31"),  # row 0 again
        ("A", "N9", "2021-05-05", "soon"),
        ("A", "N9", "2021-05-05", "2020-05-05"),
        ("A", "N9", "5 May", None),
        ("B", None, "2020-01-01", None),
        ("B", "N1", "2020-01-01", None),
        ("C", "N1", "2020-01-01", None),
    ])
    day = dt.date
    assert {tuple(r) for r in memberships.overlapping_memberships(partners).collect()} == {
        ("A", 0, 1, "N1", "N2", day(2021, 3, 31), day(2021, 3, 31)),
        ("A", 2, 3, "N3", "N1", day(2025, 1, 1), None),
        ("B", 8, 9, None, "N1", day(2020, 1, 1), None),
    }
    assert memberships.overlapping_memberships(partners.limit(0)).collect() == []


def test_random_overlaps_equal_all_pairs(spark):
    rng = random.Random(7)
    first = dt.date(2015, 1, 1)
    periods = set()
    while len(periods) < 150:
        start = first + dt.timedelta(days=rng.randrange(3000))
        periods.add((start, None if rng.random() < 0.1 else start + dt.timedelta(days=rng.choice([0, 10, 400, 2000]))))
    periods = list(periods)
    partners = sheet(spark, [("A", "N", str(s), e and str(e)) for s, e in periods])
    end = dt.date.max
    want = {frozenset((a, b)) for (a, (s, e)), (b, (t, f)) in itertools.combinations(enumerate(periods), 2) if s <= (f or end) and t <= (e or end)}
    found = memberships.overlapping_memberships(partners).collect()
    assert len(found) == len(want) and {frozenset((r["sheet_row_a"], r["sheet_row_b"])) for r in found} == want


def test_network_in_force_at_a_switch(spark):
    """P switches in March while two memberships hold; Q's network has ended, and R never had one."""
    lines = [
        line("regmap-2025-01.csv", 1, "P", "EMIS"), line("regmap-2025-03.csv", 1, "P", "TPP"), line("regmap-2025-04.csv", 1, "P", "EMIS"),
        line("regmap-2025-01.csv", 2, "Q", "EMIS"), line("regmap-2025-03.csv", 2, "Q", "TPP"),
        line("regmap-2025-01.csv", 3, "R", "EMIS"), line("other.csv", 3, "R", "TPP"),
        line("regmap-2025-01.csv", 4, "S", "TPP"), line("regmap-2025-03.csv", 4, "S", "TPP"),
        line("regmap-2025-02.csv", 5, "T", "TPP"), line("regmap-2025-03.csv", 5, "T", None),
        line("regmap-2025-03.csv", 6, "U", "TPP"),  # its first file is that of the switch
    ]
    partners = sheet(spark, [
        ("P", "N1", "2019-01-01", None), ("P", "N2", "2020-01-01", "2025-03-01"), ("Q", "N2", "2019-01-01", "2025-02-28"),
        ("R", "N2", "2019-01-01", None), ("S", "N2", "2019-01-01", None), ("S", "N2", "2018-01-01", None), ("T", "N2", "2025-03-01", None),
        ("U", "N2", "2020-01-01", None), ("V", "N1", "2020-01-01", None),
    ])
    found = {(r["practice_code"], r["to_file"]): tuple(r)[4:] for r in history.network_at_switch(spark.createDataFrame(lines, EXTRACT_SCHEMA), partners).collect()}
    assert found == {
        ("P", "regmap-2025-03.csv"): (dt.date(2025, 3, 1), "N2", 4, 2),  # R, S, T and U, of which S and T had TPP
        ("P", "regmap-2025-04.csv"): (dt.date(2025, 4, 1), "N1", 1, 0),
        ("Q", "regmap-2025-03.csv"): (dt.date(2025, 3, 1), None, 0, 0),
        ("R", "regmap-2025-01.csv"): (dt.date(2025, 1, 1), "N2", 4, 0),  # other.csv comes first in byte order
    }


def test_rolling_rate_spans_days_not_files(spark):
    lines = [
        line("regmap-2023-01.csv", 1, "P", "EMIS"), line("regmap-2024-01.csv", 1, "P", "TPP"),
        line("regmap-2024-12.csv", 1, "P", "TPP"), line("regmap-2024-12.csv", 2, "Q", "EMIS", "X2"),
        line("regmap-2025-01.csv", 1, "P", "EMIS", "X2"), line("regmap-2025-01.csv", 2, "R", None),
        line("notes.csv", 1, "P", "other"),
    ]
    found = {tuple(r) for r in history.rolling_switch_rate(spark.createDataFrame(lines, EXTRACT_SCHEMA)).collect()}
    assert found == {
        ("regmap-2023-01.csv", "X1", 1, 1, 1.0),  # notes.csv comes before it in byte order
        ("regmap-2024-01.csv", "X1", 1, 1, 1.0),
        ("regmap-2024-12.csv", "X1", 1, 1, 1.0),
        ("regmap-2024-12.csv", "X2", 1, 0, 0.0),
        ("regmap-2025-01.csv", "X1", 1, 0, 0.0),  # 366 days after January 2024
        ("regmap-2025-01.csv", "X2", 1, 1, 1.0),
    }
