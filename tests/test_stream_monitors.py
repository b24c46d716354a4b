"""The daily intake and the overdue alerts over several deliveries, with restarts between them."""

from __future__ import annotations

import datetime as dt
import random

from covermap.sources.tables import EXTRACT_SCHEMA
from covermap.streaming import arrivals
from covermap.streaming import extracts as stream

T0 = dt.datetime(2025, 1, 30)


def line(file, number, days):
    return (file, number, "p", "2025-01-01", f"P{number}", "n", None, "X1", None, None, "TPP", T0 + dt.timedelta(days=days))


def brute_force(lines):
    first = {}
    for r in lines:
        first[r[0]] = min(first.get(r[0], r[-1]), r[-1])
    days = {}
    for r in set(lines):
        day = days.setdefault(r[-1].date(), [0, 0, 0, 0])
        day[r[-1] > first[r[0]] + dt.timedelta(days=14)] += 1
        day[2] += lines.count(r) - 1
    for at in first.values():
        days[at.date()][3] += 1
    return {(day, *counts) for day, counts in days.items()}


def test_intake_after_each_restart_equals_a_count(spark, scratch):
    rng = random.Random(3)
    lines = [line(f"f{n % 5}", n, (n % 5) * 20 + rng.choice([0, 0.5, 1, 14, 14.1, 40])) for n in range(80)]
    lines += rng.choices(lines, k=12)
    rng.shuffle(lines)  # first arrivals of a file may come after others
    for part in range(4):
        spark.createDataFrame(lines[part * 23 : (part + 1) * 23], EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        arrivals.arrivals_per_day(spark, stream.read_extract_stream(spark, f"{scratch}/landing/*"), f"{scratch}/intake", f"{scratch}/ckpt").awaitTermination()
        came = lines[: (part + 1) * 23]
        assert {tuple(r) for r in arrivals.intake_per_day(spark, f"{scratch}/intake").collect()} == brute_force(came)
    late = arrivals.late_line_table(spark, f"{scratch}/intake").collect()
    assert len(late) == sum(day[2] for day in brute_force(lines)) > 0
    assert all(r["ingested_at"] > r["first_line_at"] + dt.timedelta(days=14) for r in late)


def test_a_batch_sent_again_changes_nothing(spark, scratch):
    """Without the record of the first batch, the restarted stream sends it once more under the same number."""
    lines = [line("a", n, n % 40) for n in range(30)]
    spark.createDataFrame(lines, EXTRACT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/1")
    for checkpoint in ("first", "second"):
        arrivals.arrivals_per_day(spark, stream.read_extract_stream(spark, f"{scratch}/landing/*"), f"{scratch}/intake", f"{scratch}/{checkpoint}").awaitTermination()
        assert {tuple(r) for r in arrivals.intake_per_day(spark, f"{scratch}/intake").collect()} == brute_force(lines)
