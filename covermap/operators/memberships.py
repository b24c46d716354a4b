"""Practice-to-network memberships from the partner sheet.

A membership row is active while its end date cell is empty. Any text in the
cell ends it, even a future or unparseable date, so the raw cell is tested
rather than a parsed date (a failed parse would revive an ended row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from covermap.functions.dates import parse_day_first_or_iso, parse_iso


class DuplicateActivePracticeError(ValueError):
    """Raised when a practice holds more than one active membership."""


def active_memberships(partner_rows: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Active rows with clean names: sheet_row, practice_code, pcn_code, sub_icb_code.

    ``scope`` columns (e.g. a bundle id) are carried along; each scope value
    is an independent sheet.
    """
    return partner_rows.filter(F.col("end_date").isNull()).select(
        *scope,
        "sheet_row",
        F.col("partner_org_code").alias("practice_code"),
        "pcn_code",
        "sub_icb_code",
    )


def duplicate_active_practices(partner_rows: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Practice codes (null as one code) held by two or more active rows."""
    return (
        partner_rows.filter(F.col("end_date").isNull())
        .groupBy(*scope, F.col("partner_org_code").alias("practice_code"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("sheet_row").alias("first_sheet_row"))
        .filter(F.col("n_rows") > 1)
    )


def assert_unique_active(partner_rows: DataFrame, sample: int = 5) -> None:
    """Fail the run when an active practice code repeats.

    Runs as its own action; only a few offending codes reach the driver.
    """
    dupes = duplicate_active_practices(partner_rows)
    found = dupes.orderBy("practice_code").limit(sample).collect()
    if found:
        listed = ", ".join(f"{r.practice_code!r} x{r.n_rows}" for r in found)
        raise DuplicateActivePracticeError(
            f"practice codes with more than one active membership: {listed}"
        )


def first_parent_per_pcn(partner_rows: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Parent area and practice of each network's first active row in sheet order.

    The whole first row wins, so a null parent there stays null. ``min`` of a
    struct led by sheet_row is a plain aggregate with a map-side partial step.
    """
    first = F.min(F.struct("sheet_row", "sub_icb_code", "partner_org_code")).alias("first")
    return (
        partner_rows.filter(F.col("end_date").isNull())
        .groupBy(*scope, "pcn_code")
        .agg(first)
        .select(
            *scope,
            "pcn_code",
            F.col("first.sub_icb_code").alias("sub_icb_code"),
            F.col("first.partner_org_code").alias("practice_code"),
        )
    )


def network_sizes(partner_rows: DataFrame) -> DataFrame:
    """Active member rows per non-null network: pcn_code, n_practices."""
    return (
        partner_rows.filter(F.col("end_date").isNull() & F.col("pcn_code").isNotNull())
        .groupBy("pcn_code")
        .agg(F.count(F.lit(1)).alias("n_practices"))
    )


def top_pcns_by_practices(partner_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k networks with the most active rows, ties by code ascending.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own top k and only those reach the final task.
    """
    top = network_sizes(partner_rows).orderBy(F.desc("n_practices"), "pcn_code").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_practices"), "pcn_code"))
    return top.select(rank.cast("int").alias("rank"), "pcn_code", "n_practices")


def pcn_size_distribution(partner_rows: DataFrame) -> DataFrame:
    """Networks per size with the cumulative share of networks of that size or smaller.

    The window runs over distinct sizes only, a table bounded by the largest
    network, not by the number of rows.
    """
    per_size = network_sizes(partner_rows).groupBy("n_practices").agg(
        F.count(F.lit(1)).alias("n_networks")
    )
    running = Window.orderBy("n_practices").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    return per_size.select(
        "n_practices",
        "n_networks",
        (F.sum("n_networks").over(running) / F.sum("n_networks").over(everything)).alias(
            "cumulative_share"
        ),
    )


def pcn_parent_conflicts(partner_rows: DataFrame) -> DataFrame:
    """Networks whose active rows name two or more parent values (null counts as one)."""
    active = partner_rows.filter(F.col("end_date").isNull() & F.col("pcn_code").isNotNull())
    return (
        active.groupBy("pcn_code")
        .agg(
            F.array_sort(F.collect_set("sub_icb_code")).alias("parents"),
            F.max(F.col("sub_icb_code").isNull()).alias("has_null"),
            F.min(F.struct("sheet_row", "sub_icb_code")).alias("first"),
        )
        .select(
            "pcn_code",
            (F.size("parents") + F.col("has_null").cast("int")).cast("int").alias("n_values"),
            "parents",
            "has_null",
            F.col("first.sub_icb_code").alias("first_parent"),
        )
        .filter(F.col("n_values") >= 2)
    )


def membership_moves(partner_rows: DataFrame) -> DataFrame:
    """Pairs of an ended row and an active row of one practice in different networks.

    An equi-join on the practice code: each practice has a handful of rows,
    so the pairs per key stay small; both sides are filtered before the join.
    """
    ended = partner_rows.filter(
        F.col("end_date").isNotNull() & F.col("pcn_code").isNotNull()
    ).select(
        F.col("partner_org_code").alias("practice_code"),
        F.col("sheet_row").alias("from_sheet_row"),
        F.col("pcn_code").alias("from_pcn"),
        F.col("end_date").alias("ended_on"),
    )
    active = partner_rows.filter(
        F.col("end_date").isNull() & F.col("pcn_code").isNotNull()
    ).select(
        F.col("partner_org_code").alias("practice_code"),
        F.col("sheet_row").alias("to_sheet_row"),
        F.col("pcn_code").alias("to_pcn"),
    )
    return (
        ended.join(active, "practice_code")
        .filter(F.col("from_pcn") != F.col("to_pcn"))
        .select("practice_code", "from_sheet_row", "to_sheet_row", "from_pcn", "to_pcn", "ended_on")
    )


def membership_intervals(partner_rows: DataFrame) -> DataFrame:
    """Distinct (practice, network, start, end) intervals with parsed dates.

    Repeated sheet lines collapse; nulls compare equal in the grouping.
    """
    grouped = partner_rows.groupBy(
        F.col("partner_org_code").alias("practice_code"), "pcn_code", "start_date", "end_date"
    ).agg(F.min("sheet_row").alias("first_sheet_row"))
    return grouped.select(
        "practice_code",
        "pcn_code",
        "start_date",
        "end_date",
        parse_iso(F.col("start_date")).alias("valid_from"),
        parse_day_first_or_iso(F.col("end_date")).getField("parsed").alias("valid_to"),
        F.col("end_date").isNull().alias("is_current"),
        "first_sheet_row",
    )


def end_date_parse_audit(partner_rows: DataFrame, as_of: str) -> DataFrame:
    """Parse each non-null end date and flag future and unparseable ones."""
    parsed = parse_day_first_or_iso(F.col("end_date"))
    return (
        partner_rows.filter(F.col("end_date").isNotNull())
        .select(
            "sheet_row",
            F.col("partner_org_code").alias("practice_code"),
            "end_date",
            parsed.alias("p"),
        )
        .select(
            "sheet_row",
            "practice_code",
            "end_date",
            F.col("p.parsed").alias("parsed"),
            F.col("p.format").alias("format"),
            (F.col("p.parsed") > F.to_date(F.lit(as_of))).alias("is_future"),
        )
    )


def membership_periods(partner_rows: DataFrame) -> DataFrame:
    """Memberships with the days they hold: practice_code, pcn_code, sheet_row, starts, ends (null: open).

    Rows whose dates can't be read or that end before they start are left out. Rows of one
    practice and network with the same dates are one membership, known by its first sheet row.
    """
    ends = parse_day_first_or_iso(F.col("end_date")).getField("parsed")
    read = partner_rows.select(F.col("partner_org_code").alias("practice_code"), "pcn_code", "sheet_row", "end_date", parse_iso(F.col("start_date")).alias("starts"), ends.alias("ends"))
    valid = read.where(F.col("starts").isNotNull() & (F.col("end_date").isNull() | (F.col("ends") >= F.col("starts"))))
    return valid.groupBy("practice_code", "pcn_code", "starts", "ends").agg(F.min("sheet_row").alias("sheet_row"))


def overlapping_memberships(partner_rows: DataFrame) -> DataFrame:
    """Pairs of memberships of one practice that hold on the same day, with their shared days.

    Of two overlapping memberships the later one starts while the earlier one holds. Each
    membership therefore looks for those that start in a year that it touches, so memberships
    years apart never meet, however many a practice has. Only years in which any membership
    starts are looked at; there are never more of them than calendar years.
    """
    periods = membership_periods(partner_rows)
    years = [row["year"] for row in periods.select(F.year("starts").alias("year")).distinct().collect()]
    touched = F.filter(F.lit(years).cast("array<int>"), lambda y: (y >= F.year("starts")) & (F.col("ends").isNull() | (y <= F.year("ends"))))
    columns = ("sheet_row", "pcn_code", "starts", "ends")
    first = periods.select("practice_code", F.struct(*columns).alias("a"), F.explode(touched).alias("year"))
    second = periods.select("practice_code", F.struct(*columns).alias("b"), F.year("starts").alias("year"))
    follows = F.struct("a.starts", "a.sheet_row") < F.struct("b.starts", "b.sheet_row")
    holds = F.col("a.ends").isNull() | (F.col("b.starts") <= F.col("a.ends"))
    return first.join(second, ["practice_code", "year"]).where(follows & holds).select(
        "practice_code",
        F.col("a.sheet_row").alias("sheet_row_a"),
        F.col("b.sheet_row").alias("sheet_row_b"),
        F.col("a.pcn_code").alias("pcn_a"),
        F.col("b.pcn_code").alias("pcn_b"),
        F.col("b.starts").alias("overlap_from"),
        F.least("a.ends", "b.ends").alias("overlap_to"),
    )
