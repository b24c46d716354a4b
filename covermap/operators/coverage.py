"""The coverage table: active practices per network counted by latest supplier.

Plan shape (three shuffles, no Python):

1. latest line per practice  - aggregate on practice_code (partial step first)
2. roster                    - active memberships joined on practice_code,
                               reusing the partitioning of step 1
3. counts per network        - conditional counts on pcn_code (partial step)
4. parent per network        - first active row per pcn_code, joined on the
                               same key as step 3

Categories are counted with ``count_if`` per requested value, which is a
pivot with the values known up front: no discovery job, absent pairs are 0
and a category that never occurs is a column of zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermap.operators.extracts import latest_line_per_practice
from covermap.operators.memberships import active_memberships, first_parent_per_pcn

DEFAULT_CATEGORIES = ("EMIS", "TPP", "Unknown")


def practice_supplier_roster(
    partner_rows: DataFrame, extracts: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Every active membership with its practice's latest supplier and that line's file.

    With ``scope`` (e.g. a bundle id) memberships only meet lines of the
    same scope value.
    """
    latest = latest_line_per_practice(extracts, ["supplier_name"], scope).select(
        *scope, "practice_code", "supplier_name", "source_file"
    )
    return active_memberships(partner_rows, scope).join(
        latest, [*scope, "practice_code"], "left"
    ).select(
        *scope, "sheet_row", "practice_code", "pcn_code", "sub_icb_code", "supplier_name", "source_file"
    )


def counted_memberships(
    partner_rows: DataFrame, extracts: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Roster rows that take part in the counts: a network and a known supplier."""
    return practice_supplier_roster(partner_rows, extracts, scope).filter(
        F.col("pcn_code").isNotNull() & F.col("supplier_name").isNotNull()
    )


def pcn_supplier_counts(partner_rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """Long form: practices per (network, exact supplier text); no zero rows."""
    return (
        counted_memberships(partner_rows, extracts)
        .groupBy("pcn_code", "supplier_name")
        .agg(F.count(F.lit(1)).alias("n_practices"))
    )


def category_counts(
    counted: DataFrame, categories: list[str] | tuple[str, ...], scope: tuple[str, ...] = ()
) -> DataFrame:
    """Wide form: one row per network present, one zero-filled count per category.

    Values outside ``categories`` are counted nowhere but still create the
    network's row.
    """
    if len(set(categories)) != len(categories):
        raise ValueError(f"categories repeat: {categories}")
    aggs = [F.count_if(F.col("supplier_name") == F.lit(c)).alias(c) for c in categories]
    return counted.groupBy(*scope, "pcn_code").agg(*aggs)


def pcn_supplier_pivot(
    partner_rows: DataFrame, extracts: DataFrame, categories: list[str] | tuple[str, ...]
) -> DataFrame:
    return category_counts(counted_memberships(partner_rows, extracts), categories)


def coverage_table(
    partner_rows: DataFrame,
    extracts: DataFrame,
    categories: list[str] | tuple[str, ...] = DEFAULT_CATEGORIES,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Per network: a count per category and the parent of its first active row.

    The caller runs the uniqueness check (``assert_unique_active``) first;
    this function only builds the lazy plan. ``scope`` columns make each
    scope value (e.g. each bundle) an independent coverage table.
    """
    counts = category_counts(counted_memberships(partner_rows, extracts, scope), categories, scope)
    parents = first_parent_per_pcn(partner_rows, scope).select(*scope, "pcn_code", "sub_icb_code")
    return counts.join(parents, [*scope, "pcn_code"], "left").select(
        *scope, "pcn_code", *categories, "sub_icb_code"
    )


def counted_categories(counted: DataFrame) -> list[str]:
    """Distinct supplier values among counted practices, byte-ordered: the export's column names."""
    return [r.supplier_name for r in counted.select("supplier_name").distinct().orderBy("supplier_name").collect()]


def share_columns(df: DataFrame, a: str = "EMIS", b: str = "TPP") -> DataFrame:
    """Adds ``emis_share`` = a / (a + b), null when both are 0."""
    return df.withColumn("emis_share", F.try_divide(F.col(a), F.col(a) + F.col(b)))


def unmatched_active_practices(partner_rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """Active memberships dropped from the counts for want of a latest supplier."""
    roster = practice_supplier_roster(partner_rows, extracts)
    reason = F.when(F.col("source_file").isNull(), F.lit("no_line")).when(
        F.col("supplier_name").isNull(), F.lit("null_supplier")
    )
    return roster.select("sheet_row", "practice_code", "pcn_code", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def extract_vs_sheet_network_mismatch(partner_rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """Active memberships whose network differs from the latest extract line's network."""
    latest = latest_line_per_practice(extracts, ["pcn_code"]).select(
        "practice_code", F.col("pcn_code").alias("extract_pcn_code"), "source_file"
    )
    members = active_memberships(partner_rows).select(
        "sheet_row", "practice_code", F.col("pcn_code").alias("sheet_pcn_code")
    )
    differs = F.col("extract_pcn_code").isNotNull() & (
        F.col("sheet_pcn_code").isNull() | (F.col("sheet_pcn_code") != F.col("extract_pcn_code"))
    )
    return members.join(latest, "practice_code").filter(differs).select(
        "sheet_row", "practice_code", "sheet_pcn_code", "extract_pcn_code", "source_file"
    )


def orphan_extract_practices(partner_rows: DataFrame, lines_per_practice: DataFrame) -> DataFrame:
    """Extract practice codes that match no membership row at all (ended rows included)."""
    codes = partner_rows.select(F.col("partner_org_code").alias("practice_code")).filter(
        F.col("practice_code").isNotNull()
    )
    return lines_per_practice.join(codes, "practice_code", "left_anti").select(
        "practice_code", "n_lines", "first_file", "last_file"
    )
