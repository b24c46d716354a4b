"""Jobs over the monthly supplier extract lines: cleaning, audits and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covermap.operators import extracts as ext
from covermap.operators import history as hist
from covermap.operators import memberships as mem
from covermap.sources import sinks
from covermap.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.supplier_extracts(spark, tables_dir)


def extract_dedup_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Each file line once; optionally written as a table partitioned by source_file.

    The write spreads each file's lines over several tasks (hash of the line
    number), so one very large monthly file is not written by a single task.
    """
    clean = ext.dedup_lines(_lines(spark, tables_dir)).select(*tables.EXTRACT_COLUMNS)
    if output_path:
        sinks.write_partitioned(clean, output_path, "source_file", spread_by="line_no")
    return clean


def supplier_monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices per supplier value in each monthly file."""
    return ext.supplier_monthly_trend(_lines(spark, tables_dir))


def pcn_share_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMIS share against TPP per network (as stated on the lines) in every file."""
    return ext.pcn_share_history(_lines(spark, tables_dir)).select(
        "source_file", "pcn_code", "n_practices", "EMIS", "TPP", "emis_share"
    )


def parent_share_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMIS share against TPP per parent area (as stated on the lines) in every file."""
    return ext.parent_share_history(_lines(spark, tables_dir)).select(
        "source_file", "sub_icb_code", "n_practices", "EMIS", "TPP", "emis_share"
    )


def national_share_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National supplier counts and EMIS share per monthly file."""
    return ext.national_share_by_month(_lines(spark, tables_dir))


def coverage_month_diff_job(
    spark: SparkSession, tables_dir: str, old_file: str | None = None, new_file: str | None = None
) -> DataFrame:
    """Networks whose EMIS or TPP counts changed between two files (default: the last two)."""
    lines = _lines(spark, tables_dir)
    if old_file is None or new_file is None:
        old_file, new_file = ext.last_two_files(lines)
    return ext.coverage_month_diff(lines, old_file, new_file)


def supplier_switches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of supplier between consecutive files of a practice."""
    return hist.supplier_switches(_lines(spark, tables_dir))


def supplier_switch_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: practices moving from each supplier value to each other one."""
    return hist.supplier_switch_flows(_lines(spark, tables_dir))


def monthly_switch_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file: practices with a supplier, supplier changes into it, and the change rate."""
    return hist.monthly_switch_rate(_lines(spark, tables_dir))


def rolling_switch_rate_job(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Yearly supplier switch rate per parent area, as of each monthly file."""
    return hist.rolling_switch_rate(_lines(spark, tables_dir), days)


def network_at_switch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supplier switch with the practice's network then, and how many colleagues already used the new supplier."""
    return hist.network_at_switch(_lines(spark, tables_dir), tables.partner_rows(spark, tables_dir))


def practice_supplier_stints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of one supplier per practice across the files."""
    return hist.practice_supplier_stints(_lines(spark, tables_dir))


def monthly_new_and_closed_practices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: practices present, new, gone and returning."""
    return hist.monthly_new_and_closed_practices(_lines(spark, tables_dir))


def practice_tenure_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: completed stints and their length in files (min, median, p90, max, mean)."""
    return hist.practice_tenure_summary(_lines(spark, tables_dir))


def practice_presence_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files missing a practice between its first and last appearance."""
    return hist.practice_presence_gaps(_lines(spark, tables_dir))


def late_line_report_job(spark: SparkSession, tables_dir: str, max_delay_days: float = 14.0) -> DataFrame:
    """Lines that arrived more than ``max_delay_days`` after their file."""
    return ext.late_lines(_lines(spark, tables_dir), max_delay_days)


def supplier_name_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw supplier values with case, spacing and null variants exposed."""
    return ext.supplier_name_profile(_lines(spark, tables_dir))


def extract_date_parse_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw extract dates parsed and checked against the file month."""
    return ext.extract_date_parse_audit(_lines(spark, tables_dir))


def extract_line_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices listed more than once in one file, and whether they disagree."""
    return ext.extract_line_conflicts(_lines(spark, tables_dir))


def heavy_hitter_practice_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten practice codes with the most lines (exposes placeholder skew)."""
    return ext.heavy_hitter_practice_codes(_lines(spark, tables_dir), 10)


def approx_distinct_practices_per_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct practices per file."""
    return ext.approx_distinct_practices_per_month(_lines(spark, tables_dir))


def end_date_parse_audit_job(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-10") -> DataFrame:
    """Membership end dates parsed, with unparseable and future ones flagged.

    ``as_of`` is the report date against which dates count as future.
    """
    return mem.end_date_parse_audit(tables.partner_rows(spark, tables_dir), as_of)
