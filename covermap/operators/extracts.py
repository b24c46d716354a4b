"""Monthly practice-to-supplier extract lines.

A line is fixed by (source_file, line_no); later files (byte order of the
name) and later lines win. Lines delivered twice repeat exactly, so any
"latest" choice is unaffected by them, while counts of lines deduplicate
first.

Skew: the placeholder practice code holds a large share of all lines. Every
per-practice reduction here is a plain aggregate (``max`` of a struct led by
the ordering columns), which Spark evaluates with a map-side partial step,
so a hot code is reduced inside each input task before the shuffle and no
task ever receives all of its lines. Windows only run on already reduced
tables with at most one row per practice and file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from covermap.functions.dates import parse_extract_date
from covermap.sources.tables import EXTRACT_COLUMNS

LINE_KEY = ["source_file", "line_no"]

# Largest number of extract files whose per-file facts are broadcast to every task.
BROADCAST_FILES = 100_000


def per_file(files: DataFrame) -> DataFrame:
    """``files``, a table with one row per extract file, marked for broadcast up to ``BROADCAST_FILES`` rows.

    Files are monthly, so a shuffle on their name would bring all lines to a
    few dozen tasks. With more files than the bound, the names spread the
    lines well and Spark chooses the join itself.
    """
    return F.broadcast(files) if files.count() <= BROADCAST_FILES else files


def dedup_lines(extracts: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); exact repeats collapse.

    The key is close to unique, so the shuffle is even. Columns come from
    the line itself, its repeats being identical.
    """
    return extracts.dropDuplicates(LINE_KEY)


def latest_line_per_practice(
    extracts: DataFrame, columns: list[str] | None = None, scope: tuple[str, ...] = ()
) -> DataFrame:
    """The whole latest line of every non-null practice code.

    Latest means greatest source_file, then greatest line_no; arrival time is
    ignored. ``columns`` picks the carried columns (default: all). The result
    is hash-partitioned by practice_code, which a following join on that key
    reuses.
    """
    carried = [
        c for c in (columns or EXTRACT_COLUMNS) if c not in ("practice_code", *LINE_KEY, *scope)
    ]
    latest = F.max(F.struct(*LINE_KEY, *carried)).alias("latest")
    return (
        extracts.filter(F.col("practice_code").isNotNull())
        .groupBy(*scope, "practice_code")
        .agg(latest)
        .select(
            *scope,
            "practice_code",
            *[F.col(f"latest.{c}").alias(c) for c in (*LINE_KEY, *carried)],
        )
    )


def latest_line_per_file(extracts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each non-null practice code's line with the greatest line_no in each file.

    One row per (source_file, practice_code), carrying ``columns``.
    """
    carried = [c for c in (columns or ["supplier_name"]) if c not in ("practice_code", *LINE_KEY)]
    last = F.max(F.struct("line_no", *carried)).alias("last")
    return (
        extracts.filter(F.col("practice_code").isNotNull())
        .groupBy("source_file", "practice_code")
        .agg(last)
        .select(
            "source_file",
            "practice_code",
            *[F.col(f"last.{c}").alias(c) for c in ("line_no", *carried)],
        )
    )


def supplier_monthly_trend(extracts: DataFrame) -> DataFrame:
    """Practices per (file, supplier value), null supplier as its own value."""
    per_file = latest_line_per_file(extracts)
    return per_file.groupBy("source_file", "supplier_name").agg(
        F.count(F.lit(1)).alias("n_practices")
    )


def share_counts(lines: DataFrame, keys: list[str]) -> DataFrame:
    """n_practices, EMIS, TPP and emis_share of per-file lines grouped by ``keys``."""
    emis = F.count_if(F.col("supplier_name") == "EMIS")
    tpp = F.count_if(F.col("supplier_name") == "TPP")
    return (
        lines.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_practices"), emis.alias("EMIS"), tpp.alias("TPP"))
        .withColumn("emis_share", F.try_divide(F.col("EMIS"), F.col("EMIS") + F.col("TPP")))
    )


def pcn_share_history(extracts: DataFrame) -> DataFrame:
    """EMIS share against TPP per (file, network stated on the line)."""
    per_file = latest_line_per_file(extracts, ["supplier_name", "pcn_code"])
    return share_counts(per_file.filter(F.col("pcn_code").isNotNull()), ["source_file", "pcn_code"])


def parent_share_history(extracts: DataFrame) -> DataFrame:
    """EMIS share against TPP per (file, parent area stated on the line)."""
    per_file = latest_line_per_file(extracts, ["supplier_name", "sub_icb_code"])
    return share_counts(
        per_file.filter(F.col("sub_icb_code").isNotNull()), ["source_file", "sub_icb_code"]
    )


def national_share_by_month(extracts: DataFrame) -> DataFrame:
    """National EMIS, TPP, Unknown, other and missing counts per file."""
    per_file = latest_line_per_file(extracts)
    s = F.col("supplier_name")
    return (
        per_file.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_practices"),
            F.count_if(s == "EMIS").alias("EMIS"),
            F.count_if(s == "TPP").alias("TPP"),
            F.count_if(s == "Unknown").alias("Unknown"),
            F.count_if(s.isNotNull() & ~s.isin("EMIS", "TPP", "Unknown")).alias("other"),
            F.count_if(s.isNull()).alias("missing"),
        )
        .withColumn("emis_share", F.try_divide(F.col("EMIS"), F.col("EMIS") + F.col("TPP")))
    )


def coverage_month_diff(extracts: DataFrame, old_file: str, new_file: str) -> DataFrame:
    """Networks whose EMIS or TPP count differs between two files.

    The file filter is pushed into the scan, so only two files are read.
    """
    two = extracts.filter(F.col("source_file").isin(old_file, new_file))
    counts = pcn_share_history(two)
    is_old = F.col("source_file") == old_file
    is_new = F.col("source_file") == new_file
    wide = counts.groupBy("pcn_code").agg(
        F.coalesce(F.sum(F.when(is_old, F.col("EMIS"))), F.lit(0)).alias("emis_old"),
        F.coalesce(F.sum(F.when(is_new, F.col("EMIS"))), F.lit(0)).alias("emis_new"),
        F.coalesce(F.sum(F.when(is_old, F.col("TPP"))), F.lit(0)).alias("tpp_old"),
        F.coalesce(F.sum(F.when(is_new, F.col("TPP"))), F.lit(0)).alias("tpp_new"),
    )
    return (
        wide.withColumn("emis_change", F.col("emis_new") - F.col("emis_old"))
        .withColumn("tpp_change", F.col("tpp_new") - F.col("tpp_old"))
        .filter((F.col("emis_change") != 0) | (F.col("tpp_change") != 0))
        .select("pcn_code", "emis_old", "emis_new", "tpp_old", "tpp_new", "emis_change", "tpp_change")
    )


def last_two_files(extracts: DataFrame) -> tuple[str, str]:
    """Second-greatest and greatest source_file; a tiny aggregate action."""
    files = extracts.select("source_file").distinct().orderBy(F.desc("source_file")).limit(2).collect()
    if len(files) < 2:
        raise ValueError("need at least two extract files to compare")
    return files[1].source_file, files[0].source_file


def supplier_name_profile(extracts: DataFrame) -> DataFrame:
    """Distinct raw supplier values with line and practice counts and a normalised form."""
    lines = dedup_lines(extracts.select(*LINE_KEY, "supplier_name", "practice_code"))
    s = F.col("supplier_name")
    # Trim Unicode white space (not only ASCII spaces) before upper-casing.
    normalised = F.upper(F.regexp_replace(s, r"^[\p{Z}\s]+|[\p{Z}\s]+$", ""))
    return lines.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("practice_code").alias("n_practices"),
    ).select(
        "supplier_name",
        "n_lines",
        "n_practices",
        normalised.alias("normalised"),
        F.coalesce(s.isin("EMIS", "TPP", "Unknown"), F.lit(False)).alias("is_exact"),
    )


def extract_date_parse_audit(extracts: DataFrame) -> DataFrame:
    """Parsed extract dates per (file, raw text) checked against the file's month."""
    lines = dedup_lines(extracts.select(*LINE_KEY, "extract_date"))
    parsed = parse_extract_date(F.col("extract_date"))
    file_month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    return (
        lines.groupBy("source_file", "extract_date")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select(
            "source_file",
            "extract_date",
            parsed.alias("parsed"),
            "n_lines",
            F.nullif(file_month, F.lit("")).alias("file_month"),
        )
        .withColumn("matches", F.date_format("parsed", "yyyy-MM") == F.col("file_month"))
    )


def extract_line_conflicts(extracts: DataFrame) -> DataFrame:
    """Practices listed on two or more lines of one file, and whether suppliers disagree."""
    lines = dedup_lines(
        extracts.filter(F.col("practice_code").isNotNull()).select(
            *LINE_KEY, "practice_code", "supplier_name"
        )
    )
    return (
        lines.groupBy("source_file", "practice_code")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("supplier_name").alias("n_suppliers"),
            F.max(F.struct("line_no", "supplier_name")).getField("supplier_name").alias("last_supplier"),
        )
        .filter(F.col("n_lines") >= 2)
        .withColumn("conflicting", F.col("n_suppliers") > 1)
    )


def lines_per_practice(extracts: DataFrame) -> DataFrame:
    """Deduplicated line counts and first/last file per non-null practice code."""
    lines = dedup_lines(
        extracts.filter(F.col("practice_code").isNotNull()).select(*LINE_KEY, "practice_code")
    )
    return lines.groupBy("practice_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )


def heavy_hitter_practice_codes(extracts: DataFrame, k: int = 10) -> DataFrame:
    """The k practice codes with the most deduplicated lines, and their share of all lines.

    The total is a scalar subquery; the top k is a TakeOrderedAndProject, so
    only k rows per task move.
    """
    counts = lines_per_practice(extracts).select("practice_code", "n_lines")
    total = counts.agg(F.sum("n_lines")).scalar()
    top = counts.orderBy(F.desc("n_lines"), "practice_code").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_lines"), "practice_code"))
    return top.select(
        rank.cast("int").alias("rank"),
        "practice_code",
        "n_lines",
        (F.col("n_lines") / total).alias("share"),
    )


def approx_distinct_practices_per_month(extracts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct practice codes per file.

    ``rsd`` 0.005 keeps the estimate well inside 2% of the exact count.
    """
    return (
        extracts.filter(F.col("practice_code").isNotNull())
        .groupBy("source_file")
        .agg(F.approx_count_distinct("practice_code", rsd).cast("double").alias("approx_practices"))
    )


def late_lines(extracts: DataFrame, max_delay_days: float = 14.0) -> DataFrame:
    """Lines that arrived more than ``max_delay_days`` after their file first arrived.

    later_files_before counts other, later-named files whose arrival precedes
    the line. File arrivals form a table with one row per file, which is
    matched to the lines inside each task. Repeats of a line are alike, so
    they are dropped only once the few late lines are picked.
    """
    lines = extracts.select(*LINE_KEY, "practice_code", "ingested_at")
    arrivals = per_file(lines.groupBy("source_file").agg(F.min("ingested_at").alias("arrival")))
    # Wall-clock difference; no time zone is involved for local timestamps.
    micros = F.timestamp_diff("MICROSECOND", F.col("arrival"), F.col("ingested_at"))
    late = dedup_lines(
        lines.join(arrivals, "source_file")
        .withColumn("delay_days", micros / F.lit(86_400_000_000.0))
        .filter(F.col("delay_days") > max_delay_days)
    )
    other = arrivals.select(
        F.col("source_file").alias("other_file"), F.col("arrival").alias("other_arrival")
    )
    cond = (F.col("other_file") > F.col("source_file")) & (F.col("other_arrival") < F.col("ingested_at"))
    counted = (
        late.join(other, cond, "left")
        .groupBy(*LINE_KEY, "practice_code", "ingested_at", "delay_days")
        .agg(F.count("other_file").alias("later_files_before"))
    )
    return counted.select(*LINE_KEY, "practice_code", "ingested_at", "delay_days", "later_files_before")


def with_parsed_extract_date(extracts: DataFrame) -> DataFrame:
    return extracts.withColumn("parsed_extract_date", parse_extract_date(F.col("extract_date")))
