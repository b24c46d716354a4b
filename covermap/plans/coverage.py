"""Coverage jobs: memberships, latest suppliers, counts per network and the map colours.

Each ``*_job(spark, tables_dir, ...)`` reads the raw tables under
``tables_dir`` and returns the lazy result DataFrame. Jobs that must refuse
bad input (two active memberships for one practice) run that check as an
action before returning; jobs that write outputs do so only when given a
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from covermap.functions.colour import colour_bin, colour_columns
from covermap.functions.csvtext import csv_field, python_csv_field
from covermap.operators import as_of
from covermap.operators import coverage as cov
from covermap.operators import extracts as ext
from covermap.operators import memberships as mem
from covermap.operators import predict
from covermap.sources import sinks
from covermap.sources import tables

PIVOT_CATEGORIES = ("EMIS", "TPP", "Unknown", "Medisys")
QUANTILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.partner_rows(spark, tables_dir), tables.supplier_extracts(spark, tables_dir)


def active_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships that have not ended (empty end date cell), with clean names."""
    return mem.active_memberships(tables.partner_rows(spark, tables_dir))


def duplicate_active_practices_job(
    spark: SparkSession, tables_dir: str, strict: bool = True
) -> DataFrame:
    """Practice codes with more than one active membership; fails the run when any exist."""
    rows = tables.partner_rows(spark, tables_dir)
    if strict:
        mem.assert_unique_active(rows)
    return mem.duplicate_active_practices(rows)


def latest_supplier_per_practice_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """Whole latest extract line per practice code; optionally stored as a table."""
    latest = ext.latest_line_per_practice(
        tables.supplier_extracts(spark, tables_dir), ["supplier_name", "pcn_code", "sub_icb_code"]
    ).select("practice_code", "source_file", "line_no", "supplier_name", "pcn_code", "sub_icb_code")
    if output_path:
        latest.write.mode("overwrite").parquet(output_path)
    return latest


def first_parent_per_pcn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent area of each network from its first active membership row."""
    return mem.first_parent_per_pcn(tables.partner_rows(spark, tables_dir))


def practice_supplier_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active memberships with the practice's latest supplier, null when unknown."""
    return cov.practice_supplier_roster(*_inputs(spark, tables_dir))


def pcn_supplier_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form practice counts per (network, exact supplier value)."""
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    return cov.pcn_supplier_counts(rows, lines)


def pcn_supplier_pivot_job(
    spark: SparkSession, tables_dir: str, categories: tuple[str, ...] = PIVOT_CATEGORIES
) -> DataFrame:
    """Zero-filled practice counts per network for the given supplier values; fails like the counts themselves."""
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    return cov.pcn_supplier_pivot(rows, lines, list(categories)).select("pcn_code", *categories)


def coverage_table_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The main result: per network, EMIS / TPP / Unknown practice counts and the parent area.

    Fails when an active practice code repeats. With ``output_path`` the
    table is also written as a headed CSV sorted by pcn_code, replacing
    earlier output.
    """
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    table = cov.coverage_table(rows, lines)
    if output_path:
        sinks.write_csv(table.orderBy("pcn_code"), output_path, single_file=True)
    return table


def coverage_as_of_file_job(
    spark: SparkSession,
    tables_dir: str,
    as_of_file: str = "regmap-2025-06.csv",
    output_root: str | None = None,
) -> DataFrame:
    """The coverage table as it stood when ``as_of_file`` was the newest monthly file.

    The file bound is a filter on source_file that reaches the parquet scan.
    With ``output_root`` the result goes to ``output_root/<as_of_file>``,
    replacing only that folder.
    """
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    table = cov.coverage_table(rows, lines.filter(F.col("source_file") <= as_of_file))
    if output_root:
        sinks.write_csv(table.orderBy("pcn_code"), f"{output_root.rstrip('/')}/{as_of_file}", True)
    return table


def coverage_restatements_job(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Monthly network figures that lines arriving after publication have changed."""
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    return as_of.coverage_restatements(rows, lines, days)


def checked_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coverage table of the tables in ``tables_dir``, after refusing repeated active practices."""
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    return cov.coverage_table(rows, lines)


def supplier_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National EMIS and TPP totals over the coverage table, with the map caption."""
    coverage = checked_coverage(spark, tables_dir)
    sums = coverage.agg(
        F.coalesce(F.sum("EMIS"), F.lit(0)).alias("EMIS"),
        F.coalesce(F.sum("TPP"), F.lit(0)).alias("TPP"),
    )
    long = sums.select(F.expr("stack(2, 'EMIS', EMIS, 'TPP', TPP) AS (category, total)"))
    caption = F.format_string("Total %s Practices: %d", F.col("category"), F.col("total"))
    return long.select("category", F.col("total").cast("bigint").alias("total"), caption.alias("caption"))


def share_colour(coverage: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """EMIS share against TPP, its colour bin and RGBA for each coverage row."""
    shared = cov.share_columns(coverage).withColumn("colour_bin", colour_bin(F.col("emis_share")))
    return shared.select(
        *scope,
        "pcn_code", "EMIS", "TPP", "emis_share", "colour_bin", *colour_columns(F.col("colour_bin"))
    )


def pcn_share_colour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network: EMIS share against TPP and its blue-to-red colour."""
    return share_colour(checked_coverage(spark, tables_dir))


def share_bin_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks per colour bin (null bin included), for the map legend."""
    coloured = share_colour(checked_coverage(spark, tables_dir))
    return coloured.groupBy("colour_bin").agg(
        F.count(F.lit(1)).alias("n_networks"),
        F.sum("EMIS").alias("n_emis"),
        F.sum("TPP").alias("n_tpp"),
    )


def parent_supplier_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage rolled up to parent areas plus one national row (ROLLUP grouping set)."""
    coverage = checked_coverage(spark, tables_dir)
    rolled = coverage.rollup("sub_icb_code").agg(
        F.grouping("sub_icb_code").alias("g"),
        F.count(F.lit(1)).alias("n_networks"),
        F.sum("EMIS").alias("EMIS"),
        F.sum("TPP").alias("TPP"),
        F.sum("Unknown").alias("Unknown"),
    )
    level = F.when(F.col("g") == 1, F.lit("all")).otherwise(F.lit("parent"))
    return cov.share_columns(
        rolled.select(level.alias("level"), "sub_icb_code", "n_networks", "EMIS", "TPP", "Unknown")
    )


def network_supplier_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks using only EMIS, only TPP, both or neither; all four rows always present."""
    coverage = checked_coverage(spark, tables_dir)
    e, t = F.col("EMIS") > 0, F.col("TPP") > 0
    practices = F.col("EMIS") + F.col("TPP") + F.col("Unknown")
    classes = {"emis_only": e & ~t, "tpp_only": t & ~e, "both": e & t, "neither": ~e & ~t}
    aggs = []
    for name, cond in classes.items():
        aggs.append(F.count_if(cond).alias(f"n_{name}"))
        aggs.append(F.coalesce(F.sum(F.when(cond, practices)), F.lit(0)).alias(f"p_{name}"))
    one_row = coverage.agg(*aggs)
    stack = ", ".join(f"'{n}', n_{n}, p_{n}" for n in classes)
    return one_row.select(F.expr(f"stack(4, {stack}) AS (mix, n_networks, n_practices)")).select(
        "mix", F.col("n_networks").cast("bigint"), F.col("n_practices").cast("bigint")
    )


def top_pcns_by_practices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten networks with the most active member practices."""
    return mem.top_pcns_by_practices(tables.partner_rows(spark, tables_dir), 10)


def pcn_size_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks by number of active members, with the cumulative share."""
    return mem.pcn_size_distribution(tables.partner_rows(spark, tables_dir))


def approx_share_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the network EMIS share (Greenwald-Khanna sketch).

    ``percentile_approx`` merges bounded-size sketches from every task, so
    nothing grows with the data; accuracy 10000 keeps ranks within 0.01% of n.
    """
    shares = cov.share_columns(checked_coverage(spark, tables_dir)).filter(
        F.col("emis_share").isNotNull()
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = shares.agg(F.percentile_approx("emis_share", list(QUANTILES), 10000).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value")
    )


def unmatched_active_practices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active memberships dropped from the coverage table, with the reason."""
    return cov.unmatched_active_practices(*_inputs(spark, tables_dir))


def orphan_extract_practices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract practice codes that appear in no membership row."""
    rows, lines = _inputs(spark, tables_dir)
    return cov.orphan_extract_practices(rows, ext.lines_per_practice(lines))


def pcn_parent_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks whose active practices disagree about the parent area."""
    return mem.pcn_parent_conflicts(tables.partner_rows(spark, tables_dir))


def extract_vs_sheet_network_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active memberships whose network differs from the latest extract line's network."""
    return cov.extract_vs_sheet_network_mismatch(*_inputs(spark, tables_dir))


def overlapping_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of memberships that place one practice in the sheet twice on the same day."""
    return mem.overlapping_memberships(tables.partner_rows(spark, tables_dir))


def membership_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices that left one network and are active in another."""
    return mem.membership_moves(tables.partner_rows(spark, tables_dir))


def coverage_csv_lines(counted: DataFrame, parents: DataFrame, categories: list[str]) -> DataFrame:
    """The coverage CSV as numbered lines: a header, then one line per network by code.

    Counts are kept long (network, supplier, n) and laid out per line with a
    map lookup, so any number of supplier values, including names that
    differ only in case, become columns of the text without becoming
    DataFrame columns.
    """
    long = counted.groupBy("pcn_code", "supplier_name").agg(F.count(F.lit(1)).alias("n"))
    per_network = long.groupBy("pcn_code").agg(
        F.map_from_entries(F.collect_list(F.struct("supplier_name", "n"))).alias("counts")
    )
    cats = F.array(*[F.lit(c) for c in categories]) if categories else F.array().cast("array<string>")
    count_fields = F.transform(cats, lambda c: F.coalesce(F.col("counts")[c], F.lit(0)).cast("string"))
    body = per_network.join(parents, "pcn_code", "left").select(
        "pcn_code",
        F.concat_ws(
            ",",
            csv_field(F.col("pcn_code")),
            *([F.array_join(count_fields, ",")] if categories else []),
            csv_field(F.col("sub_icb_code")),
        ).alias("line"),
    )
    # One file, one writer: the numbering window runs over the networks only.
    numbered = body.select(
        (F.row_number().over(Window.orderBy("pcn_code")) + 1).cast("int").alias("line_no"), "line"
    )
    header = ",".join(python_csv_field(c) for c in ["pcn_code", *categories, "sub_icb_code"])
    spark = counted.sparkSession
    head = spark.createDataFrame([(1, header)], "line_no INT, line STRING")
    return head.unionByName(numbered)


def coverage_csv_export_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None
) -> DataFrame:
    """The coverage table as one CSV file with a column per supplier value found.

    Fails when an active practice code repeats. The discovered supplier
    values (a short list) are the only data that reach the driver.
    """
    rows, lines = _inputs(spark, tables_dir)
    mem.assert_unique_active(rows)
    counted = cov.counted_memberships(rows, lines)
    categories = cov.counted_categories(counted)
    parents = mem.first_parent_per_pcn(rows).select("pcn_code", "sub_icb_code")
    out = coverage_csv_lines(counted, parents, categories)
    if output_path:
        sinks.write_lines(out, output_path)
    return out


def predict_unknown_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely supplier of active practices whose latest supplier is missing or Unknown."""
    return predict.predict_unknown_supplier(*_inputs(spark, tables_dir))


def supplier_prediction_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the supplier prediction, per evidence level (5 folds by practice)."""
    return predict.holdout_accuracy(*_inputs(spark, tables_dir))
