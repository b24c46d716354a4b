"""Bundle jobs: unpack downloaded zip bundles, read their sheet, CSV and map, refresh coverage.

Every bundle is handled on its own: the coverage plan of
``covermap.operators.coverage`` runs once with ``bundle_id`` as its scope,
so all bundles share one distributed job while never mixing their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from covermap.operators import coverage as cov
from covermap.operators import memberships as mem
from covermap.plans.geo import map_layer
from covermap.session import checkpoint_dir
from covermap.sources import archives, delimited, geojson, xlsx
from covermap.sources import tables

SCOPE = ("bundle_id",)


def bundle_unpack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file member of each bundle and of each zip inside it."""
    return archives.bundle_members(tables.bundle_files(spark, tables_dir))


def partner_sheet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership sheet rows of each bundle's workbook, with clean column names."""
    return xlsx.partner_sheet_rows(bundle_unpack_job(spark, tables_dir))


def extract_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier mapping CSV lines of each bundle, in line order, values as text."""
    return delimited.csv_member_rows(bundle_unpack_job(spark, tables_dir))


def geojson_feature_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of each bundle's FeatureCollection with code, name, type and bounds."""
    return geojson.feature_summary(geojson.collection_features(bundle_unpack_job(spark, tables_dir)))


def bundle_inputs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet rows and CSV lines of every bundle in the shapes the coverage plan reads."""
    sheet = xlsx.partner_sheet_rows(members).select(
        "bundle_id",
        F.col("row_number").cast("bigint").alias("sheet_row"),
        F.col("practice_code").alias("partner_org_code"),
        "pcn_code",
        "sub_icb_code",
        "end_date",
    )
    lines = delimited.csv_member_rows(members).select(
        "bundle_id",
        F.col("member_path").alias("source_file"),
        "line_no",
        "practice_code",
        "supplier_name",
    )
    return sheet, lines


def bundle_refresh(
    spark: SparkSession, bundles: DataFrame, output_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Coverage table per bundle and a status row per bundle.

    A bundle whose sheet has two active rows for one practice contributes no
    coverage rows and gets status 'failed'; the others complete. With
    ``output_dir`` each bundle's coverage CSV goes to
    ``output_dir/coverage/bundle_id=<id>``, its map layer to
    ``output_dir/map_layer`` and the statuses to ``output_dir/status``, all
    by bundle: a refresh replaces the output of its own bundles only.
    """
    checkpoint_dir(spark)
    # Unzipping is the costly decode; keep the members once in the shared
    # checkpoint folder for the three readers below.
    members = archives.bundle_members(bundles).checkpoint()
    sheet, lines = bundle_inputs(members)
    failed = (
        mem.duplicate_active_practices(sheet, SCOPE)
        .groupBy("bundle_id")
        .agg(F.count(F.lit(1)).alias("n_duplicate_codes"))
    )
    coverage = cov.coverage_table(sheet, lines, scope=SCOPE).join(failed, "bundle_id", "left_anti")
    status = (
        bundles.select("bundle_id")
        .join(failed, "bundle_id", "left")
        .join(coverage.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("n_networks")), "bundle_id", "left")
        .select(
            "bundle_id",
            F.when(F.col("n_duplicate_codes").isNotNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
            F.coalesce("n_duplicate_codes", F.lit(0)).alias("n_duplicate_codes"),
            F.coalesce("n_networks", F.lit(0)).alias("n_networks"),
        )
    )
    if output_dir:
        out = output_dir.rstrip("/")
        (
            coverage.repartition("bundle_id")
            .sortWithinPartitions("bundle_id", "pcn_code")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bundle_id")
            .option("header", True)
            .option("escape", '"')
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{out}/coverage")
        )
        features = geojson.collection_features(members)
        layer = map_layer(
            coverage, features, keys=("bundle_id", "member_path", "feature_pos"), scope=SCOPE
        )
        layer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bundle_id").parquet(f"{out}/map_layer")
        status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bundle_id").parquet(f"{out}/status")
    return coverage, status


def bundle_coverage_refresh_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The weekly refresh from downloaded bundles: coverage per bundle (failed bundles excluded)."""
    coverage, _ = bundle_refresh(spark, tables.bundle_files(spark, tables_dir), output_dir)
    return coverage.select("bundle_id", "pcn_code", "EMIS", "TPP", "Unknown", "sub_icb_code")


def bundle_refresh_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per downloaded bundle: refresh status, duplicate practice codes found, networks produced."""
    _, status = bundle_refresh(spark, tables.bundle_files(spark, tables_dir))
    return status


SHEET_CONTENT = ("pcn_code", "practice_code", "sub_icb_code", "end_date")


def sheet_changes(sheet: DataFrame, bundles: DataFrame) -> DataFrame:
    """Sheet rows that occur more or less often than in the previous bundle naming their network.

    Rows are counted as a multiset, wherever they stand in the sheet and with nulls equal.
    Each count goes to its own bundle as ``n_after`` and to the network's next bundle as
    ``n_before``; one grouping sets the two side by side, so nothing is joined on the content.
    A network's first bundle has nothing to differ from.
    """
    counts = sheet.where(F.col("pcn_code").isNotNull()).groupBy("bundle_id", *SHEET_CONTENT).agg(F.count(F.lit(1)).alias("n"))
    by_network = Window.partitionBy("pcn_code").orderBy("fetched_at", "bundle_id")
    order = counts.select("pcn_code", "bundle_id").distinct().join(bundles.select("bundle_id", "fetched_at"), "bundle_id")
    order = order.select("pcn_code", "bundle_id", F.lag("bundle_id").over(by_network).alias("previous"), F.lead("bundle_id").over(by_network).alias("next"))
    placed = counts.join(order, ["pcn_code", "bundle_id"])
    none = F.lit(0).cast("bigint")
    after = placed.select(*SHEET_CONTENT, "bundle_id", F.col("previous").alias("previous_bundle_id"), none.alias("n_before"), F.col("n").alias("n_after"))
    before = placed.select(*SHEET_CONTENT, F.col("next").alias("bundle_id"), F.col("bundle_id").alias("previous_bundle_id"), F.col("n").alias("n_before"), none.alias("n_after"))
    both = after.unionByName(before).where(F.col("bundle_id").isNotNull() & F.col("previous_bundle_id").isNotNull())
    compared = both.groupBy("bundle_id", "previous_bundle_id", *SHEET_CONTENT).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    return compared.where(F.col("n_before") != F.col("n_after"))


def sheet_reload_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership rows that each weekly reload of the sheet added, removed or repeated."""
    bundles = tables.weekly_bundles(spark, tables_dir)
    checkpoint_dir(spark)
    sheet = xlsx.partner_sheet_rows(archives.bundle_members(bundles)).select("bundle_id", *SHEET_CONTENT).checkpoint()
    return sheet_changes(sheet, bundles)
