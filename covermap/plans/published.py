"""What the weekly bundles published: dated figures, their changes and causes, and checks of the bundles.

A bundle speaks for every network that its sheet names, ended memberships included; a named
network without counted practices has zeros. A bundle whose sheet repeats an active practice
publishes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covermap.operators import coverage as cov
from covermap.operators import links as lk
from covermap.operators import memberships as mem
from covermap.operators.as_of import AS_OF, coverage_as_of_files, lines_as_of
from covermap.plans.bundles import SCOPE, bundle_inputs
from covermap.session import checkpoint_dir, scratch_path
from covermap.sources import archives, tables

FIGURES = [*cov.DEFAULT_CATEGORIES, "sub_icb_code"]
FIGURE_TABLE = "pcn_code string, EMIS long, TPP long, Unknown long, sub_icb_code string, fetched_at timestamp_ntz, bundle_id long"


class Bundles:
    """The sheet rows, CSV lines and extract file names of bundles, decoded once."""

    def __init__(self, bundles: DataFrame) -> None:
        checkpoint_dir(bundles.sparkSession)
        members = archives.bundle_members(bundles).checkpoint()
        self.fetched = bundles.select("bundle_id", "fetched_at")
        sheet, lines = bundle_inputs(members)
        self.sheet, self.lines = sheet.checkpoint(), lines.checkpoint()
        self.failed = mem.duplicate_active_practices(self.sheet, SCOPE).select("bundle_id").distinct()
        self.extracts = extract_files(members)

    def figures(self) -> DataFrame:
        """bundle_id, pcn_code and the figures of every network that a valid bundle speaks for."""
        named = self.sheet.where(F.col("pcn_code").isNotNull()).select("bundle_id", "pcn_code").distinct()
        counted = cov.coverage_table(self.sheet, self.lines, scope=SCOPE)
        zeros = [F.coalesce(name, F.lit(0)).alias(name) for name in cov.DEFAULT_CATEGORIES]
        found = named.join(self.failed, "bundle_id", "left_anti").join(counted, ["bundle_id", "pcn_code"], "left")
        return found.select("bundle_id", "pcn_code", *zeros, "sub_icb_code")


def extract_files(members: DataFrame) -> DataFrame:
    """bundle_id and the name of its monthly CSV; of several, that with the greatest member path."""
    name = F.substring_index("member_path", "/", -1)
    csv = members.where(name.rlike(r"^regmap-.*\.csv\z")).groupBy("bundle_id").agg(F.max("member_path").alias("member_path"))
    return csv.select("bundle_id", name.alias("extract_file"))


def published_versions(figures: DataFrame) -> DataFrame:
    """Runs of a network's bundles with equal figures, each with the time from which and until which it stood."""
    by_network = Window.partitionBy("pcn_code").orderBy("fetched_at", "bundle_id")
    figure = F.struct(*FIGURES)
    changed = F.lag(F.lit(True)).over(by_network).isNull() | ~figure.eqNullSafe(F.lag(figure).over(by_network))
    runs = figures.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(by_network))
    first = F.min(F.struct("fetched_at", "bundle_id")).alias("first")
    versions = runs.groupBy("pcn_code", "run", *FIGURES).agg(first, F.count(F.lit(1)).alias("n_bundles"))
    until = F.lead("first.fetched_at").over(Window.partitionBy("pcn_code").orderBy("run"))
    return versions.select("pcn_code", F.col("first.bundle_id").alias("first_bundle_id"), F.col("first.fetched_at").alias("valid_from"), until.alias("valid_to"), *FIGURES, "n_bundles")


def publish(spark: SparkSession, bundles: DataFrame, folder: str) -> None:
    """Merge bundles into the stored history under ``folder``.

    ``figures`` and ``status`` hold a partition per bundle, so loading one again replaces it.
    ``versions`` is derived from all stored figures; an older bundle thus finds its place.
    """
    loaded = Bundles(bundles)
    by_bundle = {"figures": loaded.figures().join(loaded.fetched, "bundle_id")}
    status = F.when(F.col("failed"), "repeated active practice").otherwise("ok")
    by_bundle["status"] = loaded.fetched.join(loaded.failed.withColumn("failed", F.lit(True)), "bundle_id", "left").select("bundle_id", "fetched_at", status.alias("status"))
    for name, rows in by_bundle.items():
        rows.hint("rebalance", "bundle_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bundle_id").parquet(f"{folder}/{name}")
    published_versions(spark.read.schema(FIGURE_TABLE).parquet(f"{folder}/figures")).write.mode("overwrite").parquet(f"{folder}/versions")


def published_coverage_history_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Dated versions of each network's published coverage, from all kept weekly bundles."""
    folder = folder or scratch_path(spark, f"published-{uuid.uuid4().hex}")
    publish(spark, tables.weekly_bundles(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/versions")


def bundle_table_drift(loaded: Bundles, partner_rows: DataFrame, extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Networks whose figures differ between a bundle and the tables as of its CSV, and which bundles were compared."""
    mem.assert_unique_active(partner_rows)
    files = [row["extract_file"] for row in loaded.extracts.select("extract_file").distinct().collect()]
    stored = coverage_as_of_files(partner_rows, lines_as_of(extracts, files)).withColumnRenamed(AS_OF, "extract_file")
    stored = stored.select("extract_file", "pcn_code", *[F.col(name).alias(f"{name.lower()}_tables") for name in FIGURES])
    sides = loaded.figures().join(loaded.extracts, "bundle_id").join(stored, ["extract_file", "pcn_code"], "left")
    columns, differs = [], F.lit(False)
    for name in FIGURES:
        tables_side = F.col(f"{name.lower()}_tables")
        if name != "sub_icb_code":
            tables_side = F.coalesce(tables_side, F.lit(0))
        columns += [F.col(name).alias(f"{name.lower()}_bundle"), tables_side.alias(f"{name.lower()}_tables")]
        differs = differs | ~F.col(name).eqNullSafe(tables_side)
    failed = loaded.failed.withColumn("failed", F.lit(True))
    reason = F.when(F.col("failed"), "repeated active practice").when(F.col("extract_file").isNull(), "no monthly CSV")
    report = loaded.fetched.select("bundle_id").join(failed, "bundle_id", "left").join(loaded.extracts, "bundle_id", "left")
    return sides.where(differs).select("bundle_id", "pcn_code", "extract_file", *columns), report.select("bundle_id", "extract_file", reason.isNull().alias("compared"), reason.alias("reason"))


def bundle_vs_table_drift_job(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Networks whose coverage in a weekly bundle differs from the tables'; optionally reports which bundles were compared."""
    loaded = Bundles(tables.weekly_bundles(spark, tables_dir))
    drift, report = bundle_table_drift(loaded, tables.partner_rows(spark, tables_dir), tables.supplier_extracts(spark, tables_dir))
    if report_path:
        report.write.mode("overwrite").parquet(report_path)
    return drift


def change_causes(loaded: Bundles) -> DataFrame:
    """The practices behind each change of a network's counts between successive bundles.

    Every active membership goes to its own bundle as the new state and to the network's next
    bundle as the old one; one grouping sets the two side by side.
    """
    by_network = Window.partitionBy("pcn_code").orderBy("fetched_at", "bundle_id")
    named = loaded.sheet.where(F.col("pcn_code").isNotNull()).select("bundle_id", "pcn_code").distinct()
    order = named.join(loaded.failed, "bundle_id", "left_anti").join(loaded.fetched, "bundle_id")
    order = order.select("bundle_id", "pcn_code", F.lag("bundle_id").over(by_network).alias("previous"), F.lead("bundle_id").over(by_network).alias("next"))
    members = cov.practice_supplier_roster(loaded.sheet, loaded.lines, SCOPE).join(order, ["bundle_id", "pcn_code"])
    new = members.select("pcn_code", "bundle_id", F.col("previous").alias("previous_bundle_id"), "practice_code", F.lit(True).alias("is_new"), "supplier_name")
    old = members.select("pcn_code", F.col("next").alias("bundle_id"), F.col("bundle_id").alias("previous_bundle_id"), "practice_code", F.lit(False).alias("is_new"), "supplier_name")
    both = new.unionByName(old).where(F.col("bundle_id").isNotNull() & F.col("previous_bundle_id").isNotNull())
    sides = both.groupBy("pcn_code", "bundle_id", "previous_bundle_id", "practice_code").agg(
        F.max(F.when(~F.col("is_new"), F.col("supplier_name"))).alias("old_supplier"),
        F.max(F.when(F.col("is_new"), F.col("supplier_name"))).alias("new_supplier"),
        F.count(F.lit(1)).alias("bundles"),
    )
    in_both = F.col("bundles") == 2
    cause = (
        F.when(F.col("old_supplier").isNotNull() & F.col("new_supplier").isNotNull(), "switched")
        .when(F.col("old_supplier").isNull(), F.when(in_both, "supplier_found").otherwise("joined"))
        .otherwise(F.when(in_both, "supplier_lost").otherwise("left"))
    )
    changed = sides.where(~F.col("old_supplier").eqNullSafe(F.col("new_supplier")))
    return changed.select("pcn_code", "bundle_id", "previous_bundle_id", "practice_code", "old_supplier", "new_supplier", cause.alias("cause"))


def coverage_change_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change between a network's successive published maps, explained by its practices."""
    return change_causes(Bundles(tables.weekly_bundles(spark, tables_dir)))


def bundle_freshness(bundles: DataFrame, extracts: DataFrame, links: DataFrame) -> DataFrame:
    """Whether newer monthly files than a bundle's own were published when it was fetched.

    ``links`` has file_url and the fetched_at of the page that links it. Per monthly file only
    its first sighting is kept, so the list that all bundles look through stays short.
    """
    name = F.regexp_extract(F.regexp_replace("file_url", r"(?s)\?.*", ""), r"(?:^|/)(regmap-[^/]*)\.zip\z", 1)
    files = links.select(name.alias("name"), "fetched_at").where("name <> ''").groupBy("name").agg(F.min("fetched_at").alias("at"))
    seen = files.agg(F.collect_list(F.struct("name", "at"))).scalar()
    listed = bundles.select("bundle_id", "fetched_at").join(extracts, "bundle_id", "left").withColumn("seen", seen)
    published = F.transform(F.filter("seen", lambda f: f["at"] <= F.col("fetched_at")), lambda f: f["name"])
    own = F.regexp_replace("extract_file", r"\.csv\z", "")
    newer = F.when(F.col("extract_file").isNotNull(), F.size(F.filter("published", lambda f: f > F.col("extract_file"))).cast("long"))
    return (
        listed.select("bundle_id", "fetched_at", own.alias("extract_file"), published.alias("published"))
        .select("bundle_id", "fetched_at", "extract_file", F.array_max("published").alias("newest_file"), newer.alias("n_newer"))
        .withColumn("is_stale", F.col("n_newer") > 0)
    )


def bundle_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each weekly bundle held the newest mapping file published when it was fetched."""
    bundles, pages = tables.weekly_bundles(spark, tables_dir), tables.crawled_pages(spark, tables_dir)
    fetched = lk.unique_pages(pages.select("page_id", "fetched_at"))
    links = lk.file_links(tables.crawl_entries(spark, tables_dir), pages).where("file_url IS NOT NULL").join(fetched, "page_id")
    return bundle_freshness(bundles, extract_files(archives.bundle_members(bundles)), links)
