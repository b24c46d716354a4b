"""Coverage as it stood when each of many monthly files was the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermap.operators.coverage import DEFAULT_CATEGORIES, category_counts
from covermap.operators.extracts import LINE_KEY, latest_line_per_file, latest_line_per_practice, per_file
from covermap.operators.memberships import active_memberships, first_parent_per_pcn

AS_OF = "as_of_file"
LINE = (AS_OF, "practice_code", *LINE_KEY, "supplier_name")

# Extract lines that one task sorts; they take some 150 MB there.
LINES_PER_TASK = 1_000_000


def lines_as_of(extracts: DataFrame, files: list[str]) -> DataFrame:
    """Each practice's latest lines as of ``files``: the line, and in as_of_file all files that it is the latest for.

    A practice's last line in a file stays its latest one until the next file that lists it,
    so every line is given the files in between instead of being compared with all others.

    More lines are dealt to more tasks, so what a task sorts doesn't grow with the table. Lines
    first meet per practice and file: a placeholder code on many lines is down to one line per
    file when all files of a practice meet.
    """
    tasks = max(extracts.sparkSession.sparkContext.defaultParallelism, extracts.count() // LINES_PER_TASK + 1)
    by_practice = Window.partitionBy("practice_code").orderBy("source_file")
    listed = extracts.where(F.col("practice_code").isNotNull()).select("practice_code", *LINE_KEY, "supplier_name")
    last = latest_line_per_file(listed.repartition(tasks, "practice_code", "source_file")).repartition(tasks, "practice_code")
    lines = last.withColumn("until", F.lead("source_file").over(by_practice))
    newest = F.filter(F.lit(files).cast("array<string>"), lambda f: (f >= F.col("source_file")) & (F.col("until").isNull() | (f < F.col("until"))))
    return lines.withColumn(AS_OF, newest).select(*LINE)


def per_as_of_file(lines: DataFrame) -> DataFrame:
    """``lines_as_of`` with a row for each file that a line is the latest for."""
    return lines.withColumn(AS_OF, F.explode(AS_OF))


def counted_as_of(partner_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines that take part in the counts, with their practice's network.

    Memberships are the same for every file, so the lines look them up; the sheet is never
    repeated per file.
    """
    members = active_memberships(partner_rows).where(F.col("pcn_code").isNotNull()).select("practice_code", "pcn_code")
    return lines.where(F.col("supplier_name").isNotNull()).join(members, "practice_code")


def coverage_as_of_files(partner_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """One coverage table per file, from ``lines_as_of``; lines are repeated per file only after they met their network."""
    counts = category_counts(per_as_of_file(counted_as_of(partner_rows, lines)), DEFAULT_CATEGORIES, (AS_OF,))
    parents = first_parent_per_pcn(partner_rows).select("pcn_code", "sub_icb_code")
    return counts.join(parents, "pcn_code", "left").select(AS_OF, "pcn_code", *DEFAULT_CATEGORIES, "sub_icb_code")


def published_lines(extracts: DataFrame, days: int) -> DataFrame:
    """Each practice's latest line as of each file, among those known ``days`` after that file arrived.

    Nearly all lines of a file are there before it or any later file is published; of those
    only the latest per practice is kept. The few late ones go to just the files published
    after they came.
    """
    arrivals = extracts.groupBy("source_file").agg(F.min("ingested_at").alias("arrival"))
    published = arrivals.select("source_file", (F.col("arrival") + F.make_dt_interval(days=F.lit(days))).alias("published_at"))
    onward = Window.orderBy(F.desc("source_file")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per monthly file.
    files = published.withColumn("settled_by", F.min("published_at").over(onward))
    schedule = F.array_sort(F.collect_list(F.struct("source_file", "published_at")))
    known = extracts.join(per_file(files), "source_file")
    settled = F.col("ingested_at") <= F.col("settled_by")
    names = [row["source_file"] for row in arrivals.select("source_file").collect()]
    late = known.where(~settled & F.col("practice_code").isNotNull()).withColumn("schedule", published.agg(schedule).scalar())
    shown = F.filter("schedule", lambda f: (f["source_file"] >= F.col("source_file")) & (f["published_at"] >= F.col("ingested_at")))
    late = late.withColumn(AS_OF, F.explode(F.transform(shown, lambda f: f["source_file"]))).select(*LINE)
    return latest_line_per_practice(per_as_of_file(lines_as_of(known.where(settled), names)).unionByName(late), ["supplier_name"], (AS_OF,))


def coverage_restatements(partner_rows: DataFrame, extracts: DataFrame, days: int = 14) -> DataFrame:
    """Network counts per file that lines arriving more than ``days`` after it have changed."""
    names = [row["source_file"] for row in extracts.select("source_file").distinct().collect()]
    views = {"published": published_lines(extracts, days), "final": per_as_of_file(lines_as_of(extracts, names))}
    lines = [rows.select(AS_OF, "practice_code", "supplier_name", F.lit(view).alias("view")) for view, rows in views.items()]
    counts = [
        F.count_if((F.col("view") == view) & (F.col("supplier_name") == supplier)).alias(f"{supplier.lower()}_{view}")
        for supplier in DEFAULT_CATEGORIES
        for view in views
    ]
    compared = counted_as_of(partner_rows, lines[0].unionByName(lines[1])).groupBy(F.col(AS_OF).alias("source_file"), "pcn_code").agg(*counts)
    differs = [F.col(f"{supplier.lower()}_published") != F.col(f"{supplier.lower()}_final") for supplier in DEFAULT_CATEGORIES]
    return compared.where(differs[0] | differs[1] | differs[2])
