"""Practice histories across the monthly extract files.

Every history starts from ``latest_line_per_file``: one row per (file,
practice), reduced with a partial aggregate. Windows then run per practice
over at most one row per file, so even the placeholder code, which appears
in every file, brings a window partition no longer than the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from covermap.functions.dates import file_month
from covermap.operators.extracts import latest_line_per_file, per_file
from covermap.operators.memberships import membership_periods


def file_index(extracts: DataFrame) -> DataFrame:
    """Distinct source files numbered 0.. in ascending byte order.

    One row per monthly file: the table grows with the calendar, not with
    the number of lines, so its single ordered window is cheap.
    """
    files = extracts.select("source_file").distinct()
    return files.select(
        "source_file", (F.row_number().over(Window.orderBy("source_file")) - 1).alias("file_idx")
    )


def suppliers_per_file(extracts: DataFrame) -> DataFrame:
    """Per practice and file the supplier on its last line there, null suppliers skipped."""
    return latest_line_per_file(extracts).filter(F.col("supplier_name").isNotNull())


def supplier_switches(extracts: DataFrame) -> DataFrame:
    """Consecutive files (among those with a supplier) where the exact supplier text changes."""
    per_file = suppliers_per_file(extracts)
    w = Window.partitionBy("practice_code").orderBy("source_file")
    return (
        per_file.select(
            "practice_code",
            F.lag("source_file").over(w).alias("from_file"),
            F.col("source_file").alias("to_file"),
            F.lag("supplier_name").over(w).alias("from_supplier"),
            F.col("supplier_name").alias("to_supplier"),
        )
        .filter(F.col("from_file").isNotNull() & (F.col("from_supplier") != F.col("to_supplier")))
    )


def supplier_switch_flows(extracts: DataFrame) -> DataFrame:
    """Per file and (from, to) supplier pair: how many practices moved between them.

    Counts the changes of ``supplier_switches`` by the file they land in;
    the count reduces map-side, so a popular pair is no hot group.
    """
    return (
        supplier_switches(extracts)
        .groupBy(F.col("to_file").alias("source_file"), "from_supplier", "to_supplier")
        .agg(F.count(F.lit(1)).alias("n_practices"))
    )


def monthly_switch_rate(extracts: DataFrame) -> DataFrame:
    """Per file: practices with a supplier there, how many changed supplier, and the rate.

    A practice has changed in a file when its supplier there differs (exact
    text) from the one in its previous file with a supplier; its first such
    file is never a change. The lag runs per practice over at most one row
    per file, and the per-file counts reduce map-side, so a file holding most
    lines is no hotter than the rest.
    """
    per_file = suppliers_per_file(extracts)
    w = Window.partitionBy("practice_code").orderBy("source_file")
    switched = F.coalesce(F.lag("supplier_name").over(w) != F.col("supplier_name"), F.lit(False))
    flagged = per_file.select("source_file", "supplier_name", switched.alias("switched"))
    counts = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_practices"),
        F.count_if(F.col("switched")).alias("n_switched"),
        F.count_if(F.col("switched") & (F.col("supplier_name") == "EMIS")).alias("n_to_emis"),
        F.count_if(F.col("switched") & (F.col("supplier_name") == "TPP")).alias("n_to_tpp"),
    )
    return counts.withColumn("switch_rate", F.col("n_switched") / F.col("n_practices"))


def rolling_switch_rate(extracts: DataFrame, days: int = 365) -> DataFrame:
    """Per file and parent area: practices, supplier changes in the ``days`` up to the file, and their ratio.

    A change counts for the area that the practice's last line in its new file names. Files
    are dated by the month in their name, and the window spans days, not files, so a missing
    month neither widens nor shifts it. Files without a month are left out.
    """
    lines = latest_line_per_file(extracts, ["supplier_name", "sub_icb_code"])
    earlier = Window.partitionBy("practice_code").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    changed = F.col("supplier_name") != F.last("supplier_name", ignorenulls=True).over(earlier)
    per_area = (
        lines.withColumn("changed", changed)
        .where(F.col("sub_icb_code").isNotNull())
        .groupBy("source_file", "sub_icb_code")
        .agg(F.count(F.lit(1)).alias("n_practices"), F.count_if("changed").alias("changes"))
        .withColumn("day", F.unix_date(file_month(F.col("source_file"))))
        .where(F.col("day").isNotNull())
    )
    span = Window.partitionBy("sub_icb_code").orderBy("day").rangeBetween(1 - days, 0)
    return per_area.select(
        "source_file", "sub_icb_code", "n_practices", F.sum("changes").over(span).alias("n_switches")
    ).withColumn("switch_rate", F.col("n_switches") / F.col("n_practices"))


def suppliers_known_before(extracts: DataFrame) -> DataFrame:
    """practice_code, supplier_name and the files before which that is the practice's newest known supplier.

    They are the files after ``after``, up to and including ``until`` (null: all later ones).
    """
    by_practice = Window.partitionBy("practice_code").orderBy("first_file")
    return practice_supplier_stints(extracts).select(
        "practice_code", "supplier_name", F.col("first_file").alias("after"), F.lead("first_file").over(by_practice).alias("until")
    )


def network_at_switch(extracts: DataFrame, partner_rows: DataFrame) -> DataFrame:
    """Every supplier switch with the practice's network on that day and its colleagues' suppliers.

    The network is that of the membership holding on the first day of the new file's month
    that started last. ``n_colleagues`` counts the other practices in that network on that
    day, ``n_already`` those whose newest earlier supplier was the new one. Colleagues are
    counted once per network and file, not per switch; a practice has one row per file at
    most, so no join multiplies more than the number of files.
    """
    switches = supplier_switches(extracts).withColumn("switch_date", file_month(F.col("to_file")))
    periods = membership_periods(partner_rows)
    holds = (F.col("starts") <= F.col("switch_date")) & (F.col("ends").isNull() | (F.col("ends") >= F.col("switch_date")))
    newest = F.max(F.struct("starts", "sheet_row", "pcn_code")).getField("pcn_code").alias("pcn_code")
    networks = switches.select("practice_code", "to_file", "switch_date").join(periods, "practice_code").where(holds).groupBy("practice_code", "to_file").agg(newest)
    placed = switches.join(networks, ["practice_code", "to_file"], "left")

    moments = placed.where(F.col("pcn_code").isNotNull()).select("pcn_code", "to_file", "switch_date").distinct()
    members = moments.join(periods, "pcn_code").where(holds).select("pcn_code", "to_file", "practice_code").distinct()
    known = suppliers_known_before(extracts)
    before = (F.col("to_file") > F.col("after")) & (F.col("until").isNull() | (F.col("to_file") <= F.col("until")))
    suppliers = members.join(known, "practice_code").where(before)
    # The practice itself is a member too, but had another supplier before.
    sizes = members.groupBy("pcn_code", "to_file").agg((F.count(F.lit(1)) - 1).alias("n_colleagues"))
    already = suppliers.groupBy("pcn_code", "to_file", F.col("supplier_name").alias("to_supplier")).agg(F.count(F.lit(1)).alias("n_already"))
    return (
        placed.join(sizes, ["pcn_code", "to_file"], "left")
        .join(already, ["pcn_code", "to_file", "to_supplier"], "left")
        .select(
            "practice_code",
            "to_file",
            "from_supplier",
            "to_supplier",
            "switch_date",
            "pcn_code",
            F.coalesce("n_colleagues", F.lit(0)).alias("n_colleagues"),
            F.coalesce("n_already", F.lit(0)).alias("n_already"),
        )
    )


def practice_supplier_stints(extracts: DataFrame) -> DataFrame:
    """Maximal runs of consecutive files (with a supplier) naming one supplier."""
    per_file = suppliers_per_file(extracts)
    w = Window.partitionBy("practice_code").orderBy("source_file")
    changed = F.coalesce(F.lag("supplier_name").over(w) != F.col("supplier_name"), F.lit(True))
    runs = per_file.withColumn("starts", changed.cast("int")).withColumn(
        "stint", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("practice_code", "stint").agg(
        F.min("source_file").alias("first_file"),
        F.first("supplier_name").alias("supplier_name"),
        F.max("source_file").alias("last_file"),
        F.count(F.lit(1)).alias("n_files"),
    ).select("practice_code", "first_file", "supplier_name", "last_file", "n_files")


def practice_tenure_summary(extracts: DataFrame) -> DataFrame:
    """Per supplier, how many files its completed stints lasted.

    A stint is completed when the practice names another supplier in a later
    file, so its length is final; each practice's open last stint is left
    out. Stints are first counted per (supplier, length), a table bounded by
    suppliers times files, and the quantiles are read from running counts
    over it, so no supplier's stints are ever gathered into one task.
    Quantiles are nearest-rank: the shortest length whose running count
    reaches the share.
    """
    stints = practice_supplier_stints(extracts)
    w = Window.partitionBy("practice_code").orderBy("first_file")
    completed = stints.withColumn("next_first", F.lead("first_file").over(w)).filter(
        F.col("next_first").isNotNull()
    )
    lengths = completed.groupBy("supplier_name", "n_files").agg(F.count(F.lit(1)).alias("n_stints"))
    by_length = Window.partitionBy("supplier_name").orderBy("n_files")
    running = lengths.withColumn(
        "running", F.sum("n_stints").over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("total", F.sum("n_stints").over(Window.partitionBy("supplier_name")))

    def reaching(numerator: int, denominator: int):
        hit = F.col("running") * denominator >= F.col("total") * numerator
        return F.min(F.when(hit, F.col("n_files")))

    return running.groupBy("supplier_name").agg(
        F.sum("n_stints").alias("n_completed_stints"),
        F.min("n_files").alias("min_files"),
        reaching(1, 2).alias("median_files"),
        reaching(9, 10).alias("p90_files"),
        F.max("n_files").alias("max_files"),
        (F.sum(F.col("n_files") * F.col("n_stints")) / F.sum("n_stints")).alias("mean_files"),
    )


def presence(extracts: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct (practice_code, file_idx) for every non-null code with a line in one of ``files``."""
    present = (
        extracts.filter(F.col("practice_code").isNotNull())
        .select("source_file", "practice_code")
        .distinct()
    )
    return present.join(files, "source_file")


def monthly_new_and_closed_practices(extracts: DataFrame) -> DataFrame:
    """Per file: present, new, gone since the previous file, and returning practices."""
    files = per_file(file_index(extracts))
    pres = presence(extracts, files).select("practice_code", "file_idx")
    w = Window.partitionBy("practice_code").orderBy("file_idx")
    flagged = pres.select(
        "practice_code",
        "file_idx",
        F.lag("file_idx").over(w).alias("prev_idx"),
        F.lead("file_idx").over(w).alias("next_idx"),
    )
    here = flagged.groupBy("file_idx").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("prev_idx").isNull()).alias("n_new"),
        F.count_if(F.col("prev_idx").isNotNull() & (F.col("prev_idx") < F.col("file_idx") - 1)).alias(
            "n_returning"
        ),
    )
    # A practice present in file i but not in i + 1 is gone at i + 1.
    gone = (
        flagged.filter(F.col("next_idx").isNull() | (F.col("next_idx") > F.col("file_idx") + 1))
        .groupBy((F.col("file_idx") + 1).alias("file_idx"))
        .agg(F.count(F.lit(1)).alias("n_gone"))
    )
    return (
        files.join(here, "file_idx", "left")
        .join(gone, "file_idx", "left")
        .select(
            "source_file",
            F.coalesce("n_present", F.lit(0)).alias("n_present"),
            F.coalesce("n_new", F.lit(0)).alias("n_new"),
            F.coalesce("n_gone", F.lit(0)).alias("n_gone"),
            F.coalesce("n_returning", F.lit(0)).alias("n_returning"),
        )
    )


def practice_presence_gaps(extracts: DataFrame) -> DataFrame:
    """Files strictly between a practice's first and last file in which it has no line.

    Consecutive present files (by index) bound each gap; only the missing
    indices in between are generated, so the output is exactly the gaps.
    """
    files = per_file(file_index(extracts))
    pres = presence(extracts, files).select("practice_code", "file_idx")
    w = Window.partitionBy("practice_code").orderBy("file_idx")
    gaps = (
        pres.select("practice_code", "file_idx", F.lead("file_idx").over(w).alias("next_idx"))
        .filter(F.col("next_idx") > F.col("file_idx") + 1)
        .select(
            "practice_code",
            F.explode(F.sequence(F.col("file_idx") + 1, F.col("next_idx") - 1)).alias("file_idx"),
        )
    )
    return gaps.join(files, "file_idx").select(
        "practice_code", F.col("source_file").alias("missing_file")
    )
