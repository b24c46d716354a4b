"""Likely supplier of practices whose latest supplier is missing or Unknown.

A hierarchical majority model learned from practices whose supplier is
known, with the most specific evidence winning:

1. ``own_history``: the practice's own most recent known supplier in
   earlier extract lines (suppliers rarely change, so this is the
   strongest signal);
2. ``network``: the majority supplier of known practices in its network;
3. ``parent``: the majority in its parent area;
4. ``national``: the national majority.

Supplier values are compared after trimming and upper-casing, so 'emis '
and 'EMIS' vote together. Every step is an aggregate or an equi-join on a
group key, so the model trains and predicts in one distributed plan; group
votes are counted with partial aggregation, so a large group is no hotter
than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermap.operators.coverage import practice_supplier_roster
from covermap.operators.extracts import latest_line_per_practice
from covermap.session import checkpoint_dir

UNKNOWN = "UNKNOWN"
LEVELS = ("own_history", "network", "parent", "national")


def canonical(supplier: Column) -> Column:
    """Trimmed, upper-cased supplier text; null stays null."""
    return F.upper(F.trim(supplier))


def is_known(supplier: Column) -> Column:
    return supplier.isNotNull() & (canonical(supplier) != UNKNOWN)


def majority(known: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the most common supplier (ties: alphabetical), its votes and share."""
    votes = known.groupBy(*group, "supplier").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy(*group).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "supplier")).alias("b"),
        F.sum("n").alias("total"),
    )
    return best.select(
        *group,
        F.col("b.supplier").alias("supplier"),
        (-F.col("b.neg")).alias("support"),
        (-F.col("b.neg") / F.col("total")).alias("confidence"),
    )


def predict_from(known: DataFrame, targets: DataFrame, history: DataFrame | None) -> DataFrame:
    """Predictions for ``targets`` (practice_code, pcn_code, sub_icb_code, ...) from ``known`` votes.

    ``known``: practice_code, pcn_code, sub_icb_code, supplier (canonical).
    ``history``: practice_code, supplier of each practice's last known line, or None.
    """
    by_network = majority(known.filter(F.col("pcn_code").isNotNull()), ["pcn_code"])
    by_parent = majority(known.filter(F.col("sub_icb_code").isNotNull()), ["sub_icb_code"])
    # The national vote is one row; it reaches the plan as literals.
    top = majority(known.withColumn("_all", F.lit(1)), ["_all"]).first()

    def renamed(df: DataFrame, level: str, keys: list[str]) -> DataFrame:
        return df.select(
            *keys,
            F.col("supplier").alias(f"{level}_supplier"),
            F.col("support").alias(f"{level}_support"),
            F.col("confidence").alias(f"{level}_confidence"),
        )

    out = targets
    if history is not None:
        hist = history.select(
            "practice_code",
            F.col("supplier").alias("own_history_supplier"),
            F.lit(1).cast("bigint").alias("own_history_support"),
            F.lit(1.0).alias("own_history_confidence"),
        )
        out = out.join(hist, "practice_code", "left")
    else:
        out = out.select(
            "*",
            F.lit(None).cast("string").alias("own_history_supplier"),
            F.lit(None).cast("bigint").alias("own_history_support"),
            F.lit(None).cast("double").alias("own_history_confidence"),
        )
    out = (
        out.join(renamed(by_network, "network", ["pcn_code"]), "pcn_code", "left")
        .join(renamed(by_parent, "parent", ["sub_icb_code"]), "sub_icb_code", "left")
        .withColumns(
            {
                "national_supplier": F.lit(top.supplier if top else None).cast("string"),
                "national_support": F.lit(top.support if top else None).cast("bigint"),
                "national_confidence": F.lit(top.confidence if top else None).cast("double"),
            }
        )
    )
    basis = F.coalesce(
        *[F.when(F.col(f"{lv}_supplier").isNotNull(), F.lit(lv)) for lv in LEVELS]
    )

    def pick(suffix: str) -> Column:
        return F.coalesce(*[F.col(f"{lv}_{suffix}") for lv in LEVELS])

    return out.select(
        *[c for c in targets.columns],
        pick("supplier").alias("predicted_supplier"),
        basis.alias("basis"),
        pick("support").alias("support"),
        pick("confidence").alias("confidence"),
    )


def known_history(extracts: DataFrame) -> DataFrame:
    """Each practice's supplier on its latest line with a known supplier, canonical."""
    known_lines = extracts.filter(is_known(F.col("supplier_name")))
    return latest_line_per_practice(known_lines, ["supplier_name"]).select(
        "practice_code", canonical(F.col("supplier_name")).alias("supplier")
    )


def predict_unknown_supplier(partner_rows: DataFrame, extracts: DataFrame) -> DataFrame:
    """Active practices with a missing or Unknown latest supplier and their predicted supplier."""
    roster = practice_supplier_roster(partner_rows, extracts)
    known = roster.filter(is_known(F.col("supplier_name"))).select(
        "practice_code", "pcn_code", "sub_icb_code", canonical(F.col("supplier_name")).alias("supplier")
    )
    targets = roster.filter(~is_known(F.col("supplier_name"))).select(
        "sheet_row",
        "practice_code",
        "pcn_code",
        "sub_icb_code",
        F.col("supplier_name").alias("latest_supplier"),
    )
    return predict_from(known, targets, known_history(extracts))


def holdout_accuracy(partner_rows: DataFrame, extracts: DataFrame, folds: int = 5) -> DataFrame:
    """Held-out accuracy per evidence level.

    Known practices are split into ``folds`` by a hash of their code. Each
    fold is predicted from the other folds' votes and from its own lines in
    files before its latest file, as if that latest file had said Unknown.
    Returns basis, n, n_correct, accuracy over all folds.
    """
    roster = practice_supplier_roster(partner_rows, extracts)
    known = roster.filter(is_known(F.col("supplier_name"))).select(
        "practice_code",
        "pcn_code",
        "sub_icb_code",
        "source_file",
        canonical(F.col("supplier_name")).alias("supplier"),
        F.pmod(F.xxhash64("practice_code"), F.lit(folds)).alias("fold"),
    )
    latest_file = known.select("practice_code", F.col("source_file").alias("_latest_file"))
    earlier = extracts.join(latest_file, "practice_code").filter(
        F.col("source_file") < F.col("_latest_file")
    )
    # Every fold reads the same votes and histories: compute them once, into
    # the shared checkpoint folder.
    checkpoint_dir(known.sparkSession)
    known = known.checkpoint()
    history = known_history(earlier).checkpoint()
    results = None
    for k in range(folds):
        train = known.filter(F.col("fold") != k).drop("fold", "source_file")
        test = known.filter(F.col("fold") == k).select(
            "practice_code", "pcn_code", "sub_icb_code", F.col("supplier").alias("actual")
        )
        pred = predict_from(train, test, history).select(
            "basis", (F.col("predicted_supplier") == F.col("actual")).alias("ok")
        )
        results = pred if results is None else results.unionByName(pred)
    return results.groupBy("basis").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("ok").alias("n_correct"),
        (F.count_if("ok") / F.count(F.lit(1))).alias("accuracy"),
    )
