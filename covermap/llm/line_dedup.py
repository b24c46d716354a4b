"""Removing passages that repeat across or within documents, by winnowing over line hashes.

A window is the shortest run of lines with at least LEAST_WORDS words that starts, or that
ends, at a line. Each window's minimum is a fingerprint of its document. Equal windows have
equal minima, so every repeated passage is sure to share a fingerprint; windows whose
fingerprint lies at one place only are done with.

From each shared fingerprint the match is extended both ways, over the windows around it that
were found earlier as a whole. Any line of a longer repeated passage lies in such a window
within the passage, so exactly the lines of repeated passages are reached, whichever earlier
documents the parts of one passage come from.

All steps are DataFrame operations. Lines travel as hashes; texts are only joined to the
runs to delete at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import settled, small_side

#: Repeated runs of fewer words stay.
LEAST_WORDS = 50

_KEY = ["k_id", "k_text"]


#: Stands for the end of any text.
_END = 1 << 30


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(k_id, k_text, runs): per document the stretches of lines (first, last) found earlier in the corpus.

    k_id is the doc_id and k_text a hash of the text. Earlier means a smaller (doc_id, text
    hash), or the same document further up. Stretches that touch or overlap are joined. Lines
    without words count for nothing and go with the line before them.
    """
    line = F.trim(F.col("line"))
    lines = (
        docs.where("text IS NOT NULL")
        .select(F.col("doc_id").alias("k_id"), F.xxhash64("text").alias("k_text"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select(*_KEY, "pos", F.xxhash64(line).alias("h"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words"))
        .where("words > 0")
        .repartition(*[F.col(k) for k in _KEY])
        .distinct()
    )
    in_text = Window.partitionBy(*_KEY)
    in_order = in_text.orderBy("pos")
    onward = in_text.orderBy("start").rangeBetween(0, least_words - 1)
    back = in_text.orderBy("end").rangeBetween(1 - least_words, 0)
    placed = (
        lines.withColumn("end", F.sum("words").over(in_order))
        .withColumn("begins", F.when(F.lag("pos").over(in_order).isNull(), 0).otherwise(F.col("pos")))
        .withColumn("until", F.coalesce(F.lead("pos").over(in_order) - 1, F.lit(_END)))
        .withColumn("start", F.col("end") - F.col("words"))
        .withColumn("whole", F.max("end").over(in_text))
        .withColumn("rank", F.struct((-F.col("words")).alias("size"), "h", "pos"))  # long lines first, as they are rarer
        .withColumn("onward", F.struct(F.collect_list("h").over(onward).alias("lines"), F.max("until").over(onward).alias("last"), F.min("rank").over(onward).alias("least")))
        .withColumn("back", F.struct(F.collect_list("h").over(back).alias("lines"), F.min("begins").over(back).alias("first"), F.min("rank").over(back).alias("least")))
    )

    def run(window: str, first: Column, last: Column) -> Column:
        return F.struct(
            F.xxhash64(f"{window}.lines").alias("run"),
            first.cast("int").alias("first"),
            last.cast("int").alias("last"),
            F.col(f"{window}.least.h").alias("fingerprint"),
            F.col(f"{window}.least.pos").alias("at"),
        )

    ahead = F.when(F.col("start") + least_words <= F.col("whole"), run("onward", F.col("begins"), F.col("onward.last")))
    behind = F.when(F.col("end") >= least_words, run("back", F.col("back.first"), F.col("until")))
    runs = placed.select(*_KEY, F.explode(F.array_compact(F.array_distinct(F.array(ahead, behind)))).alias("of")).select(*_KEY, "of.*")
    windows = settled(runs)

    spot = F.struct(*_KEY, "at")
    shared = windows.groupBy("fingerprint").agg(F.min(spot).alias("one"), F.max(spot).alias("other")).where("one <> other").select("fingerprint")
    runs = windows.join(small_side(shared), "fingerprint", "left_semi")

    # Reduced before the shuffle, and kept, so that the join may split a run that is very common.
    place = F.struct(*_KEY, "first")
    earliest = settled(runs.groupBy("run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest <> latest").select("run", "earliest"))
    later = runs.join(earliest, "run").where(place != F.col("earliest")).select(*_KEY, "first", "last")

    by_first = in_text.orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    joined = later.withColumn("opens", (F.coalesce(reached, F.lit(-2)) + 1 < F.col("first")).cast("int")).withColumn("stretch", F.sum("opens").over(by_first.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = joined.groupBy(*_KEY, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return stretches.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, with later copies of repeated runs of lines cut from the texts.

    Lines are compared without outer spaces. A run is deleted where it has at least
    ``least_words`` words; its first occurrence stays, so the first of several equal documents
    is kept whole and the others lose their text. Null texts stay null, empty ones empty. Rows
    that share doc_id and text are one document and get the same text; documents without
    doc_id count as the earliest.
    """
    runs = repeated_runs(docs, least_words).select(F.struct("k_id", "k_text", "runs").alias("__found"))

    def once(value: Column, use) -> Column:
        """Apply ``use`` to a value that is then computed once, not anew inside each nested function."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def without(lines: Column) -> Column:
        return F.array_join(F.filter(lines, lambda x, i: ~F.exists("__found.runs", lambda run: i.between(run["first"], run["last"]))), "\n")

    same = F.col("doc_id").eqNullSafe(F.col("__found.k_id")) & (F.xxhash64("text") == F.col("__found.k_text"))
    text = F.when(F.col("__found").isNotNull(), once(F.split("text", "\n"), without)).otherwise(F.col("text"))
    return docs.join(runs, same, "left").withColumn("text", text).drop("__found")
