"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import attach, running_total, saved


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (source_size, weight, ...).

    The budget is shared out by weight. Sources whose share exceeds
    ``max_epochs`` times their size are clamped there, and what they leave is
    shared among the others by weight, until no share is too large. Only two
    sums reach the driver in each round. If all sources are clamped, the rest
    of the budget stays unused.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.count_if(full).alias("clamped"), F.sum(F.when(full, cap)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["clamped"] == clamped or not row["open"]:
            break
        clamped = row["clamped"]
        level = max(0.0, budget - (row["used"] or 0.0)) / row["open"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double"))


def _row_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame, total_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each document enters a mix with the given source weights.

    ``docs`` has (doc_id, text, source), ``weights`` has (source, weight) with
    one positive weight per source; a source without one is left out. The mix
    takes ``total_share`` of the sum of all sizes. Returns (doc_id, source,
    row_hash, size, source_size, target, repeats), one row for each row of
    ``docs``; ``row_hash`` is the seeded hash of its doc_id and text.

    A source with target t and size s repeats every document floor(t / s)
    times. The rest goes once more to the first documents in the order of a
    seeded hash, until the source's sum is as near its target as a whole
    document allows. No document is repeated more than ``max_epochs`` times,
    rounded up. The same rows and seed give the same mix.

    A null source is a source of its own. A null size counts as 0. Documents of
    size 0 enter as often as their source's documents do. Rows of a
    source with equal doc_id and text each count but are repeated alike. An empty table gives
    an empty result. Other columns are ignored.
    """
    rows = saved(docs.select(
        "doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        _row_hash(seed).alias("row_hash")), "mixing")
    totals = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    all_words = totals.agg(F.sum("source_size")).first()[0] or 0
    known = weights.where("weight > 0").groupBy("source").agg(F.max("weight").cast("double").alias("weight"))
    sources = saved(attach(totals, known, ["source"], "left").fillna(0.0, ["weight"]), "mixing")
    targets = water_fill(sources, all_words * total_share, max_epochs).drop("weight")

    before = running_total(rows, ["source"], "row_hash", F.col("size"), "_before", ties_together=True)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - whole * F.col("source_size")
    # Once more if the source's sum comes nearer its target with the document than without.
    extra = (F.col("_before") + F.col("size") / 2 < rest).cast("long")
    return attach(before, targets, ["source"]).select(
        "doc_id", "source", "row_hash", "size", "source_size", "target", (whole + extra).alias("repeats"))


def repeat_documents(docs: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` (from the same rows and seed) says."""
    repeats = (mix.where("repeats > 0").groupBy("source", F.col("row_hash").alias("_row_hash"))
               .agg(F.max("repeats").alias("_repeats")))
    found = attach(docs.withColumn("_row_hash", _row_hash(seed)), repeats, ["source", "_row_hash"])
    return found.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_repeats").cast("int")))).select(docs.columns)
