"""Earlier rows brought back exactly, stale tax values included, by writes that all pass through the rule.

Putting an old price back reprices the row under the brackets of today, which
loses tax values that were stale or belonged to another price.  But a price that
no bracket holds leaves the values of the price before it.  So a row is created
at a price that gives the wanted values, and then moved to its own price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.operators.pricing import with_fresh_pricing
from bracketry.operators.ranges import small
from bracketry.operators.review import before_after_diff
from bracketry.schemas import MONEY, PRODUCT_COLUMNS

KEY = "product_code"


def _gives_old_values(priced: str) -> Column:
    """Whether a fresh pricing equals the stored values of the earlier row."""
    return (F.col(f"{priced}matched") & F.col(f"{priced}bracket_id").eqNullSafe(F.col("old_tax_bracket_id"))
            & F.col(f"{priced}tax_amount").eqNullSafe(F.col("old_tax_amount"))
            & F.col(f"{priced}final_price").eqNullSafe(F.col("old_final_price")))


def restoring_writes(before: DataFrame, after: DataFrame, brackets: DataFrame) -> DataFrame:
    """Per code whose row in ``after`` differs from ``before``: the fewest writes that bring the earlier row back.

    ``writes`` is 0 for a code to delete, 1 for an insert at ``insert_price``, 2
    if an update to ``update_price`` follows, and NULL if no prices do.  A tax
    and a final price leave one price to insert at, their difference; values of
    a bracket without rate fit any of its prices, and the lowest is taken.  The
    old and new rows come along as ``old_*`` and ``new_*``.
    """
    changed = before_after_diff(before, after, KEY)
    rows = with_fresh_pricing(changed, brackets, "old_base_price", "own_")
    lowest = brackets.select(F.col("tax_bracket_id").alias("old_tax_bracket_id"), F.col("min_price").alias("_lowest"))
    rows = rows.join(small(lowest, brackets), "old_tax_bracket_id", "left")
    no_values = F.coalesce("old_tax_amount", "old_final_price").isNull()
    via = F.when(no_values, F.col("_lowest")).otherwise((F.col("old_final_price") - F.col("old_tax_amount")).try_cast(MONEY))
    rows = with_fresh_pricing(rows.withColumn("_via", via), brackets, "_via", "via_")

    never_priced = ~F.col("own_matched") & no_values & F.col("old_tax_bracket_id").isNull()
    writes = (F.when(F.col("change_kind") == "inserted", 0).when(_gives_old_values("own_") | never_priced, 1)
              .when(~F.col("own_matched") & _gives_old_values("via_"), 2))
    return rows.withColumn("writes", writes).select(
        KEY, "writes", F.when(F.col("writes") == 1, F.col("old_base_price")).when(F.col("writes") == 2, F.col("_via")).alias("insert_price"),
        F.when(F.col("writes") == 2, F.col("old_base_price")).alias("update_price"),
        *[f"{side}_{c}" for side in ("old", "new") for c in PRODUCT_COLUMNS if c != KEY],
        (F.col("change_kind") != "deleted").alias("in_new"))


def restored_table(after: DataFrame, writes: DataFrame) -> DataFrame:
    """``after`` once the writes are made; products without any stay as they are."""
    def side(name: str) -> list[Column]:
        return [F.col(KEY), *[F.col(f"{name}_{c}").alias(c) for c in PRODUCT_COLUMNS if c != KEY]]

    return (after.select(*PRODUCT_COLUMNS).join(writes.select(KEY), KEY, "left_anti")
            .unionByName(writes.where("writes > 0").select(*side("old")))
            .unionByName(writes.where("writes is null and in_new").select(*side("new"))))
