"""Change review: before/after differences, reverts, bracket-edge and staleness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.operators.pricing import derive_prices, price_new_rows, with_fresh_pricing
from bracketry.operators.ranges import small
from bracketry.schemas import PRODUCT_COLUMNS

_VALUE_COLUMNS = [c for c in PRODUCT_COLUMNS if c != "product_code"]


def _differs(a, b):
    return ~a.eqNullSafe(b)


def before_after_diff(before: DataFrame, after: DataFrame, key: str = "product_code") -> DataFrame:
    """Old and new values per key for keys in one table only or whose rows differ
    in any column (NULLs equal, text exact), with the kind of change and whether
    the price or the bracket moved.  One full outer join on the key."""
    b = before.select(F.col(key), F.lit(True).alias("_in_old"),
                      *[F.col(c).alias(f"old_{c}") for c in _VALUE_COLUMNS])
    a = after.select(F.col(key), F.lit(True).alias("_in_new"),
                     *[F.col(c).alias(f"new_{c}") for c in _VALUE_COLUMNS])
    j = b.join(a, key, "full")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    any_diff = F.lit(False)
    for c in _VALUE_COLUMNS:
        any_diff = any_diff | _differs(F.col(f"old_{c}"), F.col(f"new_{c}"))
    both = in_old & in_new
    kind = F.when(~in_old, "inserted").when(~in_new, "deleted").otherwise("updated")
    cols = [key, kind.alias("change_kind")]
    for c in _VALUE_COLUMNS:
        cols += [F.col(f"old_{c}"), F.col(f"new_{c}")]
    cols += [(both & _differs(F.col("old_base_price"), F.col("new_base_price"))).alias("price_changed"),
             (both & _differs(F.col("old_tax_bracket_id"), F.col("new_tax_bracket_id"))).alias("bracket_moved")]
    return j.where(~both | any_diff).select(*cols)


def revert_changes(before: DataFrame, after: DataFrame, brackets: DataFrame,
                   key: str = "product_code") -> DataFrame:
    """Undo the changes from ``before`` to ``after`` through the repricing rule.

    Keys only in ``after`` are removed; keys only in ``before`` come back as
    inserts priced on insert; keys in both keep their current name and category
    and get the old price assigned (even when equal) and repriced.  This is not
    a rollback: a kept row whose old price no bracket holds keeps its current
    derived values, so stale rows can end up different from ``before``.
    """
    cols = after.columns
    old_price = before.select(F.col(key), F.col("base_price").alias("_old_price"))
    kept = after.join(old_price, key, "inner").withColumn("base_price", F.col("_old_price")).select(*cols)
    kept = derive_prices(kept, brackets)
    back = before.join(after.select(key), key, "left_anti").select(key, "product_name", "category", "base_price")
    return kept.unionByName(price_new_rows(back, brackets, after.schema))


def boundary_check(df: DataFrame, brackets: DataFrame) -> DataFrame:
    """Products priced exactly on a bracket edge, with the stored bracket, the
    bracket the price belongs to and whether they agree (NULL-safe).

    Brackets are assumed not to overlap (check them first), so an edge price
    belongs to exactly one bracket: the one whose edge it is.
    """
    priced = with_fresh_pricing(df, brackets, "base_price", "exp_")
    edges = brackets.select(F.col("tax_bracket_id").alias("_e_id"), F.col("min_price").alias("_e_lo"),
                            F.col("max_price").alias("_e_hi"))
    on_edge = priced.join(small(edges, brackets), F.col("_e_id") == F.col("exp_bracket_id"))
    at_lo = F.col("base_price") == F.col("_e_lo")
    at_hi = F.col("base_price") == F.col("_e_hi")
    return (on_edge.where(at_lo | at_hi)
            .select("product_code", "base_price",
                    F.col("tax_bracket_id").alias("stored_bracket_id"),
                    F.col("exp_bracket_id").alias("expected_bracket_id"),
                    F.when(at_lo & at_hi, "both").when(at_lo, "min").otherwise("max").alias("edge"),
                    F.col("tax_bracket_id").eqNullSafe(F.col("exp_bracket_id")).alias("matches")))


def expected_pricing(df: DataFrame, brackets: DataFrame) -> DataFrame:
    """Add ``expected_bracket_id``, ``expected_tax`` and ``expected_final``: a
    fresh pricing of the stored price; all NULL when no bracket holds it."""
    priced = with_fresh_pricing(df, brackets, "base_price", "_ex_")
    return priced.withColumns({
        "expected_bracket_id": F.col("_ex_bracket_id"),
        "expected_tax": F.col("_ex_tax_amount"),
        "expected_final": F.col("_ex_final_price"),
        "_ex_matched": F.col("_ex_matched"),
    }).drop("_ex_bracket_id", "_ex_tax_amount", "_ex_final_price")


def is_stale():
    return (_differs(F.col("tax_bracket_id"), F.col("expected_bracket_id"))
            | _differs(F.col("tax_amount"), F.col("expected_tax"))
            | _differs(F.col("final_price"), F.col("expected_final")))


def stale_derived_audit(df: DataFrame, brackets: DataFrame) -> DataFrame:
    """Products whose stored bracket, tax or final price differ from a fresh
    pricing of their stored price, with the reason."""
    ex = expected_pricing(df, brackets)
    reason = (F.when(~F.col("_ex_matched"), "no_bracket")
              .when(_differs(F.col("tax_bracket_id"), F.col("expected_bracket_id")), "bracket")
              .otherwise("amount"))
    return ex.where(is_stale()).select(
        "product_code", "base_price", "tax_bracket_id", "tax_amount", "final_price",
        "expected_bracket_id", "expected_tax", "expected_final", reason.alias("reason"))


def unmatched_price_report(df: DataFrame, brackets: DataFrame) -> DataFrame:
    """Products whose price no bracket holds, with the reason: ``null_price``,
    ``negative``, ``above_top`` (above the largest max_price) or ``gap``."""
    top = brackets.agg(F.max("max_price")).first()[0]
    priced = with_fresh_pricing(df, brackets, "base_price", "_um_")
    p = F.col("base_price")
    reason = (F.when(p.isNull(), "null_price").when(p < 0, "negative")
              .when(p > F.lit(top).cast("decimal(10,2)"), "above_top").otherwise("gap"))
    return (priced.where(~F.col("_um_matched"))
            .select("product_code", "base_price", reason.alias("reason"),
                    "tax_bracket_id", "tax_amount", "final_price"))
