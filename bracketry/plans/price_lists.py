"""Price lists and bulk price actions: checks, previews and repriced applies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.functions.money import to_money
from bracketry.functions.text import fold_category
from bracketry.operators.keys import assert_unique_keys
from bracketry.operators.pricing import (apply_price_actions as _apply_actions, apply_price_lists,
                                         assign_prices_unpriced, check_brackets, conflicting_lines,
                                         derive_prices, list_code_prices, sum_money,
                                         with_fresh_pricing)
from bracketry.operators.selection import missing_by_key
from bracketry.operators.submissions import apply_submissions
from bracketry.plans.common import Tables, publish_table, run_dir
from bracketry.schemas import PRICE_LIST

QUARANTINE_LINES = T.StructType(PRICE_LIST.fields + [T.StructField("reason", T.StringType(), True)])


def price_list_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed in one list with two or more different cent prices."""
    lines = Tables(spark, tables_dir).price_list.where(F.col("product_code").isNotNull())
    price = to_money("base_price")
    return (lines.groupBy("list_id", "product_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(price).alias("distinct_prices"),
                 F.min(price).alias("min_price"), F.max(price).alias("max_price"))
            .where(F.col("distinct_prices") >= 2))


def price_list_update_unpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each product the price of its last usable list line, without repricing."""
    t = Tables(spark, tables_dir)
    return assign_prices_unpriced(t.product, t.price_list)


def apply_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all price lists in list order with repricing; conflicting lines
    go to a quarantine table; the result is published as a new version."""
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    brackets = check_brackets(t.tax_bracket)
    out_dir = run_dir(spark, "apply_price_list")
    publish_table(conflicting_lines(t.price_list), out_dir, "quarantine", QUARANTINE_LINES)
    return publish_table(apply_price_lists(product, brackets, t.price_list), out_dir)


def price_list_vs_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list line beside its product's current price and the cent price it would store."""
    t = Tables(spark, tables_dir)
    cur = t.product.select("product_code", F.col("base_price").alias("current_price"))
    stored = to_money("proposed_price")
    return (t.price_list.join(cur, "product_code", "inner")
            .select("list_id", "line_no", "product_code", "current_price",
                    F.col("base_price").alias("proposed_price"))
            .withColumn("stored_price", stored)
            .withColumn("differs", ~F.col("stored_price").eqNullSafe(F.col("current_price"))))


def price_list_known_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct list codes that exist in the catalogue.  Catalogue codes are
    unique, so a semi join from the product side is already distinct."""
    t = Tables(spark, tables_dir)
    return t.product.select("product_code").join(
        t.price_list.select("product_code"), "product_code", "left_semi")


def price_list_unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List lines whose code is NULL or unknown to the catalogue."""
    t = Tables(spark, tables_dir)
    lines = t.price_list.select("list_id", "line_no", "product_code", "base_price")
    return missing_by_key(lines, t.product, "product_code").select(*lines.columns)


def price_coercion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose submitted price falls in another bracket (or none) than its cent-rounded price."""
    t = Tables(spark, tables_dir)
    brackets = check_brackets(t.tax_bracket)
    lines = t.price_list.where(F.col("base_price").isNotNull()).withColumn("stored_price", to_money("base_price"))
    raw = with_fresh_pricing(lines, brackets, "base_price", "r_")
    both = with_fresh_pricing(raw, brackets, "stored_price", "s_")
    return (both.where(~F.col("r_bracket_id").eqNullSafe(F.col("s_bracket_id")))
            .select("list_id", "line_no", "product_code", "base_price", "stored_price",
                    F.col("r_bracket_id").alias("raw_bracket_id"), F.col("s_bracket_id").alias("stored_bracket_id")))


def price_change_round_trip(spark: SparkSession, tables_dir: str, list_id: int = 1) -> DataFrame:
    """Apply one price list with repricing, then restore the earlier prices with
    repricing; one row per touched code with each stage's price, bracket and final price."""
    t = Tables(spark, tables_dir)
    product = t.product
    brackets = check_brackets(t.tax_bracket)
    lines = t.price_list.where(F.col("list_id") == F.lit(list_id))
    usable = (list_code_prices(lines).where(~F.col("conflict"))
              .select("product_code", F.col("price").alias("_list_price")))
    stage0 = product.join(usable, "product_code", "inner").withColumns({
        "before_price": F.col("base_price"), "before_bracket_id": F.col("tax_bracket_id"),
        "before_final_price": F.col("final_price")})
    stage1 = derive_prices(stage0.withColumn("base_price", F.col("_list_price")), brackets).withColumns({
        "after_price": F.col("base_price"), "after_bracket_id": F.col("tax_bracket_id"),
        "after_final_price": F.col("final_price")})
    stage2 = derive_prices(stage1.withColumn("base_price", F.col("before_price")), brackets)
    return stage2.select(
        "product_code", "before_price", "before_bracket_id", "before_final_price",
        "after_price", "after_bracket_id", "after_final_price",
        F.col("base_price").alias("restored_price"), F.col("tax_bracket_id").alias("restored_bracket_id"),
        F.col("final_price").alias("restored_final_price"))


def apply_price_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every bulk price action in order of issue, repricing touched rows."""
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    brackets = check_brackets(t.tax_bracket)
    return publish_table(_apply_actions(product, brackets, t.price_action), run_dir(spark, "apply_price_actions"))


def apply_all_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue brought up to date with every new product, price list and bulk
    action in order of issue, each written row repriced.  Conflicting list lines
    go to a quarantine table; the result is published as a new version."""
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    brackets = check_brackets(t.tax_bracket)
    out_dir = run_dir(spark, "apply_all_submissions")
    publish_table(conflicting_lines(t.price_list), out_dir, "quarantine", QUARANTINE_LINES)
    return publish_table(apply_submissions(product, t.product_feed, t.price_list, t.price_action, brackets), out_dir)


def price_action_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each price action would do alone to the current catalogue.

    An action treats products of equal price and stored values alike, so these
    are counted first; the actions then meet one row per such group.
    """
    t = Tables(spark, tables_dir)
    brackets = check_brackets(t.tax_bracket)
    actions = t.price_action
    acts = (actions.where(F.col("category").isNotNull() & F.col("factor").isNotNull())
            .select("action_id", "factor", fold_category("category").alias("_key")))
    alike = (t.product.where("category is not null")
             .groupBy(fold_category("category").alias("_key"), "base_price", "tax_bracket_id", "final_price")
             .agg(F.count(F.lit(1)).alias("_n")))
    touched = alike.join(acts, "_key").withColumn("_new_price", to_money(F.col("base_price") * F.col("factor")))
    priced = with_fresh_pricing(touched, brackets, "_new_price", "n_")
    new_final = F.when(F.col("n_matched"), F.col("n_final_price")).otherwise(F.col("final_price"))
    new_bracket = F.when(F.col("n_matched"), F.col("n_bracket_id")).otherwise(F.col("tax_bracket_id"))
    n = F.col("_n").cast("decimal(18,0)")
    per_action = priced.groupBy("action_id").agg(
        F.sum("_n").alias("touched"),
        sum_money(F.col("final_price") * n).alias("final_before"),
        sum_money(new_final * n).alias("final_after"),
        F.sum(F.when(~new_bracket.eqNullSafe(F.col("tax_bracket_id")), F.col("_n")).otherwise(0)).alias("bracket_moves"))
    zero = F.lit(0).cast("decimal(20,2)")
    return (actions.select("action_id").join(per_action, "action_id", "left")
            .select("action_id", F.coalesce("touched", F.lit(0)).cast("bigint").alias("touched"),
                    F.coalesce("final_before", zero).alias("final_before"),
                    F.coalesce("final_after", zero).alias("final_after"),
                    F.coalesce("bracket_moves", F.lit(0)).cast("bigint").alias("bracket_moves")))


def price_list_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each price list would do on its own to the current catalogue: usable
    lines applied (rows touched), bracket moves, and final-price totals of the
    touched rows before and after repricing."""
    t = Tables(spark, tables_dir)
    brackets = check_brackets(t.tax_bracket)
    usable = (list_code_prices(t.price_list).where(~F.col("conflict"))
              .select("list_id", "product_code", F.col("price").alias("_new_price")))
    touched = t.product.join(usable, "product_code", "inner")
    priced = with_fresh_pricing(touched, brackets, "_new_price", "n_")
    new_final = F.when(F.col("n_matched"), F.col("n_final_price")).otherwise(F.col("final_price"))
    new_bracket = F.when(F.col("n_matched"), F.col("n_bracket_id")).otherwise(F.col("tax_bracket_id"))
    return priced.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("touched"),
        F.sum((~new_bracket.eqNullSafe(F.col("tax_bracket_id"))).cast("bigint")).alias("bracket_moves"),
        sum_money("final_price").alias("final_before"),
        sum_money(new_final).alias("final_after"))
