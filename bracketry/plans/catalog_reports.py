"""Read-only reports over the product catalogue and the bracket table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketry.functions.money import final_price, scale_price, tax_amount
from bracketry.functions.text import fold_category
from bracketry.operators import checks, review
from bracketry.operators.price_rise import rise_to_reach
from bracketry.operators.pricing import check_brackets, sum_money, with_fresh_pricing
from bracketry.operators.ranges import range_join
from bracketry.operators.rates import explained_rates
from bracketry.operators.selection import filter_by_category, lookup_by_key, order_by_key, project_pricing
from bracketry.operators.suggest import suggest_brackets
from bracketry.plans.common import Tables
from bracketry.schemas import RATE


def bracket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products per bracket under a fresh pricing of every current price, with
    tax and final-price totals, plus one group (NULL id) for unmatched prices."""
    t = Tables(spark, tables_dir)
    brackets = check_brackets(t.tax_bracket)
    priced = with_fresh_pricing(t.product, brackets, "base_price", "f_")
    return (priced.groupBy(F.when(F.col("f_matched"), F.col("f_bracket_id")).alias("tax_bracket_id"))
            .agg(F.count(F.lit(1)).alias("products"),
                 sum_money("f_tax_amount").alias("tax_total"),
                 sum_money("f_final_price").alias("final_total"),
                 F.min("base_price").alias("min_base_price"),
                 F.max("base_price").alias("max_base_price")))


def category_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and stored-tax summary per category, folding case and trailing spaces."""
    p = Tables(spark, tables_dir).product
    return (p.groupBy(fold_category("category").alias("category_key"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count("final_price").alias("priced"),
                 F.min("base_price").alias("min_price"),
                 F.max("base_price").alias("max_price"),
                 F.avg("base_price").cast("double").alias("avg_price"),
                 sum_money("tax_amount").alias("tax_total"),
                 sum_money("final_price").alias("final_total"),
                 F.countDistinct("category").alias("spellings")))


QUANTILES = {"p25": 25, "p50": 50, "p75": 75, "p90": 90}


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, quantiles: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles (smallest value with at least q% of the
    group's values at or below it) per group.

    Values are first counted per (group, value) -- a partial aggregate -- so the
    ordered window runs over distinct values only, which stay few however many
    rows a popular group holds.  Percent thresholds are compared in integers.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group)
    cum = counts.withColumn("_cum", F.sum("_n").over(w_cum)).withColumn("_total", F.sum("_n").over(w_all))
    return cum.groupBy(group).agg(
        F.max("_total").alias("priced"),
        *[F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * q, F.col(value))).alias(name)
          for name, q in quantiles.items()])


def price_percentiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and 90th percentile of base price per category key."""
    p = Tables(spark, tables_dir).product.select(fold_category("category").alias("category_key"), "base_price")
    return nearest_rank_percentiles(p, "category_key", "base_price", QUANTILES)


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category spellings, in product and price_action, that fold to a key
    having two or more distinct spellings across both tables."""
    t = Tables(spark, tables_dir)

    def spellings(df, name):
        return (df.where(F.col("category").isNotNull()).groupBy("category")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), F.col("category").alias("spelling"), "row_count"))

    both = spellings(t.product, "product").unionByName(spellings(t.price_action, "price_action"))
    keyed = both.withColumn("category_key", fold_category("spelling"))
    variants = F.size(F.collect_set("spelling").over(Window.partitionBy("category_key")))
    return (keyed.withColumn("_variants", variants).where(F.col("_variants") >= 2)
            .select("category_key", "table_name", "spelling", "row_count"))


def tax_rate_what_if(spark: SparkSession, tables_dir: str, rate_step: Decimal = Decimal("0.0050")) -> DataFrame:
    """Tax totals per bracket under the current rates and under rates raised by
    ``rate_step`` (NULL rates stay NULL), pricing every current price afresh."""
    t = Tables(spark, tables_dir)
    brackets = check_brackets(t.tax_bracket)
    priced = with_fresh_pricing(t.product, brackets, "base_price", "f_", keep_rate=True).where("f_matched")
    proposed = (F.col("f_tax_rate") + F.lit(rate_step)).cast(RATE)
    return (priced.withColumn("_proposed", proposed)
            .groupBy(F.col("f_bracket_id").alias("tax_bracket_id"))
            .agg(F.first("f_tax_rate").alias("current_rate"),
                 F.first("_proposed").alias("proposed_rate"),
                 F.count(F.lit(1)).alias("products"),
                 sum_money(tax_amount("base_price", F.col("f_tax_rate"))).alias("current_tax_total"),
                 sum_money(tax_amount("base_price", F.col("_proposed"))).alias("proposed_tax_total"))
            .withColumn("delta", (F.col("proposed_tax_total") - F.col("current_tax_total")).cast("decimal(20,2)")))


def pricing_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six pricing columns of every product, exactly as stored."""
    return project_pricing(Tables(spark, tables_dir).product)


def lookup_product(spark: SparkSession, tables_dir: str, code: str = "PR-0000000010") -> DataFrame:
    """Pricing columns of one product by exact code; empty when absent."""
    return project_pricing(lookup_by_key(Tables(spark, tables_dir).product, "product_code", code))


def products_in_category(spark: SparkSession, tables_dir: str, category: str = "gelato ") -> DataFrame:
    """All product rows of a category, ignoring case and trailing spaces."""
    p = Tables(spark, tables_dir).product
    return filter_by_category(p, category)


def category_listing_sorted(spark: SparkSession, tables_dir: str, category: str = "Gelato") -> DataFrame:
    """One category's pricing columns as stored, sorted by code."""
    p = Tables(spark, tables_dir).product
    return order_by_key(project_pricing(filter_by_category(p, category)))


def tax_and_final_at_rate(spark: SparkSession, tables_dir: str, rate: Decimal = Decimal("0.0750")) -> DataFrame:
    """Tax and final price of every product's price at one rate, exact decimals."""
    p = Tables(spark, tables_dir).product
    r = F.lit(rate).cast(RATE)
    return p.select("product_code", "base_price", tax_amount("base_price", r).alias("tax_at_rate"),
                    final_price("base_price", r).alias("final_at_rate"))


def scaled_prices(spark: SparkSession, tables_dir: str, factor: Decimal = Decimal("1.20")) -> DataFrame:
    """Every base price times ``factor``, stored as cents."""
    p = Tables(spark, tables_dir).product
    return p.select("product_code", "base_price", scale_price("base_price", factor).alias("scaled_price"))


def bracket_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner range join of each product's price to the bracket(s) holding it."""
    t = Tables(spark, tables_dir)
    b = t.tax_bracket.select(F.col("tax_bracket_id").alias("_bid"), "min_price", "max_price", "tax_rate")
    joined = range_join(t.product.select("product_code", "base_price"), b, F.col("base_price"),
                        "min_price", "max_price", "inner")
    return joined.select("product_code", "base_price", F.col("_bid").alias("tax_bracket_id"),
                         "min_price", "max_price", "tax_rate")


def near_edge_products(spark: SparkSession, tables_dir: str, factor: Decimal = Decimal("1.05")) -> DataFrame:
    """Products a percentage rise would move into another bracket or out of all."""
    t = Tables(spark, tables_dir)
    brackets = check_brackets(t.tax_bracket)
    p = t.product.where(F.col("base_price").isNotNull()).select(
        "product_code", "base_price", scale_price("base_price", factor).alias("new_price"))
    cur = with_fresh_pricing(p, brackets, "base_price", "c_")
    both = with_fresh_pricing(cur, brackets, "new_price", "n_")
    return (both.where(~F.col("c_bracket_id").eqNullSafe(F.col("n_bracket_id")))
            .select("product_code", "base_price", "new_price",
                    F.col("c_bracket_id").alias("current_bracket_id"), F.col("n_bracket_id").alias("new_bracket_id")))


def boundary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced on a bracket edge, with stored and expected bracket."""
    t = Tables(spark, tables_dir)
    return review.boundary_check(t.product, check_brackets(t.tax_bracket))


def stale_derived_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose stored derived columns differ from a fresh pricing."""
    t = Tables(spark, tables_dir)
    return review.stale_derived_audit(t.product, check_brackets(t.tax_bracket))


def unmatched_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose price no bracket holds, with the reason."""
    t = Tables(spark, tables_dir)
    return review.unmatched_price_report(t.product, t.tax_bracket)


def validate_tax_brackets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the bracket table: overlaps, NULL or reversed bounds, NULL
    rates and uncovered cent ranges."""
    return checks.bracket_problems(Tables(spark, tables_dir).tax_bracket)


def validate_product_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each data rule of the product table."""
    t = Tables(spark, tables_dir)
    return checks.product_rule_counts(t.product, t.tax_bracket)


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows sharing a code (within a list for price lists) or with a
    NULL code, with their row count and number of distinct whole rows."""
    t = Tables(spark, tables_dir)

    def groups(df, name, by_list):
        keys = (["list_id"] if by_list else []) + ["product_code"]
        whole = F.struct(*[F.col(c) for c in df.columns])
        agg = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                    F.countDistinct(whole).alias("distinct_rows"))
               .where((F.col("row_count") > 1) | F.col("product_code").isNull()))
        list_id = F.col("list_id") if by_list else F.lit(None).cast("bigint")
        return agg.select(F.lit(name).alias("table_name"), list_id.alias("list_id"), "product_code",
                          "row_count", "distinct_rows")

    return (groups(t.product, "product", False)
            .unionByName(groups(t.product_prior, "product_prior", False))
            .unionByName(groups(t.product_feed, "product_feed", False))
            .unionByName(groups(t.price_list, "price_list", True)))



def backfill_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a backfill would change, before running it: per (stored bracket,
    bracket after backfill), the rows whose stored values would change and
    their final-price totals now and after.  Rows no bracket holds keep their
    values under a backfill, so they never appear."""
    t = Tables(spark, tables_dir)
    ex = review.expected_pricing(t.product, check_brackets(t.tax_bracket)).where(F.col("_ex_matched"))
    changes = ex.where(review.is_stale())
    return (changes.groupBy(F.col("tax_bracket_id").alias("stored_bracket_id"),
                            F.col("expected_bracket_id").alias("new_bracket_id"))
            .agg(F.count(F.lit(1)).alias("rows_changed"),
                 sum_money("final_price").alias("final_before"),
                 sum_money("expected_final").alias("final_after")))


def rise_to_reach_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest price rise in each category that lifts its total of final
    prices by five percent, with every product repriced."""
    t = Tables(spark, tables_dir)
    return rise_to_reach(t.product, check_brackets(t.tax_bracket))


def recover_tax_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bracket's tax rate recovered from the prices and tax amounts stored in
    the catalogue, beside the listed one."""
    t = Tables(spark, tables_dir)
    return explained_rates(t.product).join(
        t.tax_bracket.select("tax_bracket_id", F.col("tax_rate").alias("listed_rate")), "tax_bracket_id", "left")


def suggest_price_brackets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six price brackets that fit the catalogue's actual prices best, as a starting
    point for redrawing the tax brackets."""
    return suggest_brackets(Tables(spark, tables_dir).product)
