"""Writes to the product table, each published as a new complete version.

Every job reads with declared schemas, runs its checks (unique non-NULL codes,
non-overlapping brackets) where the write depends on them, and publishes the
whole next table into a fresh version folder under the shared checkpoint
folder; the returned DataFrame reads that version back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.functions.money import scale_price
from bracketry.functions.text import category_equals, fold_category
from bracketry.operators.keys import assert_unique_keys, latest_submission_per_code
from bracketry.operators.mutations import (changed_rows, delete_where, replace_rows, update_by_key,
                                           update_where)
from bracketry.operators.pricing import (backfill, check_brackets, derive_prices, price_new_rows,
                                         reprice_on_update)
from bracketry.operators.selection import order_by_key, project_pricing
from bracketry.plans.common import Tables, publish_table, run_dir
from bracketry.schemas import MONEY, PRODUCT, PRODUCT_SEED
from bracketry.sources.tables import conform, load_seed, values_source

SEED_COLUMNS = PRODUCT_SEED.fieldNames()


def _checked(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    return t, product, check_brackets(t.tax_bracket)


def category_rise(product: DataFrame, brackets: DataFrame, category: str, factor: Decimal) -> DataFrame:
    """Raise every price of a category (case and trailing spaces folded) by
    ``factor`` and reprice the touched rows, in one scan with no shuffle."""
    return reprice_on_update(product, brackets, category_equals("category", category),
                             {"base_price": scale_price("base_price", factor)})


def reprice_category_rise(spark: SparkSession, tables_dir: str, category: str = "Gelato",
                          factor: Decimal = Decimal("1.20")) -> DataFrame:
    """The whole next product table after a repriced category rise."""
    _, product, brackets = _checked(spark, tables_dir)
    return publish_table(category_rise(product, brackets, category, factor), run_dir(spark, "category_rise"))


def category_rise_listing(spark: SparkSession, tables_dir: str, category: str = "Gelato",
                          factor: Decimal = Decimal("1.20")) -> DataFrame:
    """Apply and publish the repriced category rise, then list the touched rows by code."""
    published = reprice_category_rise(spark, tables_dir, category, factor)
    return order_by_key(project_pricing(published.where(category_equals("category", category))))


def changed_rows_category_rise(spark: SparkSession, tables_dir: str, category: str = "Gelato",
                               factor: Decimal = Decimal("1.20")) -> DataFrame:
    """New images of the rows a category rise touches, before repricing."""
    p = Tables(spark, tables_dir).product
    return changed_rows(p, category_equals("category", category), {"base_price": scale_price("base_price", factor)})


def category_rise_unpriced(spark: SparkSession, tables_dir: str, category: str = "Gelato",
                           factor: Decimal = Decimal("1.20")) -> DataFrame:
    """The category rise as a write made while the rule is off: no repricing."""
    p = Tables(spark, tables_dir).product
    return update_where(p, category_equals("category", category), {"base_price": scale_price("base_price", factor)})


def update_price_by_key(spark: SparkSession, tables_dir: str, code: str = "PR-0000000001",
                        price: Decimal = Decimal("7.50")) -> DataFrame:
    """Set one product's price by exact code and reprice it (even if unchanged)."""
    _, product, brackets = _checked(spark, tables_dir)
    out = reprice_on_update(product, brackets, F.col("product_code") == F.lit(code),
                            {"base_price": F.lit(price).cast(MONEY)})
    return publish_table(out, run_dir(spark, "update_price_by_key"))


def set_price_unpriced(spark: SparkSession, tables_dir: str, code: str = "PR-0000000010",
                       price: Decimal = Decimal("7.50")) -> DataFrame:
    """Assign one product's price without repricing; the stored columns keep their values."""
    p = Tables(spark, tables_dir).product
    return update_by_key(p, "product_code", code, {"base_price": F.lit(price).cast(MONEY)})


def insert_literal_product(spark: SparkSession, tables_dir: str, code: str = "PR-0099999999",
                           name: str = "Salted Caramel Swirl", category: str = "Specialty",
                           price: Decimal = Decimal("6.00")) -> DataFrame:
    """Remove any row with the code, then insert the literal row priced on insert."""
    _, product, brackets = _checked(spark, tables_dir)
    row = values_source(spark, [(code, name, category, price)], PRODUCT_SEED)
    return replace_rows(product, price_new_rows(row, brackets, PRODUCT), "product_code")


def _winners(t: Tables) -> DataFrame:
    return latest_submission_per_code(t.product_feed).select(*SEED_COLUMNS)


def replace_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the winning feed submissions by whole-row replacement, priced on insert."""
    t, product, brackets = _checked(spark, tables_dir)
    rows = price_new_rows(_winners(t), brackets, PRODUCT)
    return publish_table(replace_rows(product, rows, "product_code"), run_dir(spark, "replace_products"))


def insert_products_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert winning submissions whose codes are new, priced on insert."""
    t, product, brackets = _checked(spark, tables_dir)
    new = _winners(t).join(product.select("product_code"), "product_code", "left_anti")
    out = product.unionByName(price_new_rows(new, brackets, PRODUCT))
    return publish_table(out, run_dir(spark, "insert_products_priced"))


def append_products_unpriced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append winning submissions with new codes, derived columns left NULL."""
    t = Tables(spark, tables_dir)
    product = t.product
    new = _winners(t).join(product.select("product_code"), "product_code", "left_anti")
    return product.unionByName(conform(new, PRODUCT))


def load_product_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first catalogue version, loaded from the feed without pricing anything."""
    t = Tables(spark, tables_dir)
    return publish_table(load_seed(_winners(t)), run_dir(spark, "load_product_seed"))


def upsert_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge winning submissions: existing codes updated in place and repriced
    (no bracket keeps the stored values), new codes inserted and priced."""
    t, product, brackets = _checked(spark, tables_dir)
    win = _winners(t).select("product_code", *[F.col(c).alias(f"_new_{c}") for c in SEED_COLUMNS[1:]],
                             F.lit(True).alias("_sub"))
    submitted = F.coalesce(F.col("_sub"), F.lit(False))
    merged = product.join(win, "product_code", "full").withColumns(
        {c: F.when(submitted, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in SEED_COLUMNS[1:]})
    out = derive_prices(merged, brackets, touched=submitted)
    return publish_table(out, run_dir(spark, "upsert_product_feed"))


def backfill_all_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprice every row at its stored price against the current brackets."""
    _, product, brackets = _checked(spark, tables_dir)
    return publish_table(backfill(product, brackets), run_dir(spark, "backfill_all_prices"))


def delete_products_in_bracket(spark: SparkSession, tables_dir: str, bracket_id: int = 3) -> DataFrame:
    """Delete products whose stored bracket is ``bracket_id``; NULL brackets stay."""
    p = Tables(spark, tables_dir).product
    return delete_where(p, F.col("tax_bracket_id") == F.lit(bracket_id))


def publish_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the product table as a new immutable version and read it back."""
    return publish_table(Tables(spark, tables_dir).product, run_dir(spark, "publish_product_version"))


def unify_category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every category the spelling most of its products carry (case and
    trailing spaces folded, ties to the first in binary order), without repricing."""
    product = Tables(spark, tables_dir).product
    counts = (product.where("category is not null")
              .groupBy(fold_category("category").alias("_key"), F.rtrim("category").alias("_spelling"))
              .agg(F.count(F.lit(1)).alias("_n")))
    chosen = counts.groupBy("_key").agg(F.min_by("_spelling", F.struct(-F.col("_n"), "_spelling")).alias("_spelling"))
    unified = (product.join(chosen, fold_category("category") == F.col("_key"), "left")
               .withColumn("category", F.col("_spelling")))
    return publish_table(unified, run_dir(spark, "unify_category_spellings"))
