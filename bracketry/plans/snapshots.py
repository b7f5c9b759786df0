"""Comparisons of catalogue snapshots and of the feed against the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators import checks, restore, review
from bracketry.operators.keys import assert_unique_keys
from bracketry.operators.pricing import check_brackets
from bracketry.operators.similar_names import resubmitted
from bracketry.plans.common import Tables, publish_table, run_dir
from bracketry.runtime import materialize
from bracketry.schemas import PRODUCT_FEED
from pyspark.sql import types as T

FEED_QUARANTINE = T.StructType([T.StructField("submission_id", T.LongType(), True),
                                T.StructField("reason", T.StringType(), True)])


def _differs(a, b):
    return ~F.col(a).eqNullSafe(F.col(b))


def feed_vs_catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions whose code exists in the catalogue with other name, category or price."""
    t = Tables(spark, tables_dir)
    feed = t.product_feed.dropDuplicates(["submission_id"]).where(F.col("product_code").isNotNull())
    cat = t.product.select("product_code", F.col("product_name").alias("_c_name"),
                           F.col("category").alias("_c_cat"), F.col("base_price").alias("catalog_price"))
    j = feed.join(cat, "product_code", "inner").select(
        "submission_id", "product_code",
        _differs("product_name", "_c_name").alias("name_differs"),
        _differs("category", "_c_cat").alias("category_differs"),
        _differs("base_price", "catalog_price").alias("price_differs"),
        "catalog_price", F.col("base_price").alias("feed_price"))
    return j.where(F.col("name_differs") | F.col("category_differs") | F.col("price_differs"))


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change records that, replayed on ``before``, give ``after``'s codes, names and prices."""
    b = before.select("product_code", F.lit(True).alias("_b"), F.col("product_name").alias("_bn"),
                      F.col("base_price").alias("_bp"))
    a = after.select("product_code", F.lit(True).alias("_a"), "product_name", "category", "base_price")
    j = b.join(a, "product_code", "full")
    in_b = F.coalesce(F.col("_b"), F.lit(False))
    in_a = F.coalesce(F.col("_a"), F.lit(False))
    name_diff = ~F.col("_bn").eqNullSafe(F.col("product_name"))
    price_diff = ~F.col("_bp").eqNullSafe(F.col("base_price"))
    op = F.when(~in_b, "I").when(~in_a, "D").otherwise("U")
    keep = ~in_b | ~in_a | name_diff | price_diff
    sets_name = F.when(~in_b, True).when(~in_a, False).otherwise(name_diff)
    sets_price = F.when(~in_b, True).when(~in_a, False).otherwise(price_diff)
    return j.where(keep).select(
        "product_code", op.alias("op"), F.lit("user").alias("origin"),
        sets_name.alias("sets_name"), sets_price.alias("sets_price"),
        F.when(sets_name, F.col("product_name")).alias("product_name"),
        F.when(~in_b, F.col("category")).alias("category"),
        F.when(sets_price, F.col("base_price")).alias("base_price"))


def resubmitted_under_new_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-product submissions whose name closely resembles a product the catalogue
    already holds under another code, to stop products being entered twice."""
    t = Tables(spark, tables_dir)
    return resubmitted(t.product_feed, t.product)


def snapshot_to_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records turning the earlier catalogue into the current one."""
    t = Tables(spark, tables_dir)
    return snapshot_changes(t.product_prior, t.product)


def bracket_migration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes per (old stored bracket, new stored bracket) pair, NULL as its own value."""
    t = Tables(spark, tables_dir)
    old = t.product_prior.select("product_code", F.col("tax_bracket_id").alias("old_bracket_id"))
    new = t.product.select("product_code", F.col("tax_bracket_id").alias("new_bracket_id"))
    return (old.join(new, "product_code").groupBy("old_bracket_id", "new_bracket_id")
            .agg(F.count(F.lit(1)).alias("products")))


def before_after_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new values per code between the earlier and the current catalogue."""
    t = Tables(spark, tables_dir)
    return review.before_after_diff(t.product_prior, t.product)


def revert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the earlier prices back through the rule and drop rows created since."""
    t = Tables(spark, tables_dir)
    before, after = t.product_prior, t.product
    assert_unique_keys(before, "product_code", "product_prior")
    assert_unique_keys(after, "product_code", "product")
    brackets = check_brackets(t.tax_bracket)
    return publish_table(review.revert_changes(before, after, brackets), run_dir(spark, "revert_changes"))


def restore_prior_exactly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest writes through the repricing rule that bring every changed product
    back to exactly its earlier row; the restored table is published."""
    t = Tables(spark, tables_dir)
    before, after = t.product_prior, t.product
    assert_unique_keys(before, "product_code", "product_prior")
    assert_unique_keys(after, "product_code", "product")
    writes = materialize(restore.restoring_writes(before, after, check_brackets(t.tax_bracket)))
    publish_table(restore.restored_table(after, writes), run_dir(spark, "restore_prior_exactly"))
    return writes.select("product_code", "writes", "insert_price", "update_price")


def ingest_product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the feed: accepted submissions out, rejected ones to a quarantine with a reason."""
    feed = Tables(spark, tables_dir).product_feed
    accepted, rejected = checks.validate_feed(feed)
    out_dir = run_dir(spark, "ingest_product_feed")
    publish_table(rejected, out_dir, "quarantine", FEED_QUARANTINE)
    return publish_table(accepted, out_dir, "accepted", PRODUCT_FEED)
