"""Bulk price actions with 200,000 brackets: each price has a bracket of its own."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from bracketry.operators.pricing import apply_price_actions, check_brackets
from conftest import data_dir

BRACKET = "tax_bracket_id int, min_price decimal(10,2), max_price decimal(10,2), tax_rate decimal(5,4)"


def tables(spark):
    return [spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("product", "price_action", "tax_bracket")]


def test_price_actions(spark):
    product, actions, _ = tables(spark)
    cents = (F.col("id") / 100).cast("decimal(10,2)")
    brackets = spark.range(200_000).select(F.col("id").cast("int").alias("tax_bracket_id"), cents.alias("min_price"),
                                           cents.alias("max_price"), F.lit(0.1).cast("decimal(5,4)").alias("tax_rate"))
    got = apply_price_actions(product, check_brackets(brackets), actions)
    one = spark.createDataFrame([(0, D("0.00"), D("1999.99"), D("0.1"))], BRACKET)
    want = apply_price_actions(product, one, actions)
    columns = [c for c in product.columns if c != "tax_bracket_id"]
    assert got.count() == product.count()
    assert got.select(columns).exceptAll(want.select(columns)).isEmpty()
    # Where the last price that had a bracket is still the price, the bracket is the price in cents.
    moved = got.where(F.col("base_price").between(0, 1999.99) & F.col("category").isNotNull()).join(
        product.select("product_code", F.col("base_price").alias("old")), "product_code").where("old != base_price")
    assert moved.count() > 20 and moved.where("tax_bracket_id != cast(base_price * 100 as int)").isEmpty()
