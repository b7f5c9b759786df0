"""The smallest price rise that lifts a category's total to a goal, with every product repriced.

A total can fall as prices rise, where products leave a bracket, so the search
cannot halve its way to the answer.  It tries every factor from the lowest, for all
categories at once, on a histogram of their prices: as many rows as a category has
different prices, not products.  Each round tries twice as many factors as the one
before, and only for categories still short of their goal.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.money import scale_price
from bracketry.functions.text import fold_category
from bracketry.operators.pricing import sum_money, with_fresh_pricing
from bracketry.runtime import materialize
from bracketry.schemas import FACTOR, TOTAL

KEY = "category_key"
UNIT = 10_000  # factors have four decimals
FIRST_ROUND = 256


def _totals(prices: DataFrame, brackets: DataFrame, first: int, last: int) -> DataFrame:
    """The final-price total of each category at every factor from first to last, in ten-thousandths."""
    tried = prices.withColumn("step", F.explode(F.sequence(F.lit(first), F.lit(last))))
    factor = (F.col("step") / F.lit(UNIT)).cast(FACTOR)
    priced = with_fresh_pricing(tried.withColumn("_price", scale_price("base_price", factor)), brackets, "_price", "_t_")
    total = F.when(F.col("_t_matched"), F.col("_t_final_price") * F.col("products")).otherwise(F.col("stored"))
    return priced.groupBy(KEY, "step").agg(sum_money(total).alias("total"))


def rise_to_reach(product: DataFrame, brackets: DataFrame, goal: Decimal = Decimal("1.05"),
                  most: Decimal = Decimal("2.0000")) -> DataFrame:
    """Per category: the lowest factor from 1 to ``most`` at which the total of final prices is ``goal`` times today's.

    Categories fold case and trailing spaces; products without one are left out.
    ``total_now`` is the total when every product is repriced at its own price;
    unmatched prices keep the stored final price.  ``rise_factor`` and
    ``total_after`` are NULL where no factor reaches the goal.
    """
    prices = materialize(product.where("category is not null").groupBy(fold_category("category").alias(KEY), "base_price")
                         .agg(F.count(F.lit(1)).alias("products"), sum_money("final_price").alias("stored")))
    today = _totals(prices, brackets, UNIT, UNIT).select(KEY, F.col("total").alias("total_now"))
    today = materialize(today.join(prices.groupBy(KEY).agg(F.sum("products").alias("products")), KEY))
    open_, found, first, end = today, [], UNIT, int(most * UNIT)
    while first <= end and not open_.isEmpty():
        last = min(first + (FIRST_ROUND << len(found)) - 1, end)
        totals = _totals(prices.join(open_.select(KEY), KEY, "left_semi"), brackets, first, last).join(open_, KEY)
        reached = totals.where(F.col("total") >= F.col("total_now") * F.lit(goal)).groupBy(KEY).agg(
            F.min(F.struct("step", "total")).alias("hit"))
        found.append(materialize(reached))
        open_ = materialize(open_.join(found[-1], KEY, "left_anti"))
        first = last + 1
    if not found:
        return today.select(KEY, "products", "total_now", F.lit(None).cast(FACTOR).alias("rise_factor"),
                            F.lit(None).cast(TOTAL).alias("total_after"))
    return today.join(reduce(DataFrame.unionByName, found), KEY, "left").select(
        KEY, "products", "total_now", (F.col("hit.step") / F.lit(UNIT)).cast(FACTOR).alias("rise_factor"),
        F.col("hit.total").alias("total_after"))
