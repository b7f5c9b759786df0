"""All kinds of submissions applied to the catalogue in the order they were issued.

New products, price lists and bulk price actions act on one another: an action
multiplies the price that an earlier list gave, and a list reaches a product
only once the product exists.  Still no product needs its whole history in one
place.  The actions, a short list kept by hand, cut time into periods.  Within a
period only two list prices of a product can matter: the last one, and the last
one that some bracket held.  An aggregate finds both before anything is put in
order, so a product named in every list costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.functions.money import to_money
from bracketry.functions.text import fold_category
from bracketry.operators.pricing import (WRITES, apply_writes, category_steps, list_code_prices, order_of,
                                         price_new_rows, with_fresh_pricing)

KEY = "product_code"
FEED, LIST, ACTION = 0, 1, 2  # which goes first at the same time


def new_products(product: DataFrame, feed: DataFrame, brackets: DataFrame) -> DataFrame:
    """The first submission of every code the catalogue lacks, priced on insert;
    ``_since`` is its place among all writes."""
    row = F.struct("product_name", "category", to_money("base_price").alias("base_price"))
    first = (feed.where(F.col(KEY).isNotNull()).join(product, KEY, "left_anti")
             .withColumn("_since", order_of("submitted_at", FEED, "submission_id"))
             .groupBy(KEY).agg(F.min_by(row, "_since").alias("_row"), F.min("_since").alias("_since")))
    schema = T.StructType([*product.schema.fields, first.schema["_since"]])
    return price_new_rows(first.select(KEY, "_row.*", "_since"), brackets, schema)


def list_writes(lines: DataFrame, actions: DataFrame, brackets: DataFrame) -> DataFrame:
    """Per code, the list prices that can matter (see module docstring), as ``_sets``."""
    issued = [r[0] for r in actions.where("issued_at is not null").select(F.unix_micros("issued_at")).collect()]
    times = F.array(*[F.lit(t) for t in issued]).cast("array<bigint>")
    lists = (lines.groupBy("list_id").agg(F.min("submitted_at").alias("_sent"))
             .select("list_id", order_of("_sent", LIST, "list_id").alias("at"))
             .withColumn("_period", F.size(F.filter(times, lambda t: t < F.col("at.time")))))
    write = F.struct("at", "price", F.lit(None).cast("decimal(6,4)").alias("factor"))
    prices = with_fresh_pricing(list_code_prices(lines).where("not conflict"), brackets, "price", "_b_")
    return (prices.join(lists, "list_id")
            .groupBy(KEY, "_period").agg(F.max_by(write, "at").alias("_last"),
                                         F.max_by(write, F.when(F.col("_b_matched"), F.col("at"))).alias("_held"))
            .groupBy(KEY).agg(F.flatten(F.collect_list(F.array_distinct(F.array_compact(F.array("_last", "_held")))))
                              .cast(WRITES).alias("_sets")))


def apply_submissions(product: DataFrame, feed: DataFrame, lines: DataFrame, actions: DataFrame,
                      brackets: DataFrame) -> DataFrame:
    """The catalogue after all new products, price lists and bulk actions.

    Writes apply by time: feed rows and lists when submitted (a list with its
    earliest line), actions when issued; at one time feed rows go first, then
    lists, then actions, each by id.  A feed row inserts a code that is not there
    yet.  A list sets the prices of its codes, but leaves out codes that are
    missing or that it gives two different prices.  An action multiplies the
    prices of its category.  Every written row is repriced.

    ``product`` has unique codes; brackets must not overlap.
    """
    since = new_products(product, feed, brackets)
    rows = product.unionByName(since, allowMissingColumns=True)
    steps = category_steps(actions, order_of("issued_at", ACTION, "action_id"))
    joined = (rows.join(steps, fold_category("category") == F.col("_key"), "left")
              .join(list_writes(lines, actions, brackets), KEY, "left"))
    none = F.array().cast(WRITES)
    writes = F.array_sort(F.concat(F.coalesce("_steps", none), F.coalesce("_sets", none)))
    later = F.filter(writes, lambda w: F.col("_since").isNull() | (w["at"] > F.col("_since")))
    return apply_writes(joined, brackets, later).select(*product.columns)
