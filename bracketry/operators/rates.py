"""Tax rates recovered from prices and the tax amounts stored beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.schemas import RATE

UNIT = 10_000  # rates have four decimals


def explained_rates(product: DataFrame) -> DataFrame:
    """Per stored bracket: how many products it has, the most that any one rate explains, and the lowest and highest such rate.

    A rate from 0 to 1 explains a product if price times rate, rounded to cents,
    is its tax amount.  The rates that do so form one interval, so no rate has to
    be tried: products are added where their interval begins and taken away
    behind its end, and a running sum over at most 10,001 rates counts them.
    """
    rows = product.where("tax_bracket_id is not null and base_price is not null and tax_amount is not null")
    sign = F.when(F.col("base_price") < 0, -1).otherwise(1)
    cents, tax = ((F.col(c) * 100 * sign).cast("long") for c in ("base_price", "tax_amount"))
    rows = rows.groupBy("tax_bracket_id", cents.alias("cents"), tax.alias("tax")).agg(F.count(F.lit(1)).alias("products"))

    def first_rate(half_cents):
        """The lowest rate at which the tax comes to so many half cents."""
        return F.ceil((half_cents * F.lit(UNIT)).cast("decimal(20,0)") / (F.col("cents") * 2)).cast("long")

    free = F.col("cents") == 0  # any rate explains a tax of nothing
    begin = F.when(free, 0).otherwise(F.greatest(first_rate(F.col("tax") * 2 - 1), F.lit(0)))
    end = F.when(free & (F.col("tax") != 0), 0).when(free, UNIT + 1).otherwise(
        F.least(first_rate(F.col("tax") * 2 + 1), F.lit(UNIT + 1)))
    spans = rows.withColumns({"begin": begin, "end": end}).withColumn("counts", F.col("begin") < F.col("end"))
    steps = F.array(F.struct(F.col("begin").alias("rate"), F.col("products").alias("change")),
                    F.struct(F.col("end").alias("rate"), (-F.col("products")).alias("change")))
    by_rate = (spans.where("counts").select("tax_bracket_id", F.inline(steps)).groupBy("tax_bracket_id", "rate")
               .agg(F.sum("change").alias("change")))
    upward = Window.partitionBy("tax_bracket_id").orderBy("rate")
    levels = by_rate.select("tax_bracket_id", "rate", (F.lead("rate").over(upward) - 1).alias("last"),
                            F.sum("change").over(upward).alias("explained"))
    best = levels.groupBy("tax_bracket_id").agg(F.max("explained").alias("explained"))
    ends = (levels.join(best, ["tax_bracket_id", "explained"]).where("explained > 0").groupBy("tax_bracket_id")
            .agg(F.first("explained").alias("explained"), F.min("rate").alias("lowest"), F.max("last").alias("highest")))
    return (rows.groupBy("tax_bracket_id").agg(F.sum("products").alias("products")).join(ends, "tax_bracket_id", "left")
            .select("tax_bracket_id", "products", F.coalesce("explained", F.lit(0)).alias("explained"),
                    *[(F.col(c) / F.lit(UNIT)).cast(RATE).alias(f"{c}_rate") for c in ("lowest", "highest")]))
