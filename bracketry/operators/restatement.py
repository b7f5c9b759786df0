"""Month-end totals as first reported and as they stand once late records are in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.time import utc_day
from bracketry.operators.pricing import sum_money
from bracketry.operators.replay import final_prices_over_time
from bracketry.runtime import materialize
from bracketry.schemas import TOTAL

KEY = "product_code"


def month_ends(product: DataFrame, log: DataFrame, brackets: DataFrame) -> DataFrame:
    """Per month in which records were made: the catalogue's final-price total at its end, as known then and as known now.

    A record belongs to every month end after it was made, and was known at those
    after it landed.  What was known then is replayed only for products with late
    records.
    """
    def month(time: str):
        return F.trunc(utc_day(time), "month")

    records = log.withColumns({"_made": month("changed_at"), "_landed": month("received_at")})
    records = records.withColumn("_known", F.greatest("_made", "_landed"))
    months = sorted(r[0] for r in records.select("_made").distinct().collect())  # twelve a year
    ends = F.array(*[F.lit(m) for m in months]).cast("array<date>")

    def ends_between(start: str, end: str):
        return F.explode(F.filter(ends, lambda m: (m >= F.col(start)) & (F.col(end).isNull() | (m < F.col(end))))).alias("month")

    def prices(base: DataFrame, records: DataFrame, time: str) -> DataFrame:
        """(month, product_code, final_price) of every product there is at a month's end."""
        spans = final_prices_over_time(base, records, brackets, time, F.lit(min(months, default=None)).cast("date"))
        return spans.where("live").select(KEY, "final_price", ends_between("period", "until"))

    late = materialize(records.where("_landed > _made").dropDuplicates(["seq"]).select(KEY, "_made", "_landed"))
    touched = late.select(KEY).distinct()
    some = product.join(touched, KEY, "left_semi"), records.join(touched, KEY, "left_semi")
    now, then = (prices(*some, time).select(KEY, "month", F.struct("final_price").alias(name))
                 for name, time in (("now", "_made"), ("then", "_known")))
    moved = now.join(then, [KEY, "month"], "full").where(~F.col("now").eqNullSafe(F.col("then")))

    totals = prices(product, records, "_made").groupBy("month").agg(sum_money("final_price").alias("restated_total"))
    changes = moved.groupBy("month").agg(F.count(F.lit(1)).alias("changed_products"),
                                         (sum_money("then.final_price") - sum_money("now.final_price")).alias("difference"))
    counts = late.select(ends_between("_made", "_landed")).groupBy("month").agg(F.count(F.lit(1)).alias("late_records"))
    every = log.sparkSession.range(1).select(F.explode(ends).alias("month"))
    restated_total = F.coalesce("restated_total", F.lit(0)).cast(TOTAL)
    return every.join(counts, "month", "left").join(totals, "month", "left").join(changes, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("late_records", "changed_products")],
        (restated_total + F.coalesce("difference", F.lit(0))).cast(TOTAL).alias("reported_total"), restated_total.alias("restated_total"))
