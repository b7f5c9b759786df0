"""Editing sessions per product, merged batch by batch.

A session is a run of a product's change records with gaps under 30 minutes.
Each batch turns its new records and the stored sessions of their products
into intervals and merges those that lie closer than the gap.  All times are
compared as instants, so the session time zone has no part in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bracketry.operators.scan import last_before
from bracketry.streaming.sinks import BATCH_COL, DAY_MICROS, BatchTable, OnceTable

GAP_MICROS = 30 * 60 * 1_000_000

SESSION_OUT = T.StructType([
    T.StructField("product_code", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("records", T.LongType()),
    T.StructField("price_sets", T.LongType()), T.StructField("live", T.BooleanType()),
])


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge (product_code, start, last, records, price_sets) closer than the gap; times in microseconds.

    Products are scanned day by day, and only one row per day is carried on, so
    a product with very many records spreads over as many tasks as it has days.
    """
    points = (intervals.groupBy("product_code", "start")
              .agg(F.max("last").alias("last"), F.sum("records").alias("records"), F.sum("price_sets").alias("price_sets"))
              .withColumn("_day", F.floor(F.col("start") / DAY_MICROS)))
    here = Window.partitionBy("product_code", "_day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy("product_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    entry = (points.groupBy("product_code", "_day").agg(F.max("last").alias("_reach"))
             .select("product_code", "_day", F.max("_reach").over(days).alias("_entry")))
    reach = F.greatest(F.max("last").over(here), "_entry")
    opens = F.coalesce(F.col("start") - F.col("_reach") >= GAP_MICROS, F.lit(True))
    marked = points.join(entry, ["product_code", "_day"]).withColumn("_reach", reach)
    placed = last_before(marked, "product_code", "_day", "start", {"_first": F.when(opens, F.col("start"))}, inclusive=True)
    return (placed.groupBy("product_code", F.col("_first").alias("start"))
            .agg(F.max("last").alias("last"), F.sum("records").alias("records"), F.sum("price_sets").alias("price_sets")))


class EditSessions:
    """``foreachBatch`` handler keeping the sessions of all records received so far.

    Writes every session that is new or changed, and a row with ``live`` false
    for each stored session that became part of an earlier one.
    """

    def __init__(self, records: OnceTable, out_dir: str):
        self.records = records
        self.table = BatchTable(f"{out_dir}/sessions", SESSION_OUT)

    def _stored(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The live sessions, before this batch, of the products it touches."""
        rows = (self.table.read_all(new.sparkSession).where(F.col(BATCH_COL) < batch_id)
                .join(new.select("product_code").distinct(), "product_code", "left_semi"))
        latest = rows.groupBy("product_code", "session_start").agg(
            F.max_by(F.struct("session_end", "records", "price_sets", "live"), BATCH_COL).alias("s"))
        return latest.where("s.live").select(
            "product_code", F.unix_micros("session_start").alias("start"),
            (F.unix_micros("s.session_end") - GAP_MICROS).alias("last"), "s.records", "s.price_sets")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.records.take(batch, batch_id)
        at = F.unix_micros("changed_at")
        points = new.select("product_code", at.alias("start"), at.alias("last"), F.lit(1).cast("long").alias("records"),
                            F.coalesce("sets_price", F.lit(False)).cast("long").alias("price_sets"))
        stored = self._stored(new, batch_id)
        merged = merge_intervals(points.unionByName(stored))
        changed = merged.join(stored, merged.columns, "left_anti").withColumn("live", F.lit(True))
        gone = stored.join(merged, ["product_code", "start"], "left_anti").withColumn("live", F.lit(False))
        self.table.write(changed.unionByName(gone).select(
            "product_code", F.timestamp_micros("start").alias("session_start"),
            F.timestamp_micros(F.col("last") + GAP_MICROS).alias("session_end"), "records", "price_sets", "live"), batch_id)

    def current(self, spark) -> DataFrame:
        """The sessions of everything received so far."""
        latest = self.table.read_latest(spark, ["product_code", "session_start"])
        return latest.where("live").select("product_code", "session_start", "session_end", "records", "price_sets")
