"""Structured Streaming jobs over change records, price lists and the feed.

Per-key latest values are plain streaming DataFrames.  Jobs that need each record
once store what they received and compare a batch with the stored days it
touches, so files may land in any order.  Jobs whose state *is* the product
table run in ``foreachBatch``: each batch stores its
records, recomputes only the codes it touches from the base table plus all of
their stored records -- so late, out-of-order and repeated records give the
same table as a batch run -- and publishes a new complete version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bracketry.functions.time import whole_seconds_between
from bracketry.operators import checks
from bracketry.operators.pricing import apply_price_lists, conflicting_lines
from bracketry.operators.replay import lasting_records, replay_changes
from bracketry.runtime import materialize
from bracketry.schemas import CHANGE_LOG, PRICE_LIST, PRODUCT, PRODUCT_FEED
from bracketry.sources import versions
from bracketry.streaming.sinks import BatchTable, KeyedTable, OnceTable

HOUR_MICROS = 3_600_000_000


def _late_micros() -> F.Column:
    return F.unix_micros("received_at") - F.unix_micros("changed_at")


# ------------------------------------------------------------ change records

def change_store(out_dir: str) -> OnceTable:
    """Change records received so far, each seq once; copies share ``received_at``."""
    return OnceTable(f"{out_dir}/records", CHANGE_LOG, "seq", "received_at")


class OnceEach:
    """``foreachBatch`` handler: takes each change record once and writes what ``make`` makes of the new ones."""

    def __init__(self, out_dir: str, table: BatchTable, make: Callable[[DataFrame], DataFrame]):
        self.records = change_store(out_dir)
        self.table = table
        self.make = make

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self.make(self.records.take(batch, batch_id)), batch_id)


def late_change_alerts(deduped: DataFrame, limit_micros: int = HOUR_MICROS) -> DataFrame:
    """Records landing more than an hour after they were made."""
    return deduped.where(_late_micros() > F.lit(limit_micros)).select(
        "seq", "product_code", "op", "changed_at", "received_at",
        whole_seconds_between("changed_at", "received_at").alias("lateness_seconds"))


HOURLY_OPS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                           CHANGE_LOG["op"], T.StructField("records", T.LongType())])


class HourlyCounts:
    """``foreachBatch`` handler counting, per UTC hour of ``changed_at`` and op, the records that land in time.

    Each batch stores the counts of its new records.  An hour is finished once a
    record has landed so late after its end that none of its own can follow; its
    sums then go to the ``finished`` table.  Should a file land after later ones
    and still bring records of a finished hour, the hour is written again, and
    the latest row counts.
    """

    KEYS = ["window_start", "window_end", "op"]

    def __init__(self, out_dir: str, limit_micros: int = HOUR_MICROS):
        self.records = change_store(out_dir)
        self.limit = limit_micros
        self.counts = BatchTable(f"{out_dir}/counts", T.StructType(HOURLY_OPS.fields + [T.StructField("landed", T.LongType())]))
        self.finished = BatchTable(f"{out_dir}/finished_windows", HOURLY_OPS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.records.take(batch, batch_id)
        # Late records are not counted, but they too show how far landing has come.
        self.counts.write(new.groupBy(F.window("changed_at", "1 hour").alias("w"), "op").agg(
            F.count_if(_late_micros() <= F.lit(self.limit)).alias("records"),
            F.max(F.unix_micros("received_at")).alias("landed"))
            .select("w.start", "w.end", "op", "records", "landed").toDF(*self.counts.schema.fieldNames()), batch_id)
        if not self.finished.done(batch.sparkSession, batch_id):
            self.finished.write(self._newly_finished(batch.sparkSession), batch_id)

    def _newly_finished(self, spark: SparkSession) -> DataFrame:
        landed = self.counts.read_rows(spark).agg(F.max("landed")).first()[0]
        ended = F.unix_micros("window_end") + F.lit(self.limit) <= F.lit(landed)
        return self.totals(spark).where(ended).join(self.finished_windows(spark), self.KEYS + ["records"], "left_anti")

    def totals(self, spark: SparkSession) -> DataFrame:
        """The counts of every hour, finished or not."""
        return (self.counts.read_rows(spark).groupBy(*self.KEYS).agg(F.sum("records").alias("records"))
                .where(F.col("records") > 0))

    def finished_windows(self, spark: SparkSession) -> DataFrame:
        return self.finished.read_latest(spark, self.KEYS)


def latest_prices(changes: DataFrame) -> DataFrame:
    """Per code, the price-assigning record with the highest seq seen so far.
    ``max_by`` keeps one row of state per code and ignores repeated copies."""
    return (changes.where(F.col("sets_price")).groupBy("product_code")
            .agg(F.max_by(F.struct("seq", "base_price", "changed_at"), F.col("seq")).alias("s"))
            .select("product_code", "s.seq", "s.base_price", "s.changed_at"))


def hourly_product_counts(deduped: DataFrame) -> DataFrame:
    """Records per UTC hour and product code."""
    return (deduped.groupBy(F.window("changed_at", "1 hour").alias("w"), "product_code")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), "product_code", "records"))


def top_per_window(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` codes with most records per window (ties by code), ranked.
    Each window's ranking is its own partition, bounded by the codes active in it."""
    w = Window.partitionBy("window_start").orderBy(F.col("records").desc(), F.col("product_code").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("window_start", "rank", "product_code", "records"))


# --------------------------------------------------------------------- feed

class FeedIngest:
    """``foreachBatch`` handler splitting submissions into accepted rows and a quarantine.

    Each submission is handled once; double uploads are exact copies.
    """

    def __init__(self, out_dir: str):
        self.received = OnceTable(f"{out_dir}/received", PRODUCT_FEED, "submission_id", "submitted_at")
        self.accepted = BatchTable(f"{out_dir}/accepted", PRODUCT_FEED)
        self.rejected = BatchTable(f"{out_dir}/quarantine", T.StructType([
            T.StructField("submission_id", T.LongType()), T.StructField("reason", T.StringType())]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.received.take(batch, batch_id)
        accepted, rejected = checks.split_by_reason(new, checks.first_failing(checks.feed_rules()),
                                                    "submission_id")
        self.rejected.write(rejected, batch_id)
        self.accepted.write(accepted, batch_id)


# ----------------------------------------------------- table-state streams

class _TableStream:
    """Shared plumbing: a versioned product table advanced once per batch."""

    def __init__(self, base: DataFrame, brackets: DataFrame, out_dir: str):
        self.spark = base.sparkSession
        self.base_dir = f"{out_dir}/base"
        self.table_dir = f"{out_dir}/product"
        self.brackets = brackets
        for folder in (self.base_dir, self.table_dir):
            if versions.complete_version(self.spark, folder, 0) is None:
                versions.write_version(base.select(*PRODUCT.fieldNames()), folder, 0)

    def base(self) -> DataFrame:
        return versions.read_version(self.spark, versions.complete_version(self.spark, self.base_dir, 0), PRODUCT)

    def current(self, batch_id: int) -> DataFrame:
        """The table before a batch: batch n leaves version n + 1."""
        return versions.read_version(self.spark, versions.complete_version(self.spark, self.table_dir, batch_id), PRODUCT)

    def publish(self, table: DataFrame, batch_id: int) -> None:
        versions.write_version(table.select(*PRODUCT.fieldNames()), self.table_dir, batch_id + 1)

    def done(self, batch_id: int) -> bool:
        return versions.complete_version(self.spark, self.table_dir, batch_id + 1) is not None

    def latest(self) -> DataFrame:
        return versions.read_latest(self.spark, self.table_dir, PRODUCT)

    def swap_in(self, batch_id: int, touched: DataFrame, recomputed: DataFrame) -> None:
        kept = self.current(batch_id).join(touched, "product_code", "left_anti")
        self.publish(kept.unionByName(recomputed.select(*PRODUCT.fieldNames())), batch_id)


class RepriceChanges(_TableStream):
    """Keep the priced product table equal to the replay of every change
    record received so far, whatever order and batching they arrive in.

    Beside the table lie the records that can still decide a product's row (see
    ``replay.lasting_records``): a few per product, however long its history.
    Products touched by a batch are replayed from the base table, those records
    and the new ones, so a late record costs no more than one in order.
    """

    def __init__(self, base, brackets, out_dir):
        super().__init__(base, brackets, out_dir)
        self.lasting_dir = f"{out_dir}/lasting"
        if versions.complete_version(self.spark, self.lasting_dir, 0) is None:
            versions.write_version(self.spark.createDataFrame([], CHANGE_LOG), self.lasting_dir, 0)

    def lasting(self, batch_id: int) -> DataFrame:
        """The records kept before a batch."""
        return versions.read_version(self.spark, versions.complete_version(self.spark, self.lasting_dir, batch_id), CHANGE_LOG)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        touched = materialize(batch.select("product_code").distinct())
        kept = self.lasting(batch_id)
        known = kept.join(touched, "product_code", "left_semi").unionByName(batch.select(*kept.columns))
        records = materialize(lasting_records(known, self.brackets))
        if versions.complete_version(self.spark, self.lasting_dir, batch_id + 1) is None:
            others = kept.join(touched, "product_code", "left_anti")
            versions.write_version(others.unionByName(records), self.lasting_dir, batch_id + 1)
        base = self.base().join(touched, "product_code", "left_semi")
        self.swap_in(batch_id, touched, replay_changes(base, records, self.brackets))


class ApplyPriceLists(_TableStream):
    """Keep the product table equal to applying, in list order, every price
    list line received so far; conflicting lines go to a quarantine."""

    def __init__(self, base, brackets, out_dir):
        super().__init__(base, brackets, out_dir)
        self.lines = KeyedTable(f"{out_dir}/lines", PRICE_LIST, "product_code")
        quarantine = T.StructType(PRICE_LIST.fields + [T.StructField("reason", T.StringType())])
        self.quarantine = BatchTable(f"{out_dir}/quarantine", quarantine)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.done(batch_id):
            return
        self.lines.write(batch, batch_id)
        touched = batch.where(F.col("product_code").isNotNull()).select("product_code").distinct()
        lines = self.lines.read_keys(touched, batch_id).dropDuplicates(["list_id", "line_no"])
        self.quarantine.write(conflicting_lines(lines), batch_id)
        base = self.base().join(touched, "product_code", "left_semi")
        self.swap_in(batch_id, touched, apply_price_lists(base, self.brackets, lines))

    def quarantined(self) -> DataFrame:
        return self.quarantine.read_rows(self.spark).distinct()


def stream_reprice(changes: DataFrame, base: DataFrame, brackets: DataFrame, out_dir: str,
                   checkpoint: str, trigger: dict | None = None):
    """Start a query keeping the priced table under ``out_dir/product`` current
    as ``changes`` (a streaming DataFrame of change records) arrive; returns the
    ``StreamingQuery``.  The checkpoint makes a restart resume where it stopped."""
    handler = RepriceChanges(base, brackets, out_dir)
    writer = changes.writeStream.outputMode("append").foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def priced_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest table that ``stream_reprice`` left under ``out_dir``."""
    return versions.read_latest(spark, f"{out_dir}/product", PRODUCT)
