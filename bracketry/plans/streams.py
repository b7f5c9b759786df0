"""Streaming jobs: each reads its table as a stream from ``source_dir`` (by
default the tables folder itself), keeps its checkpoint under ``out_dir``, runs
until the available input is processed, and returns its output table.

Run the same job again with the same ``out_dir`` after more files landed, or
after a stop, and it resumes from the checkpoint: no record is lost or applied
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.operators.keys import assert_unique_keys
from bracketry.operators.pricing import check_brackets
from bracketry.plans.common import Tables, run_dir
from bracketry.schemas import CHANGE_LOG, PRODUCT_FEED
from bracketry.streaming import jobs, sessions
from bracketry.streaming.early_updates import EarlyUpdates
from bracketry.streaming.sinks import BatchTable
from bracketry.streaming.sources import table_stream


def _stream(spark, tables_dir, source_dir, table, max_files):
    return table_stream(spark, source_dir or tables_dir, table, max_files)


def _await(writer, checkpoint: str, path: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


ALERTS = T.StructType([CHANGE_LOG["seq"], CHANGE_LOG["product_code"], CHANGE_LOG["op"],
                       CHANGE_LOG["changed_at"], CHANGE_LOG["received_at"],
                       T.StructField("lateness_seconds", T.LongType(), True)])
HOURLY_CODES = T.StructType([T.StructField("window_start", T.TimestampType()), CHANGE_LOG["product_code"],
                             T.StructField("records", T.LongType())])


def _each_batch(stream: DataFrame, handler, checkpoint: str) -> None:
    _await(stream.writeStream.outputMode("append").foreachBatch(handler), checkpoint)


def stream_dedup_changes(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each change record on exactly once per seq."""
    out = out_dir or run_dir(spark, "stream_dedup_changes")
    records = jobs.change_store(out)
    _each_batch(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger), records.take,
                f"{out}/checkpoint/dedup")
    return records.read_rows(spark)


def stream_late_change_alerts(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                              out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per seq on records landing over an hour after they were made."""
    out = out_dir or run_dir(spark, "stream_late_change_alerts")
    alerts = BatchTable(f"{out}/alerts", ALERTS)
    _each_batch(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger),
                jobs.OnceEach(out, alerts, jobs.late_change_alerts), f"{out}/checkpoint/alerts")
    return alerts.read_rows(spark)


def _upsert_run(spark, frame: DataFrame, table: BatchTable, checkpoint: str) -> None:
    _await(frame.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)


def stream_change_counts_windowed(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                                  out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts by op of records at most an hour late, kept as records stream in.

    Each finished hour also goes to the table ``finished_windows`` as soon as no
    more of its records can land; the result returned holds the open hours too.
    """
    out = out_dir or run_dir(spark, "stream_change_counts_windowed")
    handler = jobs.HourlyCounts(out)
    _each_batch(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger), handler,
                f"{out}/checkpoint/counts")
    return handler.totals(spark)


def stream_latest_price(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                        out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The most recently assigned price per code, in seq order, kept as records stream in."""
    out = out_dir or run_dir(spark, "stream_latest_price")
    latest = jobs.latest_prices(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger))
    table = BatchTable(f"{out}/latest_price", latest.schema)
    _upsert_run(spark, latest, table, f"{out}/checkpoint/latest_price")
    return table.read_latest(spark, ["product_code"])


def stream_hourly_top_products(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                               out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per hour, the three codes with most records, kept as records stream in."""
    out = out_dir or run_dir(spark, "stream_hourly_top_products")
    counts = BatchTable(f"{out}/hourly_counts", HOURLY_CODES)
    _each_batch(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger),
                jobs.OnceEach(out, counts, jobs.hourly_product_counts), f"{out}/checkpoint/hourly_counts")
    return jobs.top_per_window(counts.read_rows(spark).groupBy("window_start", "product_code")
                               .agg(F.sum("records").alias("records")))


def stream_edit_sessions(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Editing sessions per product (30-minute quiet gaps), kept as records stream in."""
    out = out_dir or run_dir(spark, "stream_edit_sessions")
    handler = sessions.EditSessions(jobs.change_store(out), out)
    _each_batch(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger), handler,
                f"{out}/checkpoint/sessions")
    return handler.current(spark)


def stream_updates_before_insert(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                                 out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Updates that had no effect because their product was created later, each
    with the insert that followed within seven days, kept as records stream in."""
    out = out_dir or run_dir(spark, "stream_updates_before_insert")
    handler = EarlyUpdates(Tables(spark, tables_dir).product, out)
    _each_batch(_stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger), handler,
                f"{out}/checkpoint/early_updates")
    return handler.current(spark)


def stream_ingest_product_feed(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                               out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate submissions as they stream in: accepted rows out, the rest quarantined."""
    out = out_dir or run_dir(spark, "stream_ingest_product_feed")
    handler = jobs.FeedIngest(out)
    _each_batch(_stream(spark, tables_dir, source_dir, "product_feed", max_files_per_trigger), handler,
                f"{out}/checkpoint/feed")
    return handler.accepted.read_rows(spark).select(*PRODUCT_FEED.fieldNames())


def stream_apply_price_lists(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                             out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply price lists with repricing as their lines arrive."""
    out = out_dir or run_dir(spark, "stream_apply_price_lists")
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    handler = jobs.ApplyPriceLists(product, check_brackets(t.tax_bracket), out)
    lines = _stream(spark, tables_dir, source_dir, "price_list", max_files_per_trigger)
    _await(lines.writeStream.outputMode("append").foreachBatch(handler), f"{out}/checkpoint/price_lists")
    return handler.latest()


def stream_reprice_changes(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                           out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the priced product table current as change records stream in."""
    out = out_dir or run_dir(spark, "stream_reprice_changes")
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    changes = _stream(spark, tables_dir, source_dir, "change_log", max_files_per_trigger)
    query = jobs.stream_reprice(changes, product, check_brackets(t.tax_bracket), out, f"{out}/checkpoint/changes",
                                {"availableNow": True})
    query.awaitTermination()
    return jobs.priced_table(spark, out)
