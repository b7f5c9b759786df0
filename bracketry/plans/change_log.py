"""Reports and checks over the change log."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bracketry.functions.time import utc_day, whole_seconds_between
from bracketry.operators import checks
from bracketry.operators.scan import hot_key_blocks, last_before, max_before_in_order
from bracketry.operators.selection import assigned_column_gate, origin_gate
from bracketry.plans.common import Tables, publish_table, run_dir
from bracketry.runtime import materialize_partitioned
from bracketry.schemas import CHANGE_LOG

LOG_QUARANTINE = T.StructType([T.StructField("seq", T.LongType(), True),
                               T.StructField("reason", T.StringType(), True)])


def _distinct(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(["seq"])


def assert_consistent_seq(log: DataFrame) -> None:
    """Fail when two different rows share a seq (a copy must be exact)."""
    bad = (log.repartition("seq").dropDuplicates().groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1).limit(1).collect())
    if bad:
        raise ValueError(f"seq {bad[0]['seq']} is shared by {bad[0]['n']} different rows")


def change_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with redelivered copies removed, one row per seq, sorted by seq;
    written as a table.  Different rows under one seq fail the job."""
    log = Tables(spark, tables_dir).change_log
    assert_consistent_seq(log)
    written = publish_table(_distinct(log), run_dir(spark, "change_log_dedup"), "change_log", CHANGE_LOG)
    return written.orderBy("seq")


def price_assigning_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records assigning the base price (the only ones that fire repricing)."""
    return _distinct(assigned_column_gate(Tables(spark, tables_dir).change_log, "sets_price"))


def user_origin_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records made by users rather than by an automatic rule."""
    return _distinct(origin_gate(Tables(spark, tables_dir).change_log, "user"))


def change_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records fit for replay; rejected ones go to a quarantine with their reason."""
    accepted, rejected = checks.validate_change_log(Tables(spark, tables_dir).change_log)
    out_dir = run_dir(spark, "change_log_validation")
    publish_table(rejected, out_dir, "quarantine", LOG_QUARANTINE)
    return publish_table(accepted, out_dir, "accepted", CHANGE_LOG)


def price_assignments_with_previous(log: DataFrame) -> DataFrame:
    """Price-assigning records (once per seq) with ``prev_price``: the price
    assigned by the same code's previous such record in seq order.

    The "previous record per code" scan runs in blocks for codes holding a large
    share of the log, so the hot product does not land in one task.
    """
    sets = _distinct(log.where(F.col("sets_price")))
    block = hot_key_blocks(sets, "product_code", "seq")
    # Dealt by the bucket columns first, so that each task writes one bucket, not a file for every one.
    keys = ["product_code", "_block"]
    buckets = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = materialize_partitioned(sets.withColumn("_block", block).repartition(buckets, *keys), keys, buckets)
    scanned = last_before(sets, "product_code", "_block", "seq",
                          {"_prev": F.struct(F.col("base_price").alias("v"))})
    return scanned.withColumn("prev_price", F.col("_prev.v")).drop("_prev", "_block")


def price_history_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assigned price with the code's previously assigned price and the change."""
    hist = price_assignments_with_previous(Tables(spark, tables_dir).change_log)
    return hist.select("product_code", "seq", "changed_at", "base_price", "prev_price",
                       (F.col("base_price") - F.col("prev_price")).cast("decimal(11,2)").alias("delta"))


def suspicious_price_changes(spark: SparkSession, tables_dir: str, ratio: int = 5) -> DataFrame:
    """Assigned prices at least ``ratio`` times above or below the previous one."""
    hist = price_assignments_with_previous(Tables(spark, tables_dir).change_log)
    p, q = F.col("base_price"), F.col("prev_price")
    r = F.lit(Decimal(ratio))
    flagged = hist.where((p > 0) & (q > 0) & ((p >= q * r) | (p * r <= q)))
    return flagged.select("seq", "product_code", "prev_price", "base_price",
                          (p.cast("double") / q.cast("double")).alias("ratio"))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed after a record with a higher seq had landed."""
    log = _distinct(Tables(spark, tables_dir).change_log).withColumn("_recv", F.unix_micros("received_at"))
    scanned = max_before_in_order(log, "_recv", "seq", "max_seq_before")
    return (scanned.where(F.col("max_seq_before") > F.col("seq"))
            .select("seq", "product_code", "changed_at", "received_at",
                    whole_seconds_between("changed_at", "received_at").alias("lateness_seconds"),
                    "max_seq_before"))


def top_changed_products(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` codes with the most distinct records, with their share of the log."""
    log = _distinct(Tables(spark, tables_dir).change_log.select("seq", "product_code"))
    counts = log.groupBy("product_code").agg(F.count(F.lit(1)).alias("changes"))
    total = counts.agg(F.sum("changes")).first()[0] or 0
    top = counts.orderBy(F.col("changes").desc(), F.col("product_code").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("product_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_code", "changes",
                      (F.col("changes") / F.lit(max(total, 1))).cast("double").alias("share"))


def change_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily record counts by op and origin, with price and name assignments and distinct codes."""
    log = _distinct(Tables(spark, tables_dir).change_log)
    return (log.groupBy(utc_day("changed_at").alias("day"), "op", "origin")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("sets_price").cast("bigint")).alias("price_sets"),
                 F.sum(F.col("sets_name").cast("bigint")).alias("name_sets"),
                 F.countDistinct("product_code").alias("distinct_products")))
