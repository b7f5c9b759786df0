"""Jobs built on the change-log replay: final table, history, effects, as-of
views, incremental and batched replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.functions.time import utc_day
from bracketry.operators import replay as R
from bracketry.operators.keys import assert_unique_keys
from bracketry.operators.pricing import check_brackets
from bracketry.operators.restatement import month_ends
from bracketry.plans.common import Tables, publish_table, run_dir
from bracketry.schemas import CHANGE_LOG, PRODUCT
from bracketry.sources import versions

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
AUDITED_BEFORE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
BAD_FROM = dt.datetime(2026, 4, 13, tzinfo=dt.timezone.utc)
BAD_UNTIL = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    product = t.product
    assert_unique_keys(product, "product_code", "product")
    return product, t.change_log, check_brackets(t.tax_bracket)


def _before(ts: dt.datetime):
    return F.col("changed_at") < F.lit(ts)


def replay_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table after the whole log, published as one new version."""
    product, log, brackets = _inputs(spark, tables_dir)
    return publish_table(R.replay_changes(product, log, brackets), run_dir(spark, "replay_change_log"))


def product_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state each product held, with the seq range it was valid for."""
    product, log, brackets = _inputs(spark, tables_dir)
    return R.history_versions(R.replay_states(product, log, brackets))


def product_as_of_time(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The table as it stood at ``as_of``: replay of the records made before it, in seq order."""
    product, log, brackets = _inputs(spark, tables_dir)
    return R.replay_changes(product, log.where(_before(as_of)), brackets)


def change_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price, bracket and final price just before and after every applied record."""
    product, log, brackets = _inputs(spark, tables_dir)
    return R.change_effects(R.replay_states(product, log, brackets))


def lowest_price_before_cut(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """For every price cut, the lowest final price the product had in the thirty
    days before, which a shop shows beside the reduced price."""
    product, log, brackets = _inputs(spark, tables_dir)
    return R.lowest_before_cuts(R.replay_states(product, log, brackets), days)


def month_end_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every month end, the catalogue's final-price total as known then and as
    known now, after change records that landed late."""
    return month_ends(*_inputs(spark, tables_dir))


def bracket_crossing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of applied updates that moved the stored bracket."""
    product, log, brackets = _inputs(spark, tables_dir)
    return R.bracket_crossings(R.replay_states(product, log, brackets))


def replay_incremental(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Replay up to S (the last seq made before ``as_of``), save that table, then
    continue from the saved table with only the records after S."""
    product, log, brackets = _inputs(spark, tables_dir)
    cut = R.seq_cut(log, _before(as_of))
    out_dir = run_dir(spark, "replay_incremental")
    if cut is None:
        saved = publish_table(product, out_dir)
        rest = log
    else:
        saved = publish_table(R.replay_changes(product, log.where(F.col("seq") <= cut), brackets), out_dir)
        rest = log.where(F.col("seq") > cut)
    return publish_table(R.replay_changes(saved, rest, brackets), out_dir)


def batch_cuts(log: DataFrame, batches: int, accuracy: int = 100_000) -> list[int]:
    """Seq values cutting the distinct seqs into ``batches`` runs of near-equal
    size, from approximate quantiles (only the cut points reach Spark's driver)."""
    probs = [i / batches for i in range(1, batches)]
    cuts = log.select("seq").distinct().agg(F.percentile_approx("seq", probs, accuracy)).first()[0] or []
    return sorted(set(int(c) for c in cuts))


def replay_in_batches(spark: SparkSession, tables_dir: str, batches: int = 10) -> DataFrame:
    """Replay the log as consecutive seq batches; each batch reads only its own
    records and the table the previous batch published, and publishes the next."""
    product, log, brackets = _inputs(spark, tables_dir)
    table_dir = f"{run_dir(spark, 'replay_in_batches')}/product"
    current = versions.publish(product.select(*PRODUCT.fieldNames()), table_dir, PRODUCT)
    bounds = [None] + batch_cuts(log, batches) + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = log
        if lo is not None:
            part = part.where(F.col("seq") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("seq") <= F.lit(hi))
        current = versions.publish(R.replay_changes(current, part, brackets), table_dir, PRODUCT)
    return current


def daily_final_price_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ``changed_at``: applied records, how many of them changed a
    stored final price, and the net change in the catalogue's total final price
    (inserts add, deletes subtract; NULL counts as zero).  Summed over all days,
    the change equals the replayed table's total minus the starting total."""
    product, log, brackets = _inputs(spark, tables_dir)
    applied = R.applied_changes(R.replay_states(product, log, brackets))
    old = F.when(F.col("op") != "I", F.col("before_final_price"))
    new = F.when(F.col("op") != "D", F.col("after_final_price"))
    zero = F.lit(0).cast("decimal(10,2)")
    return (applied.groupBy(utc_day("changed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("applied"),
                 F.sum((~old.eqNullSafe(new)).cast("bigint")).alias("final_changed"),
                 F.sum(F.coalesce(new, zero) - F.coalesce(old, zero)).cast("decimal(20,2)").alias("final_delta")))


def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log reduced to the records that its final table still depends on,
    written as a table.  Replaying it gives the same table as the whole log."""
    product, log, brackets = _inputs(spark, tables_dir)
    return publish_table(R.compact_log(product, log, brackets), run_dir(spark, "compact_change_log"), "change_log",
                         CHANGE_LOG)


def product_state_after_seq(spark: SparkSession, tables_dir: str, seq: int | None = None) -> DataFrame:
    """The table right after the record ``seq``; by default the last price a user
    set by an update before June 2026.  Without such a record, the table itself."""
    product, log, brackets = _inputs(spark, tables_dir)
    if seq is None:
        seq = R.seq_cut(log, (F.col("op") == "U") & (F.col("origin") == "user") & F.col("sets_price")
                        & _before(AUDITED_BEFORE))
    if seq is None:
        return product.select(*PRODUCT.fieldNames())
    return R.replay_changes(product, log.where(F.col("seq") <= seq), brackets)


def undo_bad_writes(spark: SparkSession, tables_dir: str, bad_from: dt.datetime = BAD_FROM,
                    bad_until: dt.datetime = BAD_UNTIL) -> DataFrame:
    """Leave the writes made from ``bad_from`` until before ``bad_until`` out of
    the log but keep all later ones; publish the corrected table and return each
    product whose row differs from the replay of the whole log."""
    product, log, brackets = _inputs(spark, tables_dir)
    out_dir = run_dir(spark, "undo_bad_writes")
    bad = ~_before(bad_from) & _before(bad_until)
    corrected = publish_table(R.replay_changes(product, log.where(~bad), brackets), out_dir)
    values = [c for c in PRODUCT.fieldNames() if c != "product_code"]
    old = R.replay_changes(product, log, brackets).select("product_code", F.struct(*values).alias("old"))
    new = corrected.select("product_code", F.struct(*values).alias("new"))
    effect = (F.when(F.col("old").isNull(), "restored").when(F.col("new").isNull(), "removed").otherwise("changed"))
    return (old.join(new, "product_code", "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("product_code", effect.alias("effect"),
                    *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")]))
