"""Data checks that repricing relies on, and quarantine of rows breaking them.

Validators return ``(accepted, rejected)``: accepted rows keep every column
unchanged; rejected rows carry their key and the first failing ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketry.operators.pricing import with_fresh_pricing
from bracketry.operators.ranges import find_overlaps
from bracketry.operators.scan import max_before_in_order

MONEY_T = "decimal(10,2)"


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    out = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(name)) if out is None else out.when(c, F.lit(name))
    return out


def split_by_reason(df: DataFrame, reason: Column, key: str) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).select(key, F.col("_reason").alias("reason"))
    return accepted, rejected


# ----------------------------------------------------------------- brackets

def bracket_problems(brackets: DataFrame) -> DataFrame:
    """One row per problem in a bracket table: ``overlap`` (pair of brackets
    sharing a price), ``null_bound``, ``reversed``, ``null_rate`` and ``gap``
    (maximal run of cent prices from 0.00 to the highest max_price that no
    bracket holds).  Columns: kind, bracket_id, other_id, gap_from, gap_to.
    """
    null_int = F.lit(None).cast("int")
    null_money = F.lit(None).cast(MONEY_T)
    lo, hi, bid = F.col("min_price"), F.col("max_price"), F.col("tax_bracket_id")

    def simple(kind, cond):
        return brackets.where(cond).select(F.lit(kind).alias("kind"), bid.alias("bracket_id"),
                                           null_int.alias("other_id"), null_money.alias("gap_from"),
                                           null_money.alias("gap_to"))

    overlaps = find_overlaps(brackets, "tax_bracket_id", "min_price", "max_price").select(
        F.lit("overlap").alias("kind"), "bracket_id", "other_id",
        null_money.alias("gap_from"), null_money.alias("gap_to"))

    top = brackets.agg(F.max("max_price")).first()[0]
    if top is None or top < 0:
        gaps = None
    else:
        cent = F.lit("0.01").cast(MONEY_T)
        valid = brackets.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi) & (hi >= 0))
        reach = (valid.groupBy(F.greatest(lo, F.lit(0).cast(MONEY_T)).alias("lo")).agg(F.max(hi).alias("hi"))
                 .withColumn("_cents", (F.col("lo") * 100).cast("long")))
        covered = max_before_in_order(reach, "_cents", "hi", "reach").withColumn(
            "reach", F.coalesce("reach", F.lit("-0.01").cast(MONEY_T)))
        inner = covered.where(F.col("lo") > F.col("reach") + cent).select(
            (F.col("reach") + cent).cast(MONEY_T).alias("gap_from"), (F.col("lo") - cent).cast(MONEY_T).alias("gap_to"))
        reach_all = valid.agg(F.max(hi).alias("r"))
        tail = reach_all.select(
            F.coalesce(F.col("r") + cent, F.lit(0).cast(MONEY_T)).cast(MONEY_T).alias("gap_from"),
            F.lit(top).cast(MONEY_T).alias("gap_to")).where(F.col("gap_from") <= F.col("gap_to"))
        gaps = inner.unionByName(tail).select(F.lit("gap").alias("kind"), null_int.alias("bracket_id"),
                                              null_int.alias("other_id"), "gap_from", "gap_to")
    out = (overlaps
           .unionByName(simple("null_bound", lo.isNull() | hi.isNull()))
           .unionByName(simple("reversed", lo > hi))
           .unionByName(simple("null_rate", F.col("tax_rate").isNull())))
    return out if gaps is None else out.unionByName(gaps)


# ------------------------------------------------------------------ product

def product_rule_counts(product: DataFrame, brackets: DataFrame) -> DataFrame:
    """Rows breaking each data rule of the product table, one row per rule."""
    code_counts = product.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    repeated = code_counts.agg(F.coalesce(F.sum(F.when(
        F.col("product_code").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("v"))
    # Prices are matched once each.  Brackets may overlap here, so a price's
    # matches are reduced to one row before its products are counted.
    prices = product.where("base_price is not null").groupBy("base_price").agg(F.count(F.lit(1)).alias("_n"))
    matched = (with_fresh_pricing(prices, brackets, "base_price", "_v_", keep_rate=True)
               .groupBy("base_price", "_n").agg(
                   F.max("_v_matched").alias("_hit"),
                   F.max(F.col("_v_matched") & F.col("_v_tax_rate").isNull()).alias("_null_rate")))
    p = F.col("base_price")
    nulls = (F.col("tax_bracket_id").isNull().cast("int") + F.col("tax_amount").isNull().cast("int")
             + F.col("final_price").isNull().cast("int"))
    partial = ((nulls > 0) & (nulls < 3)
               & ~(F.col("tax_bracket_id").isNotNull() & F.col("tax_amount").isNull()
                   & F.col("final_price").isNull()))
    mismatch = (p.isNotNull() & F.col("tax_amount").isNotNull() & F.col("final_price").isNotNull()
                & (F.col("final_price") != p + F.col("tax_amount")))

    def count_if(c):
        return F.sum(F.coalesce(c, F.lit(False)).cast("bigint"))

    row = product.agg(
        count_if(F.col("product_code").isNull()).alias("null_code"),
        count_if(p.isNull()).alias("null_price"),
        count_if(p < 0).alias("negative_price"),
        count_if(partial).alias("partial_derived"),
        count_if(mismatch).alias("final_mismatch"),
    )
    by_price = matched.agg(F.sum(F.when(~F.col("_hit"), F.col("_n"))).alias("no_bracket"),
                           F.sum(F.when(F.col("_null_rate"), F.col("_n"))).alias("null_rate_bracket"))
    names = ["null_code", "repeated_code", "null_price", "negative_price", "no_bracket",
             "null_rate_bracket", "partial_derived", "final_mismatch"]

    def stacked(counts: DataFrame) -> DataFrame:
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("rule_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
            for c in counts.columns])))

    rep = repeated.select(F.lit("repeated_code").alias("rule_name"), F.col("v").cast("bigint").alias("violations"))
    out = stacked(row).unionByName(stacked(by_price)).unionByName(rep)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("rule_name"))
    return out.orderBy(order)


# --------------------------------------------------------------------- feed

def feed_rules() -> list[tuple[str, Column]]:
    code = F.col("product_code")
    return [
        ("null_code", code.isNull()),
        ("padded_code", code.rlike(r"(?U)^\s|\s$")),
        ("null_price", F.col("base_price").isNull()),
        ("negative_price", F.col("base_price") < 0),
    ]


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct submissions split into accepted rows and rejected ids with a reason."""
    distinct = feed.dropDuplicates(["submission_id"])
    return split_by_reason(distinct, first_failing(feed_rules()), "submission_id")


# --------------------------------------------------------------- change log

def change_log_rules() -> list[tuple[str, Column]]:
    op, sn, sp = F.col("op"), F.col("sets_name"), F.col("sets_price")
    has_value = (F.col("product_name").isNotNull() | F.col("category").isNotNull()
                 | F.col("base_price").isNotNull())
    return [
        ("bad_op", ~op.isin("I", "U", "D")),
        ("bad_origin", ~F.col("origin").isin("user", "rule")),
        ("insert_without_price", (op == "I") & ~sp),
        ("delete_with_values", (op == "D") & (sn | sp | has_value)),
        ("unflagged_value", (F.col("product_name").isNotNull() & ~sn) | (F.col("base_price").isNotNull() & ~sp)),
        ("category_on_update", (op == "U") & F.col("category").isNotNull()),
    ]


def validate_change_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact copies collapse; different rows sharing a seq are all rejected as
    ``seq_conflict``; other records are checked against the log's rules."""
    # One shuffle on seq serves the row dedup, the per-seq count and the split.
    distinct = log.repartition("seq").dropDuplicates()
    tagged = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("seq")))
    reason = F.when(F.col("_n") > 1, F.lit("seq_conflict")).otherwise(first_failing(change_log_rules()))
    accepted, rejected = split_by_reason(tagged, reason, "seq")
    return accepted.drop("_n").select(*log.columns), rejected
