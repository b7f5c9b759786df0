"""What jobs set aside, refuse and leave on disk."""

import glob
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bracketry.operators.checks import product_rule_counts
from bracketry.operators.scan import hot_key_blocks
from bracketry.plans import change_log, price_lists, snapshots
from bracketry.schemas import PRODUCT, TAX_BRACKET
from conftest import data_dir


def _quarantined(spark, folder):
    return spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/quarantine")


def test_feed_quarantine_names_each_rejected_submission(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "run_dir", lambda *_: str(tmp_path))
    accepted = {r["submission_id"] for r in snapshots.ingest_product_feed(spark, data_dir("odd")).collect()}
    want = {}
    for r in spark.read.parquet(f"{data_dir('odd')}/product_feed.parquet").collect():
        code, price = r["product_code"], r["base_price"]
        want[r["submission_id"]] = ("null_code" if code is None else "padded_code" if code != code.strip()
                                    else "null_price" if price is None else "negative_price" if price < 0 else None)
    assert accepted == {i for i, reason in want.items() if reason is None}
    got = [tuple(r) for r in _quarantined(spark, tmp_path).select("submission_id", "reason").collect()]
    assert sorted(got) == sorted((i, reason) for i, reason in want.items() if reason)


def test_log_quarantine_names_each_rejected_record(spark, tmp_path, monkeypatch):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/change_log.parquet").dropDuplicates(["seq"]).orderBy("seq").limit(50)
    seqs = sorted(r["seq"] for r in log.select("seq").collect())
    spoilt = (log.withColumn("op", F.when(F.col("seq") == seqs[0], "X").otherwise(F.col("op")))
              .withColumn("origin", F.when(F.col("seq") == seqs[1], "bot").otherwise(F.col("origin"))))
    clash = spoilt.where(F.col("seq") == seqs[2]).withColumn("product_code", F.lit("other"))
    spoilt.union(clash).write.parquet(f"{tmp_path}/change_log.parquet")
    monkeypatch.setattr(change_log, "run_dir", lambda *_: str(tmp_path))
    accepted = {r["seq"] for r in change_log.change_log_validation(spark, str(tmp_path)).collect()}
    got = {r["seq"]: r["reason"] for r in _quarantined(spark, tmp_path).collect()}
    assert got == {seqs[0]: "bad_op", seqs[1]: "bad_origin", seqs[2]: "seq_conflict"}
    assert accepted == set(seqs[3:])
    with pytest.raises(ValueError, match=f"seq {seqs[2]} is shared by 2 different rows"):
        change_log.change_log_dedup(spark, str(tmp_path))


def test_price_list_quarantine_holds_the_conflicting_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(price_lists, "run_dir", lambda *_: str(tmp_path))
    price_lists.apply_price_list(spark, data_dir("sf0.01"))
    prices = {}
    lines = [r for r in spark.read.parquet(f"{data_dir('sf0.01')}/price_list.parquet").collect() if r["product_code"]]
    for r in lines:
        if r["base_price"] is not None:
            cents = int(abs(r["base_price"]) * 100 + D("0.5")) * (1 if r["base_price"] >= 0 else -1)
            prices.setdefault((r["list_id"], r["product_code"]), set()).add(cents)
    clashing = {k for k, v in prices.items() if len(v) > 1}
    got = {(r["list_id"], r["product_code"]) for r in _quarantined(spark, tmp_path).collect()}
    assert got == clashing


def test_overlapping_brackets_count_a_product_once(spark):
    brackets = spark.createDataFrame([(1, "a", D("0.00"), D("9.99"), None), (2, "b", D("5.00"), D("19.99"), None)], TAX_BRACKET)
    product = spark.createDataFrame([("A", "x", "c", D("6.00"), 1, D("1.00"), D("8.00")),
                                     ("B", "x", "c", D("50.00"), 1, D("1.00"), D("51.00"))], PRODUCT)
    counts = {r["rule_name"]: r["violations"] for r in product_rule_counts(product, brackets).collect()}
    assert (counts["final_mismatch"], counts["null_rate_bracket"], counts["no_bracket"]) == (1, 1, 1)


def test_blocks_of_a_hot_key_grow_with_its_rows(spark):
    for n in (10_000, 40_000):
        rows = spark.range(n).select(F.lit("hot").alias("code"), F.col("id").alias("seq"))
        blocks = rows.select(hot_key_blocks(rows, "code", "seq", blocks=1, rows_per_block=500).alias("b")).distinct()
        assert blocks.count() == n // 500


def test_bucketed_copy_has_one_file_for_each_bucket(spark, monkeypatch):
    from bracketry import runtime

    root = runtime.shared_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/bracketry/_intermediate/*/part-*"))
    change_log.price_history_per_product(spark, data_dir("sf0.01")).count()
    new = set(glob.glob(f"{root}/bracketry/_intermediate/*/part-*")) - before
    assert 0 < len(new) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
