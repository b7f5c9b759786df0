"""Month-end totals against one replay, record by record, for each month and each state of knowledge."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bracketry.operators.replay import final_prices_over_time, replay_changes
from bracketry.plans.replay_jobs import month_end_restatement
from bracketry.schemas import PRODUCT, TAX_BRACKET
from conftest import data_dir
from model import replay


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_month_ends(spark, dataset):
    product, log, brackets = ([r.asDict() for r in spark.read.parquet(f"{data_dir(dataset)}/{t}.parquet").collect()]
                              for t in ("product", "change_log", "tax_bracket"))
    want = {}
    for month in {r["changed_at"].date().replace(day=1) for r in log}:
        end = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
        made = [r for r in log if r["changed_at"] < end]
        known = [r for r in made if r["received_at"] < end]
        then, now = ({c: r["final_price"] for c, r in replay(product, part, brackets).items()} for part in (known, made))
        changed = sum(then.get(c, "gone") != now.get(c, "gone") for c in {*then, *now})
        want[month] = (len({r["seq"] for r in made} - {r["seq"] for r in known}), changed,
                       *(sum(p for p in prices.values() if p is not None) for prices in (then, now)))
    got = month_end_restatement(spark, data_dir(dataset)).collect()
    assert {r["month"]: tuple(r)[1:] for r in got} == want and len(got) == len(want) > 3


def test_prices_after_each_period_equal_one_replay_for_each(spark):
    pick = random.Random(7)  # the records are made up, with periods that don't follow seq
    prices = [None, D("5.00"), D("7.50"), D("12.00"), D("25.00")]
    log = [(f"P{pick.randrange(40)}", seq, pick.choice("IIUUUD"), pick.choice(["user", "user", "rule"]), pick.random() < 0.5, pick.random() < 0.7,
            "n", "c", pick.choice(prices), None, pick.randrange(1, 7)) for seq in range(600)]
    log = spark.createDataFrame(log + log[::9], "product_code string, seq long, op string, origin string, sets_name boolean, sets_price boolean, "
                                "product_name string, category string, base_price decimal(10,2), changed_at timestamp, period int").cache()
    base = spark.createDataFrame([(f"P{i}", "n", "c", D("5.00"), 1, D("1.00"), D(i)) for i in range(0, 60, 2)], PRODUCT)
    brackets = spark.createDataFrame([(1, "a", D("0.00"), D("9.99"), D("0.1000")), (2, "b", D("20.00"), D("29.99"), None)], TAX_BRACKET)
    spans = final_prices_over_time(base, log, brackets, "period", F.lit(1)).collect()
    for period in range(1, 7):
        want = replay_changes(base, log.where(F.col("period") <= period), brackets).collect()
        got = [(r["product_code"], r["final_price"]) for r in spans
               if r["live"] and r["period"] <= period and (r["until"] is None or period < r["until"])]
        assert sorted(got, key=str) == sorted(((r["product_code"], r["final_price"]) for r in want), key=str) and len(got) > 10
    untouched = [r for r in spans if r["product_code"] in {f"P{i}" for i in range(40, 60)}]
    assert len(untouched) == 10  # one row, however many periods there are
