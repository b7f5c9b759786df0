"""The lowest value within a time before each row, against trying all rows, with a key that holds most of them."""

import random

import pytest
from pyspark.sql import functions as F

from bracketry.operators import replay as R
from bracketry.operators.lookback import lowest_since
from conftest import data_dir
from model import replay_trace


@pytest.mark.parametrize("seed,strip_rows,blocks", [(0, 1, 1), (1, 3, 5), (2, 4, 16), (3, 1000, 1)])
def test_equals_trying_all_rows(spark, seed, strip_rows, blocks):
    pick = random.Random(seed)
    rows, span = [], 900
    for order in range(span):
        key = "hot" if pick.random() < 0.7 else f"k{pick.randrange(40)}"
        time = order * 10 + pick.choice([0, 0, pick.randrange(-3000, 3000)])
        rows.append((key, order * blocks // span if key == "hot" else 0, order, pick.choice([None, *range(1, 60)]), time,
                     time - pick.choice([50, 400, 4000]) if pick.random() < 0.8 else None))
    table = spark.createDataFrame(rows, "key string, block int, ord int, v int, t long, since long")
    got = lowest_since(table, "key", "block", "ord", F.col("v"), F.col("t"), F.col("since"), "low", strip_rows).collect()
    assert len(got) == len(rows)
    for r in got:
        seen = [v for k, _, o, v, t, _ in rows if k == r["key"] and o <= r["ord"] and v is not None
                and r["since"] is not None and t > r["since"]]
        assert r["low"] == min(seen, default=None), r


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_lowest_price_before_cuts(spark, dataset):
    tables = {t: spark.read.parquet(f"{data_dir(dataset)}/{t}.parquet") for t in ("product", "change_log", "tax_bracket")}
    _, effects, _ = replay_trace(*([r.asDict() for r in tables[t].collect()] for t in ("product", "change_log", "tax_bracket")))
    ended, want = {}, {}
    for seq, code, op, _, _, at, before, after in effects:
        if before and before["final_price"] is not None:
            ended.setdefault(code, []).append((at, before["final_price"]))
        if op == "U" and None not in (before["final_price"], after["final_price"]) and after["final_price"] < before["final_price"]:
            want[seq] = min(p for t, p in ended[code] if t == at or (at - t).total_seconds() < 30 * 86_400)
    states = R.replay_states(tables["product"], tables["change_log"], tables["tax_bracket"], hot_share=0.02, hot_min_rows=50, blocks=7)
    got = R.lowest_before_cuts(states).collect()
    assert {r["seq"]: r["lowest_prior_price"] for r in got} == want and len(got) == len(want) > 20
    assert all(r["lowest_prior_price"] <= r["old_final_price"] > r["new_final_price"] for r in got)
