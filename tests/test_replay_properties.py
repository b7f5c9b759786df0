"""Random change logs: both ways to replay them, and a replay of the compacted log, equal the record-by-record model."""

import random
from decimal import Decimal as D

import pytest

from bracketry.operators.replay import compact_log, lasting_records, replay_changes, replay_states
from bracketry.schemas import CHANGE_LOG, PRODUCT, TAX_BRACKET
from compare import last_states
import model

# Invented brackets with a gap, a NULL rate and an edge shared by nothing.
BRACKETS = [(1, "low", D("0.00"), D("2.99"), D("0.0400")), (2, "mid", D("3.00"), D("5.49"), D("0.0600")),
            (3, "high", D("7.00"), D("9.99"), None)]
PRICES = [None, D("-1.00"), D("0.00"), D("2.99"), D("3.00"), D("5.49"), D("6.00"), D("7.50"), D("12.00"), D("2.50")]


def random_case(seed, codes=200, records=1500):
    """An invented table and log: short histories for most codes, a long one for H, some records repeated."""
    r = random.Random(seed)
    names = [f"C{i}" for i in range(codes)] + ["H"]
    base = [(c, r.choice(["n1", None]), "cat", r.choice(PRICES), r.choice([None, 1, 2]), r.choice([None, D("0.10")]), None)
            for c in names if r.random() < 0.5]
    log = []
    for s in r.sample(range(10 * records), records):
        code = "H" if r.random() < 0.2 else r.choice(names)
        op, origin = r.choice("IUUD"), r.choice(["user", "user", "rule"])
        sets_name, sets_price = (True, True) if op == "I" else (op == "U" and r.random() < 0.5, op == "U" and r.random() < 0.5)
        rec = (s, code, op, origin, sets_name, sets_price, f"{op}{s}" if sets_name else None,
               "c" if op == "I" else None, r.choice(PRICES) if sets_price else None, None, None)
        log += [rec] * r.choice([1] * 9 + [2])
    return base, log


@pytest.mark.parametrize("seed,blocks", [(1, 1), (2, 2), (3, 5)])
def test_random_logs_match_model(spark, seed, blocks):
    base, log = random_case(seed)
    b = spark.createDataFrame(BRACKETS, TAX_BRACKET)
    p = spark.createDataFrame(base, PRODUCT)
    lg = spark.createDataFrame(log, CHANGE_LOG)
    expected = model.replay([dict(zip(PRODUCT.fieldNames(), r)) for r in base],
                            [dict(zip(CHANGE_LOG.fieldNames(), r)) for r in log],
                            [dict(zip(TAX_BRACKET.fieldNames(), r)) for r in BRACKETS])
    scanned = last_states(replay_states(p, lg, b, hot_share=0.1, hot_min_rows=1, blocks=blocks))
    for table in (scanned, replay_changes(p, lg, b), replay_changes(p, compact_log(p, lg, b), b)):
        assert {r["product_code"]: r.asDict() for r in table.collect()} == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_lasting_records_stand_for_all_that_came_before(spark, seed):
    """Records arrive in parts, in any order; each part meets only what lasts of the others."""
    base, log = random_case(seed, codes=60, records=900)
    random.Random(seed).shuffle(log)
    b, p = spark.createDataFrame(BRACKETS, TAX_BRACKET), spark.createDataFrame(base, PRODUCT)
    kept = []
    for start in range(0, len(log), 300):
        kept = [tuple(r) for r in lasting_records(spark.createDataFrame(kept + log[start:start + 300], CHANGE_LOG), b).collect()]
        expected = model.replay([dict(zip(PRODUCT.fieldNames(), r)) for r in base],
                                [dict(zip(CHANGE_LOG.fieldNames(), r)) for r in log[:start + 300]],
                                [dict(zip(TAX_BRACKET.fieldNames(), r)) for r in BRACKETS])
        got = replay_changes(p, spark.createDataFrame(kept, CHANGE_LOG), b).collect()
        assert {r["product_code"]: r.asDict() for r in got} == expected
    assert len(kept) < len(log) / 2
