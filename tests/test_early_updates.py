"""Early updates equal a record-by-record search, however the records are batched."""

import datetime as dt
import random
import tempfile

import pytest

from bracketry.plans import streams
from bracketry.schemas import CHANGE_LOG
from bracketry.streaming.early_updates import EarlyUpdates, leading_inserts
from test_streaming import _log, _run_twice, any_landing

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _expected(records, known):
    """(seq, code, changed_at) -> seq of the insert, searching all records for each update."""
    inserts = [r for r in records if r[2] == "I"]
    out = {}
    for seq, code, op, at in records:
        own = [i for i in inserts if code is not None and i[1] == code]
        if op == "U" and code not in known and not any(i[0] < seq for i in own):
            near = [i[0] for i in own if at is not None and i[3] is not None and i[3] <= at + 7 * DAY]
            out[seq, code, at] = min(near, default=None)
    return out


def _batch(spark, records):
    rows = [(s, c, op, "user", False, False, None, None, None, at, at) for s, c, op, at in records]
    return spark.createDataFrame(rows, CHANGE_LOG)


@pytest.mark.parametrize("seed", range(4))
def test_random_records_in_any_batches(spark, seed):
    """Made-up logs whose times hardly follow seq, with copies, missing codes and missing times."""
    rng = random.Random(seed)
    records = [(seq, rng.choice(["A", "A", "A", "B", "C", "D", None]), rng.choices("IUD", [1, 6, 1])[0],
                None if rng.random() < 0.05 else START + rng.randrange(40) * DAY) for seq in range(120)]
    landed = records + rng.sample(records, 20)
    rng.shuffle(landed)
    product = spark.createDataFrame([("C",), (None,)], "product_code string")
    handler = EarlyUpdates(product, tempfile.mkdtemp(prefix="early-", dir="/tmp"))
    for n in range(4):
        handler(_batch(spark, landed[n * 35:(n + 1) * 35]), n)
        handler(_batch(spark, landed[n * 35:(n + 1) * 35]), n)  # a batch may be run again
        got = {(r["seq"], r["product_code"], r["changed_at"] and r["changed_at"].astimezone(dt.timezone.utc)): r["insert_seq"]
               for r in handler.current(spark).collect()}
        assert got == _expected(set(landed[:(n + 1) * 35]), {"C"})


@any_landing
def test_files_in_any_order_with_a_restart(spark, landing):
    got = {(r["seq"], r["insert_seq"])
           for r in _run_twice(spark, streams.stream_updates_before_insert, "change_log", landing=landing).collect()}
    once = {(r["seq"], r["insert_seq"])
            for r in _run_twice(spark, streams.stream_updates_before_insert, "change_log", parts=2).collect()}
    assert got == once
    assert {s for s, _ in got} <= set(_log().seq)


def test_inserts_in_time_order_leave_one_row(spark):
    """A code inserted again and again is remembered by its first insert alone."""
    inserts = spark.range(5000).selectExpr("'A' AS product_code", "id * 3600000000 AS at", "id AS seq")
    assert [tuple(r) for r in leading_inserts(inserts).collect()] == [("A", 0, 0)]
