"""Streaming jobs: results equal batch or brute-force answers after the input
arrives in several batches with a restart in between."""

import datetime as dt
import os
import tempfile
import time
from collections import Counter
from decimal import Decimal as D

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.plans import price_lists, snapshots
from bracketry.plans import streams as S
from bracketry.schemas import CHANGE_LOG, PRODUCT, TAX_BRACKET
from bracketry.streaming import jobs, sessions
from bracketry.streaming.sinks import KeyedTable, OnceTable
from conftest import data_dir
import model

HOUR = pd.Timedelta(hours=1)
any_landing = pytest.mark.parametrize("landing", [None, [2, 0, 3, 1]], ids=["in order", "out of order"])


def _stage(table: str, dataset: str, parts: int, order_col: str):
    """Split a table into landing-ordered files, repeating one row of the first
    file in the second (a redelivered copy arriving in a later batch)."""
    src = pq.read_table(os.path.join(data_dir(dataset), f"{table}.parquet"))
    df = src.to_pandas().sort_values(order_col, kind="stable").reset_index(drop=True)
    chunks = [df.iloc[int(len(df) * k / parts):int(len(df) * (k + 1) / parts)] for k in range(parts)]
    copy = chunks[0].iloc[[-1]]
    chunks[1] = pd.concat([copy, chunks[1]])
    return src.schema, chunks


def _land(folder, table, schema, chunks, start):
    for k, chunk in enumerate(chunks):
        path = os.path.join(folder, f"{table}-{start + k:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
        stamp = time.time() - 1000 + start + k
        os.utime(path, (stamp, stamp))


def _run_twice(spark, job, table, dataset="sf0.001", order_col="received_at", parts=4, landing=None):
    schema, chunks = _stage(table, dataset, parts, order_col)
    if landing is not None:
        chunks = [chunks[i] for i in landing]
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    half = parts // 2
    _land(src, table, schema, chunks[:half], 0)
    job(spark, data_dir(dataset), source_dir=src, out_dir=out, max_files_per_trigger=1)
    _land(src, table, schema, chunks[half:], half)
    return job(spark, data_dir(dataset), source_dir=src, out_dir=out, max_files_per_trigger=1)


def _log(dataset="sf0.001"):
    df = pq.read_table(os.path.join(data_dir(dataset), "change_log.parquet")).to_pandas()
    return df.drop_duplicates("seq")


def _utc(ts):
    t = pd.Timestamp(ts)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stream_reprice_equals_batch_replay(spark, dataset):
    got = {r["product_code"]: r.asDict()
           for r in _run_twice(spark, S.stream_reprice_changes, "change_log", dataset).collect()}
    d = data_dir(dataset)
    prows = [r.asDict() for r in spark.read.parquet(f"{d}/product.parquet").collect()]
    lrows = [r.asDict() for r in spark.read.parquet(f"{d}/change_log.parquet").collect()]
    brows = [r.asDict() for r in spark.read.parquet(f"{d}/tax_bracket.parquet").collect()]
    assert got == model.replay(prows, lrows, brows)


def test_stream_reprice_with_batches_landing_out_of_order(spark):
    got = {r["product_code"]: r.asDict()
           for r in _run_twice(spark, S.stream_reprice_changes, "change_log", landing=[2, 0, 3, 1]).collect()}
    d = data_dir("sf0.001")
    prows = [r.asDict() for r in spark.read.parquet(f"{d}/product.parquet").collect()]
    lrows = [r.asDict() for r in spark.read.parquet(f"{d}/change_log.parquet").collect()]
    brows = [r.asDict() for r in spark.read.parquet(f"{d}/tax_bracket.parquet").collect()]
    assert got == model.replay(prows, lrows, brows)


@any_landing
def test_stream_dedup_emits_each_seq_once(spark, landing):
    got = _run_twice(spark, S.stream_dedup_changes, "change_log", landing=landing)
    seqs = [r["seq"] for r in got.select("seq").collect()]
    assert len(seqs) == len(set(seqs)) == len(_log())


@any_landing
def test_stream_late_alerts(spark, landing):
    got = {r["seq"]: r["lateness_seconds"] for r in _run_twice(spark, S.stream_late_change_alerts, "change_log", landing=landing).collect()}
    log = _log()
    late = log[(log.received_at - log.changed_at) > HOUR]
    expected = {int(s): int((r - c).total_seconds() // 1) for s, r, c in zip(late.seq, late.received_at, late.changed_at)}
    assert got == expected


@any_landing
def test_stream_windowed_counts(spark, landing):
    got = {(_utc(r["window_start"]), r["op"]): r["records"]
           for r in _run_twice(spark, S.stream_change_counts_windowed, "change_log", landing=landing).collect()}
    log = _log()
    ok = log[(log.received_at - log.changed_at) <= HOUR]
    hours = ok.changed_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
    expected = Counter(zip(hours, ok.op))
    assert got == dict(expected)


def test_stream_latest_price(spark):
    got = {r["product_code"]: (r["seq"], r["base_price"]) for r in _run_twice(spark, S.stream_latest_price, "change_log").collect()}
    log = _log()
    sets = log[log.sets_price].sort_values("seq").groupby("product_code").tail(1)
    expected = {c: (int(s), p) for c, s, p in zip(sets.product_code, sets.seq, sets.base_price)}
    assert got == expected


@any_landing
def test_stream_edit_sessions(spark, landing):
    got = Counter((r["product_code"], _utc(r["session_start"]), _utc(r["session_end"]), r["records"], r["price_sets"])
                  for r in _run_twice(spark, S.stream_edit_sessions, "change_log", landing=landing).collect())
    log = _log().sort_values(["product_code", "changed_at", "seq"])
    expected = Counter()
    gap = pd.Timedelta(minutes=30)
    for code, g in log.groupby("product_code"):
        start = last = None
        n = ps = 0
        for t, sp in zip(g.changed_at, g.sets_price):
            t = _utc(t)
            if last is not None and t - last >= gap:
                expected[(code, start, last + gap, n, ps)] += 1
                start, n, ps = t, 0, 0
            if start is None:
                start = t
            last = t
            n += 1
            ps += int(sp)
        expected[(code, start, last + gap, n, ps)] += 1
    assert got == expected


@any_landing
def test_stream_hourly_top_products(spark, landing):
    got = {(_utc(r["window_start"]), r["rank"]): (r["product_code"], r["records"])
           for r in _run_twice(spark, S.stream_hourly_top_products, "change_log", landing=landing).collect()}
    log = _log()
    log = log.assign(h=log.changed_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h"))
    counts = log.groupby(["h", "product_code"]).size().reset_index(name="n")
    expected = {}
    for h, g in counts.groupby("h"):
        g = g.sort_values(["n", "product_code"], ascending=[False, True]).head(3)
        for rank, (c, n) in enumerate(zip(g.product_code, g.n), start=1):
            expected[(h, rank)] = (c, int(n))
    assert got == expected


def test_stream_apply_price_lists_equals_batch(spark):
    got = sorted(tuple(r) for r in _run_twice(spark, S.stream_apply_price_lists, "price_list",
                                              order_col="submitted_at").collect())
    batch = sorted(tuple(r) for r in price_lists.apply_price_list(spark, data_dir("sf0.001")).collect())
    assert got == batch


@any_landing
@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_stream_ingest_feed_equals_batch(spark, dataset, landing):
    got = sorted(tuple(r) for r in _run_twice(spark, S.stream_ingest_product_feed, "product_feed", dataset,
                                              order_col="submitted_at", landing=landing).collect())
    batch = sorted(tuple(r) for r in snapshots.ingest_product_feed(spark, data_dir(dataset)).collect())
    assert got == batch


@any_landing
def test_finished_windows_are_complete_and_final(spark, landing):
    """After every file, all hours that no record can join any more are in the table, with their counts so far."""
    schema, chunks = _stage("change_log", "sf0.001", 4, "received_at")
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    for k, part in enumerate(landing or range(4)):
        _land(src, "change_log", schema, [chunks[part]], k)
        S.stream_change_counts_windowed(spark, data_dir("sf0.001"), source_dir=src, out_dir=out)
        log = pd.concat([chunks[i] for i in (landing or range(4))[:k + 1]]).drop_duplicates("seq")
        ok = log[(log.received_at - log.changed_at) <= HOUR]
        hours = ok.changed_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.floor("h")
        expected = {key: n for key, n in Counter(zip(hours, ok.op)).items() if key[0] + 2 * HOUR <= _utc(log.received_at.max())}
        finished = jobs.HourlyCounts(out)
        got = {(_utc(r["window_start"]), r["op"]): r["records"] for r in finished.finished_windows(spark).collect()}
        assert got == expected
        if landing is None:  # in landing order, no hour is ever written twice
            assert finished.finished.read_rows(spark).count() == len(expected)


def test_sessions_across_a_clock_change(spark):
    """Two records 20 minutes apart while New York's clocks go forward are one session."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = 1772953200_000_000  # 2026-03-08 07:00 UTC, when the clocks change
        rows = [("P", at - 600_000_000, at - 600_000_000, 1, 0) for at in (first, first + 1_200_000_000, first + 9_000_000_000)]
        merged = sessions.merge_intervals(spark.createDataFrame(
            rows, "product_code string, start long, last long, records long, price_sets long"))
        assert sorted((r["start"] - first, r["records"]) for r in merged.collect()) == [(-600_000_000, 2), (8_400_000_000, 1)]
        got = _run_twice(spark, S.stream_edit_sessions, "change_log")
        assert got.agg({"records": "sum"}).first()[0] == len(_log())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stored_rows_of_a_key_are_read_without_the_rest(spark, tmp_path):
    store = KeyedTable(str(tmp_path), T.StructType().add("id", "long").add("code", "string"), "code", parts=16)
    rows = spark.range(900).select("id", (F.col("id") % 90).cast("string").alias("code"))
    for batch in range(3):
        store.write(rows.where(F.col("id") % 3 == batch), batch)
    store.write(rows, 2)  # a retried batch
    late = spark.createDataFrame([("7",), ("no such code",)], "code string")
    got = store.read_keys(late, up_to=2)
    assert sorted(r["id"] for r in got.collect()) == list(range(7, 900, 90))
    assert len(got.inputFiles()) * 5 < len(spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).inputFiles())
    assert store.read_keys(late, up_to=0).count() == 0
    assert store.read_keys(late.limit(0), up_to=2).count() == 0


def test_a_late_record_meets_little_of_a_long_history(spark, tmp_path):
    """An invented product with 3,000 price changes in twelve batches, then one record from before them all."""
    code, at = "HOT", dt.datetime(2026, 1, 1)
    schema = PRODUCT.fieldNames()
    base = spark.createDataFrame([(code, "n", "c", D("1.00"), None, None, None)], PRODUCT)
    brackets = spark.createDataFrame([(1, "all", D("0.00"), D("99.99"), D("0.1000"))], TAX_BRACKET)
    log = [(s, code, "U", "user", s % 9 == 0, True, f"n{s}" if s % 9 == 0 else None, None, D(s % 5000).scaleb(-2), at, at)
           for s in range(10, 3010)]
    stream = jobs.RepriceChanges(base, brackets, str(tmp_path))
    for batch in range(12):
        stream(spark.createDataFrame(log[batch * 250:batch * 250 + 250], CHANGE_LOG), batch)
    assert stream.lasting(12).count() <= 3
    late = (5, code, "D", "user", False, False, None, None, None, at, at)
    stream(spark.createDataFrame([late], CHANGE_LOG), 12)
    assert stream.latest().count() == 0
    born = (6, code, "I", "user", True, True, "new", "c2", D("2.00"), at, at)
    stream(spark.createDataFrame([born], CHANGE_LOG), 13)
    rows = [dict(zip(CHANGE_LOG.fieldNames(), r)) for r in [*log, late, born]]
    want = model.replay([dict(zip(schema, r)) for r in base.collect()], rows, [r.asDict() for r in brackets.collect()])
    assert {r["product_code"]: r.asDict() for r in stream.latest().collect()} == want


def test_files_opened_for_a_batch_do_not_grow_with_the_batches(spark, tmp_path):
    kind = T.StructType().add("id", "long").add("landed", "timestamp")
    store, opened = OnceTable(str(tmp_path), kind, "id", "landed"), []
    for week in range(8):
        at = dt.datetime(2026, 1, 1) + dt.timedelta(days=7 * week)
        for part in range(2):
            batch = spark.createDataFrame([(100 * week + i, at + dt.timedelta(hours=i)) for i in range(5 * part, 5 * part + 9)], kind)
            opened.append(len(store.stored(batch, 2 * week + part).inputFiles()))
            assert store.take(batch, 2 * week + part).count() == (5 if part else 9)
    assert max(opened) <= 2 and opened[-1] == opened[1]
