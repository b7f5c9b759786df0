"""Change-log replay jobs equal a record-by-record model of the rule."""

import datetime as dt
from collections import Counter

import pytest
from bracketry.operators import replay as R
from bracketry.plans import replay_jobs
from bracketry.sources.tables import read_table
from compare import last_states
from conftest import data_dir
import model

DATASETS = ["sf0.001", "odd"]


def _load(spark, dataset):
    d = data_dir(dataset)
    p, log, b = (read_table(spark, d, n) for n in ("product", "change_log", "tax_bracket"))
    return d, p, log, b, _rows(p), _rows(log), _rows(b)


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _table(df):
    return {r["product_code"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_replay_change_log_equals_model(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    got = _table(replay_jobs.replay_change_log(spark, d))
    assert got == model.replay(prows, lrows, brows)


@pytest.mark.parametrize("blocks,hot_min", [(1, 1), (3, 10), (64, 1)])
def test_block_split_does_not_change_result(spark, blocks, hot_min):
    _, p, log, b, prows, lrows, brows = _load(spark, "sf0.001")
    states = R.replay_states(p, log, b, hot_share=0.001, hot_min_rows=hot_min, blocks=blocks)
    assert _table(last_states(states)) == model.replay(prows, lrows, brows)


def test_final_table_needs_no_ordered_scan(spark):
    _, p, log, b, *_ = _load(spark, "sf0.001")
    plan = R.replay_changes(p, log, b)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "bracketry_" not in plan


@pytest.mark.parametrize("dataset", DATASETS)
def test_compacted_log_replays_to_the_same_table(spark, dataset):
    _, p, log, b, prows, lrows, brows = _load(spark, dataset)
    small = _rows(R.compact_log(p, log, b))
    assert len(small) == len({r["seq"] for r in small}) < len({r["seq"] for r in lrows})
    assert model.replay(prows, small, brows) == model.replay(prows, lrows, brows)


@pytest.mark.parametrize("dataset", DATASETS)
def test_change_effects_equal_model(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    _, effects, _ = model.replay_trace(prows, lrows, brows)
    expected = set()
    for seq, code, op, origin, sets_price, _, before, after in effects:
        old = before if op != "I" else None
        new = after if op != "D" else None

        def g(row, c):
            return None if row is None else row[c]
        refresh = op == "U" and bool(sets_price) and g(before, "base_price") == g(after, "base_price")
        expected.add((seq, code, op, origin, g(old, "base_price"), g(new, "base_price"),
                      g(old, "tax_bracket_id"), g(new, "tax_bracket_id"),
                      g(old, "final_price"), g(new, "final_price"), refresh))
    got = {tuple(r) for r in replay_jobs.change_effects(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_versions_equal_model(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    _, _, versions = model.replay_trace(prows, lrows, brows)
    expected = Counter()
    for code, hist in versions.items():
        for start, end, row in hist:
            expected[(code, start, end, *[row[c] for c in model.FIELDS])] += 1
    got = Counter(tuple(r) for r in replay_jobs.product_history_versions(spark, d).collect())
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_bracket_crossings_equal_model(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    _, effects, _ = model.replay_trace(prows, lrows, brows)
    expected = Counter()
    for seq, code, op, origin, sets_price, changed_at, before, after in effects:
        if op == "U" and before["tax_bracket_id"] != after["tax_bracket_id"]:
            day = changed_at.astimezone(dt.timezone.utc).date() if changed_at.tzinfo else changed_at.date()
            expected[(day, before["tax_bracket_id"], after["tax_bracket_id"])] += 1
    got = {(r["day"], r["old_bracket_id"], r["new_bracket_id"]): r["crossings"]
           for r in replay_jobs.bracket_crossing_counts(spark, d).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_as_of_incremental_and_batches(spark, dataset):
    d, _, log, _, prows, lrows, brows = _load(spark, dataset)
    cut = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    early = [r for r in lrows if r["changed_at"].replace(tzinfo=dt.timezone.utc) < cut]
    assert _table(replay_jobs.product_as_of_time(spark, d)) == model.replay(prows, early, brows)
    full = model.replay(prows, lrows, brows)
    assert _table(replay_jobs.replay_incremental(spark, d)) == full
    assert _table(replay_jobs.replay_in_batches(spark, d, batches=4)) == full


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_final_deltas_add_up_to_replayed_total(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    final = model.replay(prows, lrows, brows)
    start = sum(r["final_price"] or 0 for r in prows)
    end = sum(r["final_price"] or 0 for r in final.values())
    total = sum(r["final_delta"] for r in replay_jobs.daily_final_price_impact(spark, d).collect())
    assert total == end - start


@pytest.mark.parametrize("dataset", DATASETS)
def test_state_after_the_last_user_price_of_may(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    june = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    cut = max(r["seq"] for r in lrows if r["op"] == "U" and r["origin"] == "user" and r["sets_price"]
              and r["changed_at"].replace(tzinfo=dt.timezone.utc) < june)
    expected = model.replay(prows, [r for r in lrows if r["seq"] <= cut], brows)
    assert _table(replay_jobs.product_state_after_seq(spark, d)) == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_undone_week_lists_every_row_that_differs(spark, dataset):
    d, _, _, _, prows, lrows, brows = _load(spark, dataset)
    good = [r for r in lrows if not replay_jobs.BAD_FROM <= r["changed_at"].replace(tzinfo=dt.timezone.utc)
            < replay_jobs.BAD_UNTIL]
    old, new = model.replay(prows, lrows, brows), model.replay(prows, good, brows)
    expected = {}
    for code in set(old) | set(new):
        a, b = old.get(code), new.get(code)
        if a != b:
            expected[code] = {"product_code": code, "effect": "restored" if a is None else "removed" if b is None else "changed",
                              **{f"old_{c}": a and a[c] for c in model.FIELDS}, **{f"new_{c}": b and b[c] for c in model.FIELDS}}
    got = _table(replay_jobs.undo_bad_writes(spark, d))
    assert expected and got == expected
