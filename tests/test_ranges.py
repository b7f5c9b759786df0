"""Range joins: the binned plan used for large range tables returns exactly
what the broadcast nested-loop plan returns."""

from collections import Counter
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bracketry.operators import checks
from bracketry.operators.ranges import find_overlaps, range_join

cents = st.integers(min_value=-500, max_value=5000)
money = st.one_of(st.none(), cents.map(lambda c: D(c).scaleb(-2)))
ranges_st = st.lists(st.tuples(money, money), min_size=0, max_size=12)
values_st = st.lists(st.one_of(money, st.integers(-50000, 500000).map(lambda c: D(c).scaleb(-4))), max_size=40)


def _frames(spark, ranges, values):
    r = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(ranges)],
                              "rid int, lo decimal(10,2), hi decimal(10,2)")
    v = spark.createDataFrame([(i, x) for i, x in enumerate(values)], "vid int, v decimal(12,4)")
    return r, v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ranges=ranges_st, values=values_st)
def test_binned_equals_broadcast(spark, ranges, values):
    r, v = _frames(spark, ranges, values)
    for how in ("inner", "left"):
        small = range_join(v, r, F.col("v"), "lo", "hi", how)
        binned = range_join(v, r, F.col("v"), "lo", "hi", how, max_broadcast_ranges=-1)
        key = ["vid", "rid"]
        assert Counter(map(tuple, small.select(*key).collect())) == Counter(map(tuple, binned.select(*key).collect()))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(cents, unique=True, max_size=14), values=values_st)
def test_sweep_equals_broadcast(spark, edges, values):
    """Ranges that touch but never overlap, some of one value, with a value that holds most rows."""
    edges = [D(e).scaleb(-2) for e in sorted(edges)]
    ranges = [(lo, hi - D("0.01")) for lo, hi in zip(edges, edges[1:])][::2] + [(e, e) for e in edges[1::2]] + [(None, D(1)), (D(9), D(8))]
    ranges = [r for i, r in enumerate(ranges) if all(None in (*r, *o) or r[1] < o[0] or o[1] < r[0] for o in ranges[:i])]
    r, v = _frames(spark, ranges, values + values[:1] * 50)
    for how in ("inner", "left"):
        small, swept = (range_join(v, r, F.col("v"), "lo", "hi", how, max_broadcast_ranges=n).select("vid", "v", "rid").collect() for n in (99, -1))
        assert Counter(map(tuple, small)) == Counter(map(tuple, swept))


def test_binned_plan_has_no_cartesian_product(spark):
    r, v = _frames(spark, [(D("0.00"), D("99.99"))], [D("1.00")])
    plan = range_join(v, r, F.col("v"), "lo", "hi", "inner", max_broadcast_ranges=-1)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_overlaps_and_gaps(spark):
    b = spark.createDataFrame([
        (1, "a", D("0.00"), D("2.99"), D("0.04")), (2, "b", D("2.99"), D("5.00"), D("0.06")),
        (3, "c", D("7.00"), D("9.99"), None), (4, "d", None, D("1.00"), D("0.01")),
        (5, "e", D("8.00"), D("6.00"), D("0.01"))], "tax_bracket_id int, bracket_name string, "
        "min_price decimal(10,2), max_price decimal(10,2), tax_rate decimal(5,4)")
    assert [tuple(r) for r in find_overlaps(b, "tax_bracket_id", "min_price", "max_price").collect()] == [(1, 2)]
    got = {(r["kind"], r["bracket_id"], r["other_id"], r["gap_from"], r["gap_to"])
           for r in checks.bracket_problems(b).collect()}
    assert got == {("overlap", 1, 2, None, None), ("null_bound", 4, None, None, None),
                   ("reversed", 5, None, None, None), ("null_rate", 3, None, None, None),
                   ("gap", None, None, D("5.01"), D("6.99"))}
