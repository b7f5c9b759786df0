"""Ordered scans and samples adapt to the number of rows and stay exact."""

from bisect import bisect_left

from pyspark.sql import functions as F

from bracketry.operators.scan import hot_key_blocks, max_before_in_order, order_blocks, order_ranges, range_of
from bracketry.operators.sketches import exact_sample


def test_ranges_grow_with_the_rows_and_hold_equal_shares(spark):
    rows = spark.range(20_000).select((F.col("id") * 7).alias("at"))
    assert len(order_ranges(rows, "at", min_ranges=4)) == 3
    cuts = order_ranges(rows, "at", min_ranges=4, rows_per_range=500)
    assert len(cuts) == 39
    sizes = [r["count"] for r in rows.groupBy(range_of(F.col("at"), cuts)).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 600
    assert order_ranges(rows.limit(0), "at") == []


def test_blocks_stay_small_beyond_the_finest_ranges(spark):
    """Blocks rise with the order and hold about the wanted rows, though there are only eight quantiles."""
    rows = spark.range(20_000).select((F.col("id") * F.col("id")).alias("at"))
    block = order_blocks(rows, "at", min_ranges=1, rows_per_range=100, finest=8)
    placed = rows.select("at", block.alias("b")).orderBy("at").collect()
    numbers = [r["b"] for r in placed]
    assert numbers == sorted(numbers)
    assert len(set(numbers)) > 150 and max(numbers.count(b) for b in set(numbers)) < 1_000
    same = spark.range(1_000).select(F.lit(5).cast("long").alias("at"))
    assert same.select(order_blocks(same, "at", min_ranges=1, rows_per_range=10, finest=4)).distinct().count() == 1


def test_range_lookup_equals_binary_search(spark):
    for cuts in ([], [5], [1, 4, 9, 10, 50], list(range(0, 300, 3))):
        got = spark.range(-3, 310).select("id", range_of(F.col("id"), cuts).alias("r")).collect()
        assert all(r["r"] == bisect_left(cuts, r["id"]) for r in got)


def test_max_before_sees_no_ties_in_any_range(spark):
    data = [(i * 37 % 101 // 2, i * 53 % 997) for i in range(400)]
    df = spark.createDataFrame(data, "at long, v long")
    for limits in ({"rows_per_range": 7}, {"rows_per_range": 10_000}, {"rows_per_range": 7, "finest": 4}):
        got = max_before_in_order(df, "at", "v", "m", min_ranges=1, **limits).collect()
        assert len(got) == len(data)
        assert all(r["m"] == max((v for at, v in data if at < r["at"]), default=None) for r in got)


def test_a_key_with_more_rows_than_a_task_should_take_is_split_whatever_its_share(spark):
    """One key holds 1/100 of the rows, below the share that alone makes it hot."""
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 100 == 0, "busy")
                                      .otherwise(F.col("id").cast("string")).alias("key"))

    def blocks(**limits):
        block = hot_key_blocks(rows, "key", "id", min_rows=10, **limits)
        return rows.where("key = 'busy'").select(block).distinct().count()
    assert blocks() == 1
    assert blocks(blocks=2, rows_per_block=50) == 4


def test_samples_have_the_exact_size_and_no_row_twice(spark):
    rows = spark.range(30_000)
    for n in (1, 300, 29_999, 40_000):
        ids = [r["id"] for r in exact_sample(rows, "id", n).collect()]
        assert len(ids) == len(set(ids)) == min(n, 30_000)
    assert exact_sample(rows.withColumn("key", F.lit("same")), "key", 500).count() == 500
