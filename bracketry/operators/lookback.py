"""The lowest value of a key within a time before each row, whatever order the rows were made in.

"Lowest price of the last thirty days" asks for rows that come earlier in the
log *and* are recent enough in time. Log order and time differ, so no window
frame states both conditions. But a value counts if its latest occurrence is
recent enough, and that can be aggregated.

Each key's rows are cut into strips of consecutive rows. Inside a strip, a short
window compares row by row. For everything before the strip, only the latest time
of each value matters, and of these only values below all that occurred later.
Such lists are kept for aligned groups of 1, 2, 4, ... strips, so each strip puts
all its past together from a few lists. However many rows a key has, no task
holds them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketry.runtime import materialize

#: Consecutive rows of a key that are compared with each other directly.
STRIP_ROWS = 64


def _useful(times: DataFrame, group: list[str]) -> DataFrame:
    """Only values that occurred later than every lower value; the others never are the lowest."""
    lower = Window.partitionBy(*group).orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.max("_time").over(lower)
    return times.withColumn("_beaten", beaten).where(F.col("_beaten").isNull() | (F.col("_time") > F.col("_beaten"))).drop("_beaten")


def _latest(rows: DataFrame, group: list[str]) -> DataFrame:
    return _useful(rows.groupBy(*group, "_value").agg(F.max("_time").alias("_time")), group)


def lowest_since(rows: DataFrame, key: str, block: str, order: str, value: Column, time: Column, since: Column,
                 name: str, strip_rows: int = STRIP_ROWS) -> DataFrame:
    """Add ``name``: the lowest ``value`` among this row and the rows of its key before it whose ``time`` is after ``since``.

    ``order`` ranks the rows of a key, without ties; ``block`` cuts the rows of
    large keys in that order (see ``scan.hot_key_blocks``). ``time`` and
    ``since`` are numbers. Null values are left out; the result is NULL where
    ``since`` is, and where no value is left.
    """
    in_block = Window.partitionBy(key, block).orderBy(order)
    rows = materialize(rows.withColumns({"_value": value, "_time": time, "_since": since})
                       .withColumn("_part", F.floor((F.row_number().over(in_block) - 1) / strip_rows)))
    most_parts, most_blocks = rows.agg(F.max("_part"), F.max(block)).first()
    part_bits = int(most_parts or 0).bit_length()
    rows = rows.withColumn("_strip", F.shiftleft(F.col(block).cast("long"), part_bits) + F.col("_part"))
    levels = part_bits + int(most_blocks or 0).bit_length()

    strip = [key, "_strip"]
    so_far = Window.partitionBy(*strip).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.collect_list(F.when(F.col("_value").isNotNull(), F.struct("_value", "_time"))).over(so_far)
    near = rows.withColumn("_near", F.when(F.col("_since").isNotNull(), seen))
    if levels:
        near = near.join(_before_strips(rows, key, levels), strip, "left")
    else:
        near = near.withColumn("_far", F.lit(None).cast(near.schema["_near"].dataType))

    def lowest(seen: str) -> Column:
        return F.array_min(F.transform(F.filter(seen, lambda x: x["_time"] > F.col("_since")), lambda x: x["_value"]))

    return near.withColumn(name, F.least(lowest("_near"), lowest("_far"))).drop(
        "_value", "_time", "_since", "_part", "_strip", "_near", "_far")


def _before_strips(rows: DataFrame, key: str, levels: int) -> DataFrame:
    """``_far`` of every strip that asks for the past: the useful values of all strips before it.

    Level l groups 2^l strips. The strips before strip b are one group for each
    bit set in b, always one with an even number.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")
    group = [key, "_level", "_group"]
    long = rows.where("_strip > 0").select(key).distinct()
    times = _latest(rows.where("_value is not null").join(long, key, "left_semi"), [key, "_strip"])
    lists = _latest(times.select("*", level).withColumn("_group", F.expr("shiftright(_strip, _level)"))
                    .where("_group % 2 = 0"), group)
    asking = rows.where("_since is not null and _strip > 0").groupBy(key, "_strip").agg(F.min("_since").alias("_oldest"))
    parts = (asking.select("*", level).withColumn("_group", F.expr("shiftright(_strip, _level) - 1"))
             .where("_group % 2 = 0"))
    past = parts.join(lists, group).where("_time > _oldest")
    return _latest(past, [key, "_strip"]).groupBy(key, "_strip").agg(F.collect_list(F.struct("_value", "_time")).alias("_far"))
