"""Range joins: match a value to the closed intervals ``lo <= value <= hi`` holding it.

Spark has no interval join.  Three plans are used, chosen by a size check on the
range table and by whether ranges overlap:

* few ranges (the usual case: a bracket table is a small, fixed dimension):
  broadcast the ranges and test ``between`` in a nested loop next to each
  streamed row -- no shuffle of the large side;
* many ranges, none overlapping: a sweep.  The one range that can hold a value is
  the last to start at or below it.  Distinct values and range starts are swept
  together in slices, the open range is carried from slice to slice, and each row
  then moves once, to meet the range of its value;
* many ranges, some overlapping: an exact, uncapped equi-join on a dyadic decomposition.  Values
  are put on an integer grid (``floor(value * unit)``).  Every range splits into
  at most two aligned power-of-two blocks per level; every value lies in
  exactly one block per level.  Joining on ``(level, block)`` finds each
  holding range exactly once, so nothing is deduplicated and no range is
  capped, however wide.  ``between`` stays as the exact residual test.

A NULL value or bound matches nothing; a reversed range (lo > hi) holds nothing.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.operators.scan import last_before, order_ranges, range_of
from bracketry.runtime import materialize

# Ranges up to this many rows are broadcast; above it the binned plan is used.
DEFAULT_MAX_BROADCAST_RANGES = 100_000


_ROW_COUNTS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """Row count of a (small) DataFrame, counted once per DataFrame object."""
    n = _ROW_COUNTS.get(df)
    if n is None:
        n = df.count()
        _ROW_COUNTS[df] = n
    return n


def small(df: DataFrame, sized: DataFrame | None = None,
          max_rows: int = DEFAULT_MAX_BROADCAST_RANGES) -> DataFrame:
    """``df`` hinted for broadcast when ``sized`` (``df`` itself by default, or
    the table it was derived from row for row) has at most ``max_rows`` rows;
    otherwise ``df`` unchanged, left to a shuffled join."""
    return F.broadcast(df) if row_count(sized if sized is not None else df) <= max_rows else df


def _floor_div(x: Column, m: Column) -> Column:
    return ((x - F.pmod(x, m)) / m).cast("bigint")


def _pow2(level: str) -> Column:
    return F.expr(f"shiftleft(CAST(1 AS BIGINT), {level})")


def _grid(value: Column, unit: int) -> Column:
    return F.floor(value * F.lit(unit)).cast("bigint")


def range_join(df: DataFrame, ranges: DataFrame, value: Column, lo: str, hi: str,
               how: str = "inner", unit: int = 100,
               max_broadcast_ranges: int = DEFAULT_MAX_BROADCAST_RANGES,
               ranges_rows: int | None = None) -> DataFrame:
    """Join each row of ``df`` to the rows of ``ranges`` whose closed range holds ``value``.

    ``how`` is ``inner`` or ``left``.  Column names of the two sides must not
    collide.  ``unit`` is the grid of the plans for many ranges (100 for cents); it only
    affects speed, never the result.  ``ranges_rows`` passes a known row count
    of ``ranges`` so that the size check needs no job.
    """
    if how not in ("inner", "left"):
        raise ValueError("range_join supports inner and left joins")
    n = row_count(ranges) if ranges_rows is None else ranges_rows
    if n <= max_broadcast_ranges:
        cond = value.between(F.col(lo), F.col(hi))
        return df.join(F.broadcast(ranges), cond, how)
    valid = ranges.where(F.col(lo) <= F.col(hi))
    found = _sweep(df, valid, value, lo, hi, unit)
    if found is None:
        return _binned_range_join(df, ranges, value, lo, hi, how, unit)
    # The digest makes Spark deal out both sides anew, so that it can split the rows of a very common value.
    digest = F.xxhash64("_rj_v").alias("_rj_digest")
    rows = df.withColumn("_rj_v", value.cast(found.schema["_rj_v"].dataType))
    return (rows.select("*", digest).join(found.select("*", digest), ["_rj_v", "_rj_digest"], how)
            .select(*df.columns, *ranges.columns))


def _sweep(df: DataFrame, ranges: DataFrame, value: Column, lo: str, hi: str, unit: int) -> DataFrame | None:
    """Each distinct value (``_rj_v``) that a range holds, with that range; None if two ranges overlap."""
    values = df.select(value.alias("_rj_v")).where("_rj_v is not null").distinct()
    starts = ranges.select(F.col(lo).alias("_rj_v"), F.struct(*ranges.columns).alias("_rj_range"))
    points = materialize(values.unionByName(starts, allowMissingColumns=True).withColumns({
        "_rj_all": F.lit(0), "_rj_grid": _grid(F.col("_rj_v"), unit),
        # a range that starts at a value comes before it
        "_rj_at": F.struct("_rj_v", F.col("_rj_range").isNull().alias("is_value"))}))
    points = points.withColumn("_rj_slice", range_of(F.col("_rj_grid"), order_ranges(points, "_rj_grid")))
    swept = materialize(last_before(points, "_rj_all", "_rj_slice", "_rj_at", {"_rj_open": F.col("_rj_range")})
                        .where(F.col("_rj_v") <= F.col(f"_rj_open.{hi}")))
    # Ranges in order of their starts overlap somewhere only if two neighbours do.
    if not swept.where("_rj_range is not null").isEmpty():
        return None
    return swept.select("_rj_v", "_rj_open.*")


def _binned_range_join(df, ranges, value, lo, hi, how, unit):
    valid = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    a = _grid(F.col(lo), unit)
    b = _grid(F.col(hi), unit)
    width = valid.select(F.max(b - a + 1).alias("w")).first()["w"] or 1
    top = max(int(width).bit_length(), 1)

    levels = F.sequence(F.lit(0), F.lit(top))
    blocks = (
        valid.withColumn("_rj_a", a).withColumn("_rj_b", b)
        .withColumn("_rj_level", F.explode(levels))
        .withColumn("_rj_size", _pow2("_rj_level"))
        # blocks of this level lying wholly inside [a, b]
        .withColumn("_rj_first", -_floor_div(-F.col("_rj_a"), F.col("_rj_size")))
        .withColumn("_rj_last", _floor_div(F.col("_rj_b") + 1, F.col("_rj_size")) - 1)
        .where(F.col("_rj_first") <= F.col("_rj_last"))
        # only the two blocks at each end can lack an inside parent
        .withColumn("_rj_block", F.explode(F.array_distinct(F.array(
            F.col("_rj_first"), F.least(F.col("_rj_first") + 1, F.col("_rj_last")),
            F.greatest(F.col("_rj_last") - 1, F.col("_rj_first")), F.col("_rj_last")))))
        .withColumn("_rj_psize", F.col("_rj_size") * 2)
        .withColumn("_rj_parent", _floor_div(F.col("_rj_block"), F.lit(2)))
        .where(
            (F.col("_rj_level") == top)
            | (F.col("_rj_parent") < -_floor_div(-F.col("_rj_a"), F.col("_rj_psize")))
            | (F.col("_rj_parent") > _floor_div(F.col("_rj_b") + 1, F.col("_rj_psize")) - 1))
        .drop("_rj_a", "_rj_b", "_rj_size", "_rj_first", "_rj_last", "_rj_psize", "_rj_parent")
    )
    probes = (
        df.withColumn("_rj_v", _grid(value, unit))
        .where(F.col("_rj_v").isNotNull())
        .withColumn("_rj_level", F.explode(levels))
        .withColumn("_rj_block", _floor_div(F.col("_rj_v"), _pow2("_rj_level")))
    )
    cond = ((probes["_rj_level"] == blocks["_rj_level"]) & (probes["_rj_block"] == blocks["_rj_block"])
            & value.between(blocks[lo], blocks[hi]))
    hits = probes.join(blocks, cond, "inner").drop("_rj_v", "_rj_level", "_rj_block")
    if how == "inner":
        return hits
    # left: add back, once each, the rows no range holds.  Rows are matched on
    # all their columns, NULL-safe, so repeated input rows stay repeated.
    hit_rows = hits.select(*df.columns).distinct()
    same = [df[c].eqNullSafe(hit_rows[c]) for c in df.columns]
    missed = df.join(hit_rows, same, "left_anti")
    for c in ranges.columns:
        missed = missed.withColumn(c, F.lit(None).cast(ranges.schema[c].dataType))
    return hits.unionByName(missed)


def find_overlaps(ranges: DataFrame, id_col: str, lo: str, hi: str) -> DataFrame:
    """Unordered pairs ``(id, other_id)``, id < other_id, of ranges sharing a value.

    Two valid closed ranges overlap exactly when one holds the other's lower
    bound, so this is a range join of lower bounds against the ranges.
    """
    valid = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    points = valid.select(F.col(id_col).alias("_ov_id"), F.col(lo).alias("_ov_point"))
    others = valid.select(F.col(id_col).alias("_ov_other"), F.col(lo).alias("_ov_lo"), F.col(hi).alias("_ov_hi"))
    pairs = range_join(points, others, F.col("_ov_point"), "_ov_lo", "_ov_hi", "inner")
    return (
        pairs.where(F.col("_ov_id") != F.col("_ov_other"))
        .select(F.least("_ov_id", "_ov_other").alias("bracket_id"),
                F.greatest("_ov_id", "_ov_other").alias("other_id"))
        .distinct()
    )


def assert_no_overlaps(ranges: DataFrame, id_col: str, lo: str, hi: str) -> None:
    """Fail when two ranges share a value: the owning range would be ambiguous
    and a left range join would duplicate rows."""
    sample = find_overlaps(ranges, id_col, lo, hi).limit(1).collect()
    if sample:
        r = sample[0]
        raise ValueError(f"ranges {r['bracket_id']} and {r['other_id']} overlap")
