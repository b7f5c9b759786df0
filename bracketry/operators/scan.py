"""Ordered per-key scans that stay parallel under key skew.

Many change-log questions ask, for each record, "what was the last value set
for this key before this record?"  A window partitioned by the key answers it,
but puts every record of a key into one task -- and one product may hold a
tenth or more of the log.  ``last_before`` splits each key into blocks of
consecutive order values and scans in two levels:

1. within each (key, block): a running ``last(..., ignorenulls)`` window;
2. per (key, block): the block's last value (a partial aggregate); then, per
   key, a window over the *block summaries* (one row per block, so at most the
   number of blocks per key) gives the value entering each block;
3. the entry value is joined back on (key, block) and fills in where the block
   itself had no earlier value.

The records move once, hash-partitioned on (key, block), for the local windows
and block aggregates of a scan; after that only block summaries move.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def last_before(df: DataFrame, key: str, block: str, order: str, events: Mapping[str, Column],
                reverse: bool = False, inclusive: bool = False) -> DataFrame:
    """For every row, add column ``name`` per entry of ``events``: the value of
    the event expression at the latest earlier row of the same key (by
    ``order``) where it is not NULL, or NULL if there is none.

    ``reverse`` scans towards later rows instead ("next value after").
    ``inclusive`` lets a row see its own event.  Blocks must be ordered like
    ``order`` within a key (block b holds only orders below those of block b+1).
    """
    names = list(events)
    ev = {n: f"_ev_{n}" for n in names}
    base = df.withColumns({ev[n]: events[n] for n in names})
    o = F.col(order).desc() if reverse else F.col(order).asc()
    end = 0 if inclusive else -1
    w_local = Window.partitionBy(key, block).orderBy(o).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumns({f"_loc_{n}": F.last(F.col(ev[n]), ignorenulls=True).over(w_local) for n in names})

    pick = F.min_by if reverse else F.max_by
    summary = base.groupBy(key, block).agg(*[
        pick(F.col(ev[n]), F.when(F.col(ev[n]).isNotNull(), F.col(order))).alias(f"_blk_{n}") for n in names])
    b = F.col(block).desc() if reverse else F.col(block).asc()
    w_blocks = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    entry = summary.select(key, block, *[
        F.last(F.col(f"_blk_{n}"), ignorenulls=True).over(w_blocks).alias(f"_in_{n}") for n in names])

    out = local.join(entry, [key, block], "left")
    return out.withColumns({n: F.coalesce(F.col(f"_loc_{n}"), F.col(f"_in_{n}")) for n in names}).drop(
        *ev.values(), *[f"_loc_{n}" for n in names], *[f"_in_{n}" for n in names])


def hot_key_blocks(df: DataFrame, key: str, order: str, max_share: float = 1 / 64,
                   min_rows: int = 1_000, blocks: int = 64,
                   rows_per_block: int = 1_000_000) -> Column:
    """A block column for ``last_before``: 0 for ordinary keys, and blocks 1, 2,
    ... of equal order range for each hot key: at least ``blocks`` of them, and
    as many as keep a block at about ``rows_per_block`` rows.

    A key is hot if it holds more than ``max_share`` of the rows (and over
    ``min_rows``) or, in a large table, a sixteenth of that share and more rows
    than one task should take, ``blocks * rows_per_block``.

    Candidates come from Spark's frequent-items sketch (one pass, bounded
    memory, no shuffle); one grouped count over the candidates and "all other
    keys" then gives exact counts and order ranges.  At most ``16 / max_share``
    keys can qualify, so what reaches Spark's driver is bounded at any data size.
    """
    cands = [c for c in (df.stat.freqItems([key], max(max_share / 16, 1e-4)).first()[0] or []) if c is not None]
    if not cands:
        return F.lit(0).cast("int")
    group = F.when(F.col(key).isin(cands), F.col(key))
    stats = (df.groupBy(group.alias("_hk")).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"),
                                                F.max(order).alias("hi")).collect())
    total = sum(r["n"] for r in stats)
    threshold = min(max(int(total * max_share), min_rows), blocks * rows_per_block)
    hot = [r for r in stats if r["_hk"] is not None and r["n"] > threshold]
    if not hot:
        return F.lit(0).cast("int")
    expr = None
    for r in sorted(hot, key=lambda r: -r["n"]):
        span = int(r["hi"]) - int(r["lo"]) + 1
        n_blocks = max(blocks, -(-r["n"] // rows_per_block))
        bucket = ((F.col(order) - F.lit(int(r["lo"]))) / F.lit(span) * F.lit(n_blocks)).cast("long") + 1
        cond = F.col(key) == F.lit(r["_hk"])
        expr = F.when(cond, bucket) if expr is None else expr.when(cond, bucket)
    return expr.otherwise(F.lit(0)).cast("int")


def _quantiles(df: DataFrame, order: str, finest: int) -> tuple[int, int | None, int | None, list]:
    """Row count, lowest and highest ``order``, and its ``finest`` quantiles from a mergeable sketch, in one pass."""
    probs = ", ".join(f"{i / finest}D" for i in range(1, finest))
    n, lo, hi, fine = df.agg(F.count(F.lit(1)), F.min(order), F.max(order), F.expr(
        f"percentile_approx(`{order}`, array({probs}), {10 * finest})")).first()
    return n, lo, hi, fine or []


def _cuts(fine: list, ranges: int, finest: int) -> list[int]:
    return sorted({int(fine[i * finest // ranges - 1]) for i in range(1, ranges)}) if fine else []


def order_ranges(df: DataFrame, order: str, min_ranges: int = 64, rows_per_range: int = 1_000_000,
                 finest: int = 1_024) -> list[int]:
    """Cut points that split ``order`` into ranges of about equal row counts: at
    least ``min_ranges``, and one for every ``rows_per_range`` rows up to
    ``finest`` (beyond that the ranges grow; ``order_blocks`` splits them on).
    """
    n, _, _, fine = _quantiles(df, order, finest)
    return _cuts(fine, min(finest, max(min_ranges, -(-n // rows_per_range))), finest)


def order_blocks(df: DataFrame, order: str, min_ranges: int = 64, rows_per_range: int = 1_000_000,
                 finest: int = 1_024) -> Column:
    """A block number that rises with ``order``, for any number of rows.

    The ranges of ``order_ranges`` are the blocks as long as there are enough of
    them.  In a larger table each range is cut once more, into steps of equal
    width: within so narrow a range, rows lie about evenly.
    """
    n, lo, hi, fine = _quantiles(df, order, finest)
    wanted = max(min_ranges, -(-n // rows_per_range))
    cuts = _cuts(fine, min(finest, wanted), finest)
    block = range_of(F.col(order), cuts).cast("long")
    steps = -(-wanted // finest)
    if steps == 1 or lo is None:
        return block
    edges = F.array(*[F.lit(int(e)) for e in [lo - 1, *cuts, max(hi, cuts[-1] + 1)]])  # range i is (edge i, edge i + 1]
    start, end = F.get(edges, block.cast("int")), F.get(edges, block.cast("int") + 1)
    step = F.floor((F.col(order) - start - 1) / (end - start) * steps)
    return block * steps + F.greatest(F.lit(0), F.least(F.lit(steps - 1), F.coalesce(step, F.lit(0))))


def range_of(order: Column, cuts: list[int]) -> Column:
    """Which of the ranges that end at ``cuts`` (inclusive) holds ``order``.
    The comparisons form a balanced tree, so a row takes only a few of them."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(order <= F.lit(cuts[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))
    return search(0, len(cuts))


def max_before_in_order(df: DataFrame, order: str, value: str, name: str, **ranges: int) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows whose integer
    ``order`` is strictly smaller than this row's (NULL when there is none).

    A running maximum over one global order would put every row in one task.
    Instead the order is cut into blocks (see ``order_blocks``, which takes the
    keyword arguments), each block is scanned on its own, and per-block maxima
    are carried forward through a window over one row per block.  Equal orders
    always share a block, so ties never see each other.
    """
    tagged = df.withColumn("_mb_block", order_blocks(df, order, **ranges))
    w_local = Window.partitionBy("_mb_block").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_mb_local", F.max(value).over(w_local))
    per_block = tagged.groupBy("_mb_block").agg(F.max(value).alias("_mb_max"))
    w_blocks = Window.orderBy("_mb_block").rowsBetween(Window.unboundedPreceding, -1)
    entry = per_block.select("_mb_block", F.max("_mb_max").over(w_blocks).alias("_mb_entry"))
    out = local.join(entry, "_mb_block", "left")
    return out.withColumn(name, F.greatest("_mb_local", "_mb_entry")).drop("_mb_block", "_mb_local", "_mb_entry")
