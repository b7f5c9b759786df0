"""Shards of near-equal size by a k-d tree over document metadata.

The tree is small, one split per shard, and is held as plain values. Level by
level, sums over histogram bins narrow down every split; all that comes back from
Spark is one row per node. Rows find their node by a lookup in the finished
levels, so nothing is joined and no row moves.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketry.llm.common import saved

#: Bits of a dimension's position in the table's range, and of the tie-break below it.
DIMENSION_BITS, TEXT_BITS, ROW_BITS = 31, 22, 10

#: Histogram bins of one search step, and the part of a shard by which a split may miss.
BINS, TOLERANCE = 4096, 0.002


@dataclass
class Node:
    """A node of one level: how many shards it becomes and where it is split.

    Until ``threshold`` is found, it lies between ``low`` and ``high``; ``below``
    is the size under ``low`` and ``between`` that of the ``rows`` between them.
    """

    leaves: int
    dimension: int = 0
    threshold: int | None = None
    wanted: float = 0.0
    low: int = 0
    high: int = 0
    below: int = 0
    between: int = 0
    rows: int = 0

    @property
    def unsettled(self) -> bool:
        return self.leaves > 1 and self.threshold is None

    def narrow(self, leaf: float) -> None:
        """Settle on the nearer end once what lies between is negligible, one row or one value."""
        if self.between <= leaf * TOLERANCE or self.rows == 1 or self.high - self.low <= 1:
            nearer_low = self.wanted - self.below < self.below + self.between - self.wanted
            self.threshold = self.low if nearer_low else self.high

    def children(self) -> list[Node]:
        if self.leaves < 2:
            return [Node(self.leaves), Node(0)]
        return [Node(self.leaves // 2), Node(self.leaves - self.leaves // 2)]


def _constant(values: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def _positions(docs: DataFrame, dimensions: dict[str, Column]) -> list[Column]:
    """Each dimension scaled to the table's range; nulls and constants at the start."""
    values = [F.coalesce(c.cast("double"), F.lit(0.0)) for c in dimensions.values()]
    ends = docs.agg(*[f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(values) for f in (F.min, F.max)]).first()
    out = []
    for i, value in enumerate(values):
        low, high = ends[f"min{i}"] or 0.0, ends[f"max{i}"] or 0.0
        scale = ((1 << DIMENSION_BITS) - 1) / (high - low) if high > low else 0.0
        out.append(F.floor((value - F.lit(low)) * F.lit(scale)).cast("long"))
    return out


def _place(keys: Column, levels: list[list[Node]]) -> Column:
    """The number of a row's node below ``levels``; node i has the children 2i and 2i + 1."""
    splits = _constant([[{"d": n.dimension, "t": n.threshold} for n in level] for level in levels],
                       "array<array<struct<d:int,t:bigint>>>")

    def descend(node: Column, level: Column) -> Column:
        right = F.coalesce(F.get(keys, F.get(level, node)["d"]) >= F.get(level, node)["t"], F.lit(False))
        return node * 2 + right.cast("int")

    return F.aggregate(splits, F.lit(0), descend)


def _start(rows: DataFrame, nodes: list[Node], n_dimensions: int) -> None:
    """Give every node to be split its widest dimension and the ends of its values there."""
    spans = [F.struct((F.max(F.col("keys")[i]) - F.min(F.col("keys")[i])).alias("width"), F.lit(-i).alias("order"),
                      F.min(F.col("keys")[i]).alias("low"), F.max(F.col("keys")[i]).alias("high")) for i in range(n_dimensions)]
    found = rows.groupBy("node").agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.greatest(*spans, F.lit(None)).alias("s"))
    for r in found.collect():
        node = nodes[r["node"]]
        if node.leaves > 1:
            node.dimension, node.low, node.high = -r["s"]["order"], r["s"]["low"], r["s"]["high"] + 1
            node.between, node.rows, node.wanted = r["size"], r["rows"], r["size"] * (node.leaves // 2) / node.leaves


def _search(rows: DataFrame, nodes: list[Node], leaf: float) -> None:
    """Narrow the splits around the wanted size until each has its threshold."""
    for node in nodes:
        if node.leaves > 1:
            node.narrow(leaf)
    while any(n.unsettled for n in nodes):
        search = _constant([{"d": n.dimension, "low": n.low, "high": n.high, "step": -(-(n.high - n.low) // BINS),
                             "rest": n.wanted - n.below} if n.unsettled else None for n in nodes],
                           "array<struct<d:int,low:bigint,high:bigint,step:bigint,rest:double>>")
        here = rows.withColumn("s", F.get(search, F.col("node"))).withColumn("key", F.get("keys", F.col("s.d")))
        bins = (here.where((F.col("key") >= F.col("s.low")) & (F.col("key") < F.col("s.high")))
                .groupBy("node", F.expr("(key - s.low) div s.step").alias("bin"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("s.rest").alias("rest")))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        reached = (bins.withColumn("upto", upto).where(F.col("upto") >= F.col("rest"))
                   .groupBy("node").agg(F.min(F.struct("bin", "upto", "size", "rows")).alias("b")))
        for r in reached.select("node", "b.*").collect():
            node = nodes[r["node"]]
            step = -(-(node.high - node.low) // BINS)
            node.low += r["bin"] * step
            node.high = min(node.high, node.low + step)
            node.below, node.between, node.rows = node.below + r["upto"] - r["size"], r["size"], r["rows"]
            node.narrow(leaf)


def shard_documents(docs: DataFrame, dimensions: dict[str, Column], size: Column, shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to n - 1) to every row, so that shards are near equal in size.

    A k-d tree over the numeric metadata ``dimensions`` splits the table until
    there are ``shards`` leaves, or as many as bring a leaf to ``target_bytes``.
    Each node is split along the dimension that is widest in it, relative to
    the whole table's range, at the point that divides its size by the number
    of leaves on either side. Shards thus hold documents alike in metadata.

    Splits are found from histograms, so rows are never sorted or gathered:
    only sums by bin are shuffled, and the texts stay where they are read.
    Equal values are told apart by ``text``, then ``doc_id``: copies keep
    together unless a split has to pass through their group.

    Null metadata count as 0, null sizes too. Repeated rows share a shard. An
    empty table gives an empty result. A column of ``docs`` named ``shard`` is
    replaced; all others are returned as they are.
    """
    text = F.shiftrightunsigned(F.xxhash64("text"), 64 - TEXT_BITS)
    row = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ROW_BITS)
    tie = F.shiftleft(text, ROW_BITS).bitwiseOR(row)
    keys = F.array(*[F.shiftleft(p, TEXT_BITS + ROW_BITS).bitwiseOR(tie) for p in _positions(docs, dimensions)])
    rows = saved(docs.select(keys.alias("keys"), F.coalesce(size, F.lit(0)).cast("long").alias("size")), "sharding")
    total = rows.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, -(-total // target_bytes))
    levels, nodes = [], [Node(shards)]
    while max(n.leaves for n in nodes) > 1:
        placed = rows.withColumn("node", _place(F.col("keys"), levels))
        _start(placed, nodes, len(dimensions))
        _search(placed, nodes, total / shards)
        levels.append(nodes)
        nodes = [child for n in nodes for child in n.children()]
    first = list(accumulate((n.leaves for n in nodes), initial=0))
    return docs.withColumn("shard", F.get(_constant(first, "array<int>"), _place(keys, levels)))
