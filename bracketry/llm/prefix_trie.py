"""The trie of conversation prefixes, with totals for every node, from sorted matrices of turn ids.

A conversation's turns are cut into bands of ``WIDTH`` depths, so one row is
small however long the conversation is. Bands are dealt out by ranges of their
turn ids. Each shard sorts its rows as a padded matrix: rows that share a prefix
then stand together, and a node is a run of rows. A node may reach over several
shards; its parts are put together afterwards by the node's digest.

Totals over subtrees need no walk through the tree. Every node is owned by its
smallest member, so each conversation owns one unbroken chain of nodes, down to
its last turn. A node's subtree holds the lower part of its owner's chain and the
whole chains that the other members own below it, and both are sums over members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketry.llm.common import attach, running_total, saved

#: Depths in a band, cells of a matrix, and the span of ids whose text is joined at once.
WIDTH, SHARD_CELLS, ID_SPAN = 32, 1 << 21, 4096

NODE = ["node_a", "node_b"]
JOB = "prefix_trie"


def with_places(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 0 in their conversation.

    They count in the order of ``turn``, nulls first, then role and text. The
    table is sorted in ranges, so that no task holds a whole long conversation.
    Null roles and texts are empty.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in order[2:]])
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("conv_id", "role", "text", F.spark_partition_id().alias("range"),
                         F.monotonically_increasing_id().alias("at")), JOB)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy("conv_id", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("conv_id", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return attach(rows, shifts, ["conv_id", "range"]).select(
        "conv_id", (F.col("at") + F.col("shift")).alias("place"), "role", "text")


def _bands(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and band: the ids and sizes of its turns, and the digest of all before.

    A turn's id has 128 bits and depends on its depth, so that the ids of a
    prefix, combined by exclusive or, tell it from all others. Depth 0 is the
    root, a turn without text and with id 0.
    """
    placed = with_places(turns.where("conv_id is not null"))
    depth = F.col("place") + 1
    cells = placed.select("conv_id", depth.alias("depth"), F.xxhash64(depth, "role", "text").alias("a"),
                          F.xxhash64("text", "role", depth).alias("b"), F.octet_length("text").cast("long").alias("bytes"))
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "bytes")])
    bands = (cells.union(roots).groupBy("conv_id", F.expr(f"depth div {WIDTH}").alias("band"))
             .agg(F.array_sort(F.collect_list(F.struct("depth", "a", "b", "bytes"))).alias("cells"),
                  F.bit_xor("a").alias("xor_a"), F.bit_xor("b").alias("xor_b")))
    in_order = Window.partitionBy("conv_id").orderBy("band")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return bands.select(
        F.col("conv_id").cast("long").alias("conv_id"), "band", F.lead("band").over(in_order).isNull().alias("ends"),
        *[F.coalesce(F.bit_xor(f"xor_{x}").over(before), zero).alias(f"start_{x}") for x in "ab"],
        *[F.coalesce(F.bit_xor(f"xor_{x}").over(in_order), zero).alias(f"end_{x}") for x in "ab"],
        *[F.col(f"cells.{c}").alias(c) for c in ("a", "b", "bytes")])


class Shard:
    """Bands of conversations, sorted so that every node is a run of rows."""

    def __init__(self, rows: pa.Table):
        lengths = rows["a"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        self.valid = np.arange(lengths.max()) < lengths[:, None]
        a, b, sizes = (self._padded(rows[c]) for c in ("a", "b", "bytes"))
        head = [rows[c].to_numpy() for c in ("band", "start_a", "start_b")]
        columns = [*head, *(m[:, j] for j in range(a.shape[1]) for m in (self.valid, a, b))]
        order = np.lexsort(columns[::-1])
        self.valid, self.a, self.b, self.sizes = self.valid[order], a[order], b[order], sizes[order]
        self.band, self.start_a, self.start_b = (h[order] for h in head)
        self.columns = {c: rows[c].to_numpy(zero_copy_only=False)[order] for c in rows.column_names if c not in ("a", "b", "bytes")}
        self.last = lengths[order] - 1
        # A run starts where a row differs from the one above in this column or one before it.
        changed = np.zeros((len(order), a.shape[1] + 1), dtype=bool)
        changed[0] = True
        for h in (self.band, self.start_a, self.start_b):
            changed[1:, 0] |= h[1:] != h[:-1]
        for m in (self.valid, self.a, self.b):
            changed[1:, 1:] |= m[1:] != m[:-1]
        self.starts = np.logical_or.accumulate(changed, axis=1)[:, 1:]
        self.node_a = self.start_a[:, None] ^ np.bitwise_xor.accumulate(self.a, axis=1)
        self.node_b = self.start_b[:, None] ^ np.bitwise_xor.accumulate(self.b, axis=1)

    def _padded(self, lists: pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros(self.valid.shape, dtype=np.int64)
        matrix[self.valid] = lists.combine_chunks().flatten().to_numpy()
        return matrix

    def nodes(self, totals: Callable[[Shard, int, Callable], dict[str, np.ndarray]]) -> pa.RecordBatch:
        """The nodes of every depth, each with what ``totals`` adds up over its rows."""
        found: list[dict[str, np.ndarray]] = []
        for j in range(self.valid.shape[1]):
            first = np.flatnonzero(self.starts[:, j])
            real = self.valid[first, j]  # the others are runs of rows that ended above

            def over(values: np.ndarray, how: np.ufunc = np.add, first=first, real=real) -> np.ndarray:
                return how.reduceat(values.astype(np.int64), first)[real]

            top = first[real]
            found.append({"node_a": self.node_a[top, j], "node_b": self.node_b[top, j]} | totals(self, j, over))
        return pa.RecordBatch.from_pydict({c: np.concatenate([f[c] for f in found]) for c in found[0]})


def members(shard: Shard, j: int, over: Callable) -> dict[str, np.ndarray]:
    """Who belongs to a node, where it hangs, and the size of its last turn."""
    top = np.flatnonzero(shard.starts[:, j] & shard.valid[:, j])
    return {"parent_a": shard.node_a[top, j] ^ shard.a[top, j], "parent_b": shard.node_b[top, j] ^ shard.b[top, j],
            "depth": shard.band[top] * WIDTH + j, "bytes": shard.sizes[top, j],
            "conv_id": over(shard.columns["conv_id"], np.minimum), "n_convs": over(np.ones(len(shard.last))),
            "n_ends": over(shard.columns["ends"] & (shard.last == j))}


def subtrees(shard: Shard, j: int, over: Callable) -> dict[str, np.ndarray]:
    """What the chains owned by a node's members add to it."""
    depth = shard.band * WIDTH + j
    top, goes_on = shard.columns["top"], ~shard.columns["ends"] | (shard.last > j)
    return {"n_children": over(goes_on & (top <= depth + 1)), "n_leaves": over(shard.columns["leaf"]),
            "below": over(np.where(top > depth, shard.columns["chain"], 0))}


def _by_shard(bands: DataFrame, totals: Callable) -> DataFrame:
    """The parts of nodes found in every shard of the bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += batch.num_rows * WIDTH
            if cells >= SHARD_CELLS:
                yield Shard(pa.Table.from_batches(held)).nodes(totals)
                held, cells = [], 0
        if cells:
            yield Shard(pa.Table.from_batches(held)).nodes(totals)

    names = {members: ["parent_a", "parent_b", "depth", "bytes", "conv_id", "n_convs", "n_ends"],
             subtrees: ["n_children", "n_leaves", "below"]}[totals]
    return (bands.repartitionByRange("band", "start_a", "start_b", "a", "b", "conv_id")
            .mapInArrow(run, ", ".join(f"{c} bigint" for c in [*NODE, *names])))


def _ends(bands: DataFrame) -> DataFrame:
    """For every node where conversations end: the SHA-256 of their ids, ascending, joined by commas.

    Ids are joined in spans first, so the one task that must read all ids of a
    node in turn gets long pieces of text, a few at a time.
    """
    span = F.expr(f"conv_id div {ID_SPAN}")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = (bands.where("ends").groupBy(F.col("end_a").alias("node_a"), F.col("end_b").alias("node_b"), span.alias("span"))
              .agg(ids.alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if (a, b) != node:
                    done += [(node, digest)] if node else []
                    node, digest = (a, b), hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            yield _digest_rows(done)
        yield _digest_rows([(node, digest)] if node else [])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "span")
            .mapInArrow(digests, "node_a bigint, node_b bigint, ends_sha256 string"))


def _digest_rows(done: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([n[0] for n, _ in done], pa.int64()), pa.array([n[1] for n, _ in done], pa.int64()),
         pa.array([d.hexdigest() for _, d in done], pa.string())], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns among the conversations of ``turns``.

    ``turns`` has conv_id, turn, role and text. Two turns are the same if role
    and text are. The root is the empty sequence; every conversation is a member
    of it, also those that only ``conversations`` (conv_id) names.

    Returns ``conv_id`` (the smallest member; with ``depth`` it names the node),
    ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (both over the subtree, the node included:
    nodes without children, and UTF-8 bytes that need no second reading if each
    turn is read once for all its members) and ``ends_sha256``, a digest of the
    members that end here: their ids, ascending, joined by commas.

    Turns count in the order of ``turn``, nulls first, then role and text;
    repeated rows are turns of their own. Null roles and texts are empty. Rows
    without conv_id belong to no conversation. Conversations and texts may have
    any length. Empty tables give an empty result. Other columns are ignored.
    """
    bands = saved(_bands(turns, conversations), JOB)
    parts = _by_shard(bands, members)
    nodes = parts.groupBy(*NODE).agg(
        *[F.first(c).alias(c) for c in ("parent_a", "parent_b", "depth", "bytes")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_ends")])
    nodes = saved(nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("bytes")), JOB)

    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max(F.col("n_ends") == F.col("n_convs")).alias("leaf"), F.sum("own").alias("chain"))
    # A conversation equal to one with a smaller id owns nothing.
    owners = attach(bands, chains, ["conv_id"], "left").withColumns({
        "top": F.coalesce("top", F.lit(2 ** 62)), "leaf": F.coalesce("leaf", F.lit(False)), "chain": F.coalesce("chain", F.lit(0))})
    sums = (_by_shard(owners, subtrees).groupBy(*NODE)
            .agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "below")]))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    upward: Column = (F.lit(deepest) - F.col("depth")) * F.lit((2 ** 63 - 1) // (deepest + 1))
    nodes = running_total(saved(nodes.withColumn("_upward", upward), JOB), ["conv_id"], "_upward", F.col("own"), "deeper")

    parents = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    above = ["parent_a", "parent_b"]
    rooted = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).unionByName(
        attach(nodes.where("depth > 0"), parents, above))
    return attach(attach(rooted, sums, NODE), _ends(bands), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("own") + F.col("deeper") + F.col("below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
