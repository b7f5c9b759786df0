"""Near-duplicate documents by SimHash, found through an index on byte positions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import attach, saved
from bracketry.llm.components import components
from bracketry.llm.simhash import fingerprint

BYTES = 8


def fingerprints(docs: DataFrame, shingle_words: int, also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, *also, fingerprint) of every row; the fingerprint's 64 bits as a signed long."""
    names = ["doc_id", *also]

    def run(batches):
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            signed = [p - (1 << 64) if p >> 63 else p for p in prints]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(signed, pa.int64())],
                                             [*names, "fingerprint"])

    kinds = [f"{n} {docs.schema[n].dataType.simpleString()}" for n in names]
    return docs.select(*names, F.col("text").cast("binary").alias("text")).mapInArrow(
        run, ", ".join([*kinds, "fingerprint bigint"]))


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(0xFF))


def index_keys(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any ``matches`` equal positions contain.

    The positions are dealt into as few parts as make some part hold three (or
    else two, or one) of the equal positions; the sets are those inside a part.
    """
    size = min(3, matches)
    parts = max(1, (matches - 1) // (size - 1)) if size > 1 else BYTES
    return [c for part in range(parts) for c in combinations(range(part, BYTES, parts), size)]


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    So many differing bits touch at most as many bytes, so the other positions
    hold equal bytes. Each fingerprint is posted under small sets of its
    (position, byte) values, chosen so that such a pair shares a posting list.
    For two fingerprints of a list, the equal positional bytes are counted;
    those reaching the guaranteed number are verified by their bits. Only
    verified pairs leave the join.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be between 0 and 7, so that some byte stays equal")
    needed = BYTES - max_bits
    keys = F.array(*[
        F.lit(i).cast("long") * F.lit(1 << 32) + sum(
            (_byte(F.col("fingerprint"), p) * F.lit(1 << 8 * j) for j, p in enumerate(positions)), F.lit(0))
        for i, positions in enumerate(index_keys(needed))])
    postings = prints.select("fingerprint", F.explode(keys).alias("posting"))
    a = postings.select(F.col("fingerprint").alias("u"), "posting")
    b = postings.select(F.col("fingerprint").alias("v"), F.col("posting").alias("posting_v"))
    differ = F.col("u").bitwiseXOR(F.col("v"))
    shared = sum(((_byte(differ, p) == 0).cast("int") for p in range(BYTES)), F.lit(0))
    return a.join(b, (F.col("posting") == F.col("posting_v")) & (F.col("u") < F.col("v"))
                  & (shared >= needed) & (F.bit_count(differ) <= max_bits)).select("u", "v").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, *also, fingerprint, component, component_id) of every row of ``docs`` (doc_id, text, ...).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id reachable over links, and
    component the smallest fingerprint, which is never null. Copies are one
    fingerprint, so a group of any size is compared once.

    A null or empty text has fingerprint 0 and is linked like any other.
    Repeated rows are returned as often as they occur. A row without doc_id is
    grouped too but names no group, unless no row of it has an id: then
    component_id is null. An empty table gives an empty result. Other columns
    than those named in ``also`` are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words, also), "simhash")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = components(linked_fingerprints(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    members = saved(attach(classes, roots, ["fingerprint"], "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")), "simhash")
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = attach(members, least, ["component"]).select("fingerprint", "component", "component_id")
    return attach(prints, named, ["fingerprint"]).select("doc_id", *also, "fingerprint", "component", "component_id")
