"""Lines that many documents share, as compressed keep bitmaps per document."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from bracketry.llm.common import attach, saved

#: Rows of an Arrow batch that a task returns.
BATCH = 10_000


def line_key(line: bytes) -> bytes:
    """What makes lines equal: no ASCII white space around them, A-Z as a-z."""
    return line.strip().lower()


def _line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line key: the key's hash and the places of its lines."""

    def run(batches):
        for batch in batches:
            digests, doc, counts, where = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                lines = (text or b"").split(b"\n")
                places: dict[bytes, list[int]] = {}
                for at, line in enumerate(lines):
                    places.setdefault(line_key(line), []).append(at)
                for key, at in places.items():
                    # UTF-8 takes up to four bytes for a character, so only short keys need decoding.
                    if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key))
                        doc.append(i)
                        counts.append(len(lines))
                        where.append(np.array(at, np.int32).tobytes())
            take = pa.array(doc, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), batch.column("doc_id").take(take), batch.column("text_hash").take(take),
                 pa.array(counts, pa.int32()), pa.array(where, pa.binary())],
                ["line", "doc_id", "text_hash", "n_lines", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")
                       ).mapInArrow(run, f"line binary, doc_id {kind}, text_hash bigint, n_lines int, places binary")


def settle(rows: Iterable[tuple], min_docs: int, keep_first: bool) -> Iterator[tuple]:
    """Stream one task's sorted (line, doc_id, text_hash, n_lines, places) rows to those whose lines go.

    Yields (line, docs, doc_id, text_hash, n_lines, places). A null line marks a
    decided row. The first and the last line of a task may go on in another
    one: their first ``min_docs`` documents are yielded undecided, each with 1
    in ``docs``, then a row without document that counts the others. Holds at
    most ``min_docs`` documents at a time.
    """

    def finish(line: bytes, held: list[tuple], others: int, edge: bool) -> Iterator[tuple]:
        if edge:
            yield from ((line, 1, *row) for row in held)
            if others:
                yield (line, others, None, None, None, None)
        elif len(held) + others >= min_docs:
            yield from ((None, None, *row) for row in held[1 if keep_first else 0:])

    previous, first = None, True
    for line, group in groupby(rows, key=lambda r: r[0]):
        if previous:
            yield from finish(*previous, edge=first)
            first = False
        # Repeated rows are neighbours and count once.
        documents = (next(same)[1:] for _, same in groupby(group, key=lambda r: r[1:3]))
        held, others = list(islice(documents, min_docs)), 0
        for row in documents:
            others += 1
            yield (None, None, *row)
        previous = (line, held, others)
    if previous:
        yield from finish(*previous, edge=True)


def _dropped(lines: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """(doc_id, text_hash, n_lines, places) of the lines that go."""
    names = ["line", "docs", "doc_id", "text_hash", "n_lines", "places"]
    schema = lines.withColumn("docs", F.lit(0).cast("long")).select(names).schema
    schema = StructType([StructField(f.name, f.dataType) for f in schema])
    arrow = to_arrow_schema(schema)

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = settle(rows, min_docs, keep_first)
        while part := list(islice(out, BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow, strict=True)], schema=arrow)

    order = ["line", "doc_id", "text_hash"]
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = saved(lines.repartitionByRange(tasks, *order).sortWithinPartitions(*order).mapInArrow(run, schema),
                    "line_dedup")
    # At most two lines of each task are open.
    opened = settled.where("line is not null")
    totals = opened.groupBy("line").agg(F.sum("docs").alias("total"), F.min(F.when(
        F.col("n_lines").isNotNull(), F.struct("doc_id", "text_hash"))).alias("first"))
    late = attach(opened.where("n_lines is not null"), totals, ["line"]).where(F.col("total") >= min_docs)
    if keep_first:
        late = late.where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
    columns = names[2:]
    return settled.where("line is null").select(columns).union(late.select(columns))


def line_bitmaps(docs: DataFrame, min_docs: int, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines that documents keep when widely shared lines go.

    A line whose key (see ``line_key``) has at least ``min_chars`` characters
    and occurs in at least ``min_docs`` documents of ``docs`` (doc_id, text,
    ...) goes, in all of them or, with ``keep_first``, in all but the first by
    doc_id; there it keeps all its places. Returns (doc_id, text_hash, n_lines,
    n_dropped, keep) for the documents that lose lines; ``keep`` is a
    zlib-compressed bitmap, one bit per line, first line first.

    Only hashes and places of lines are shuffled. They are range-partitioned
    and sorted by hash, then document, so a line of any number of documents
    spreads over several tasks, each of which streams its rows.

    A null or empty text is one empty line. Rows with equal doc_id and text are
    one document; other rows are documents of their own, also if they share an
    id or have none. An empty table gives an empty result. Other columns are
    ignored.
    """
    lines = saved(_line_places(docs, min_chars), "line_dedup")
    grouped = _dropped(lines, min_docs, keep_first).groupBy("doc_id", "text_hash").agg(
        F.first("n_lines").alias("n_lines"), F.collect_list("places").alias("places"))

    def run(batches):
        for batch in batches:
            dropped, keep = [], []
            for n, parts in zip(batch.column("n_lines").to_pylist(), batch.column("places").to_pylist(), strict=True):
                bits = np.ones(n, dtype=np.uint8)
                bits[np.frombuffer(b"".join(parts), np.int32)] = 0
                dropped.append(n - int(bits.sum()))
                keep.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text_hash", "n_lines")), pa.array(dropped, pa.int32()),
                 pa.array(keep, pa.binary())], ["doc_id", "text_hash", "n_lines", "n_dropped", "keep"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"doc_id {kind}, text_hash bigint, n_lines int, n_dropped int, keep binary")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its text cut to the lines its bitmap keeps.

    Adds n_lines (before) and n_dropped, replacing columns of those names. A
    null text without dropped lines stays null.
    """
    hashed = docs.drop("n_lines", "n_dropped").withColumn("_text_hash", F.xxhash64("text"))
    cuts = bitmaps.select("doc_id", F.col("text_hash").alias("_text_hash"), "n_dropped", F.col("keep").alias("_keep"))
    joined = attach(hashed, cuts, ["doc_id", "_text_hash"], "left")

    @F.pandas_udf("string")
    def cut(text, keep):
        out = []
        for t, k in zip(text, keep, strict=True):
            lines = (t or "").split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8), count=len(lines))
            out.append("\n".join([lines[i] for i in np.flatnonzero(bits)]))
        return type(text)(out)

    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    short = joined.where("_keep is not null").withColumns({"n_lines": n_lines, "text": cut("text", "_keep")})
    whole = joined.where("_keep is null").withColumn("n_lines", n_lines)
    columns = [*docs.drop("n_lines", "n_dropped").columns, F.col("n_lines").cast("long").alias("n_lines"),
               F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")]
    return short.select(columns).union(whole.select(columns))
