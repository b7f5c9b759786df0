"""Passages that repeat word for word across documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import attach, one_of_each, saved
from bracketry.llm.windows import PART_WINDOWS, Windows, match_windows, same_hash, text_windows

#: Stands for a missing doc_id: after all others.
LAST_ID = (1 << 63) - 1


def _places(parts: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(parts or []), np.int32)


def covered(starts: np.ndarray, before: int, after: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie from ``before`` ahead of some start to ``after`` behind it."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, np.clip(starts - before, 0, length), 1)
    np.add.at(steps, np.minimum(starts + after, length), -1)
    return np.cumsum(steps[:-1]) > 0


def _anchor_hits(docs: DataFrame, block: int, parts: int) -> DataFrame:
    """Places where a window of ``block`` words equals a reference block of another row."""

    def windows_of(rows: list[dict]) -> Windows:
        found = text_windows([(r["text"] or b"").split() for r in rows], block)
        found.mark = found.place % block == 0  # the reference blocks
        return found

    def combine(windows: Windows, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order, starts = same_hash(windows.hash)
        if not len(order):
            return order, order
        sizes = np.diff(np.r_[starts, len(order)])
        # Rows are told apart here, not ids: those that share an id would otherwise all be sent.
        doc = windows.doc[order]
        shared = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        # The first window of a shared hash stands for all of them, as a block if any is one.
        block_in = np.logical_or.reduceat(windows.mark[order], starts)
        windows.mark[order[starts[shared]]] = block_in[shared]
        spread = np.repeat(shared, sizes)
        return np.sort(order[spread]), np.sort(np.r_[order[~spread], order[starts[shared]]])

    def decide(hashes, sender, doc, mark) -> np.ndarray:
        order, starts = same_hash(hashes)
        sizes = np.diff(np.r_[starts, len(order)])
        by = sender[order]
        hit = (np.minimum.reduceat(by, starts) != np.maximum.reduceat(by, starts)) & np.logical_or.reduceat(
            mark[order], starts)
        return order[np.repeat(hit, sizes)]

    return match_windows(docs, [], parts, windows_of, combine, decide, np.uint32)


def _repeated_windows(suspects: DataFrame, width: int, block: int, parts: int) -> DataFrame:
    """Starts of the windows of ``width`` words around hits that also start in a smaller doc_id."""

    def windows_of(rows: list[dict]) -> Windows:
        texts = [(r["text"] or b"").split() for r in rows]
        found = text_windows(texts, width)
        near = [covered(_places(r["places"]), width - block, 1, len(t))[:max(0, len(t) - width + 1)]
                for r, t in zip(rows, texts, strict=True)]
        return found.take(np.flatnonzero(np.concatenate(near))) if near else found

    def combine(windows: Windows, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        later = np.zeros(len(windows.doc), bool)
        later[decide(windows.hash, None, ids[windows.doc], None)] = True
        return np.flatnonzero(later), np.flatnonzero(~later)

    def decide(hashes, sender, doc, mark) -> np.ndarray:
        order, starts = same_hash(hashes)
        if not len(order):
            return order
        least = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.r_[starts, len(order)]))
        return order[doc[order] > least]

    return match_windows(suspects, ["places"], parts, windows_of, combine, decide, np.uint64)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """What to remove so that a passage of ``min_words`` words stays only where it comes first.

    A word goes if a window of ``min_words`` words covers it that also starts in
    a document with a smaller doc_id. Windows are judged on the input.

    Every document is cut into blocks of half that many words, the reference
    blocks; any window of ``min_words`` words holds a whole one. All rolling
    windows of a block's length are probed against the blocks of other
    documents. Around the hits, whole windows are compared, which extends the
    hits to the maximal repeats.

    ``docs`` has (doc_id, text, ...) with a whole-number doc_id. Returns
    (doc_id, text_hash, n_removed, text) for the documents that lose words:
    ``text_hash`` is ``xxhash64(text)`` of the input, and ``text`` the words
    that stay, joined by one space.

    A null or empty text has no words. Rows with equal doc_id are not compared
    with each other, and equal rows give one row. A row without doc_id comes
    after all others. An empty table gives an empty result. Other columns are
    ignored.
    """
    block = (min_words + 1) // 2
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.xxhash64("text").alias("tag"), F.col("text").cast("binary").alias("text"))
    rows = one_of_each(rows, ["doc_id", "tag"], "substring_dedup")
    # A word and its space take about six bytes, which only sets the size of a part.
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // 6 // PART_WINDOWS + 1

    hits = _anchor_hits(rows, block, parts)
    suspects = saved(attach(rows, hits, ["doc_id", "tag"]), "substring_dedup")
    starts = _repeated_windows(suspects, min_words, block, parts).withColumnRenamed("places", "starts")

    def cut(batches):
        for batch in batches:
            removed, kept = [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                words = text.split()
                gone = covered(_places(places), 0, min_words, len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(~gone)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tag"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "text_hash", "n_removed", "text"])

    touched = attach(suspects.drop("places"), starts, ["doc_id", "tag"])
    return touched.mapInArrow(cut, "doc_id bigint, text_hash bigint, n_removed bigint, text string").withColumn(
        "doc_id", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")))
