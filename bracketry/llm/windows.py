"""Word windows of many documents, matched across the corpus by their hashes.

A task turns its documents into arrays with one entry per window and sends
them on as a few compact binary rows, each for one part of the hash space. A
reducer sees all windows of its part and names those to act on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that a task turns into arrays at a time; a longer document is taken alone.
CHUNK_BYTES = 4 << 20

#: Windows of one part of the hash space, on average.
PART_WINDOWS = 250_000

#: Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

SENT = "part int, hash binary, place binary, mark binary, doc binary, tag binary, count binary"
FOUND = "doc_id bigint, tag bigint, places binary"


@dataclass
class Windows:
    """One entry per window, by document: hashes, its document and place there, and a mark."""

    part_hash: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    mark: np.ndarray

    def take(self, which: np.ndarray) -> Windows:
        return Windows(*(getattr(self, f)[which] for f in ("part_hash", "hash", "doc", "place", "mark")))


def rolling_hash(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` word hashes, built from runs of doubling length."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    run, n, out, done = words, 1, None, 0
    with np.errstate(over="ignore"):
        while True:
            factor = np.uint64(pow(base, n, 1 << 64))
            if width & n:
                out = run if out is None else out[:len(words) - done - n + 1] * factor + run[done:]
                done += n
            if done == width:
                break
            run, n = run[:-n] * factor + run[n:], 2 * n
        out = (out ^ (out >> np.uint64(31))) * np.uint64(BASES[0])
    return out ^ (out >> np.uint64(29))


def sliding_least(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring hashes."""
    n = 1
    while 2 * n <= width:
        hashes, n = np.minimum(hashes[:-n], hashes[n:]), 2 * n
    return np.minimum(hashes[:len(hashes) - (width - n)], hashes[width - n:])


def text_windows(texts: list[list[bytes]], width: int) -> Windows:
    """All windows of the documents, given as lists of words.

    The part of the hash space follows from the least hash of the runs of half
    the length inside a window. Neighbours mostly share it, so that a repeated
    passage goes to a few parts and comes back as a few rows, however many
    parts there are.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    digests = b"".join([xxhash.xxh3_64_digest(w) for words in texts for w in words])
    words = np.frombuffer(digests, np.uint64)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    place = (np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
    n = max(0, len(words) - width + 1)
    inside = place[:n] + width <= np.repeat(lengths, lengths)[:n]
    doc, place = doc[:n][inside], place[:n][inside]
    if not len(doc):
        return Windows(np.zeros(0, np.uint64), np.zeros(0, np.uint64), doc, place, np.zeros(0, bool))
    half = width // 2
    least = sliding_least(rolling_hash(words, half, BASES[0]), width - half + 1)[inside]
    return Windows(least * np.uint64(BASES[1]), rolling_hash(words, width, BASES[1])[inside], doc, place,
                   np.zeros(len(doc), bool))


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: small numbers then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def same_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes together, and where each group starts in it."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    return order, np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else order


def _send(windows: Windows, part: np.ndarray, ids: np.ndarray, tags: np.ndarray, kind: type) -> Iterator[tuple]:
    order = np.argsort(part, kind="stable")
    windows, part = windows.take(order), part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        doc = windows.doc[a:b]
        starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        yield (int(part[a]), _planes(windows.hash[a:b].astype(kind)),
               _planes(np.diff(windows.place[a:b], prepend=np.int32(0)).astype(np.int32)),
               np.packbits(windows.mark[a:b]).tobytes(), _planes(np.diff(ids[doc[starts]], prepend=np.int64(0))),
               _planes(tags[doc[starts]]), _planes(np.diff(np.r_[starts, b - a]).astype(np.int32)))


def match_windows(docs: DataFrame, columns: list[str], parts: int,
                  windows_of: Callable[[list[dict]], Windows],
                  combine: Callable[[Windows, np.ndarray], tuple[np.ndarray, np.ndarray]],
                  decide: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                  hash_type: type) -> DataFrame:
    """(doc_id, tag, places) of the windows that ``combine`` or ``decide`` names.

    ``docs`` has a non-null long ``doc_id``, a long ``tag``, a binary ``text``
    and further ``columns``. ``windows_of`` gives the windows of some documents.
    ``combine`` sees the windows of one task's documents and their ids, and says
    which are settled and which have to be sent; it sends at most one document
    for each hash, so a passage of any number of documents makes no part of the
    hash space large. ``decide`` gets the hashes, senders, ids and marks of a
    part and says which windows to name.
    """

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            while rows:
                n, size = 0, 0
                while n < len(rows) and (not n or size + len(rows[n]["text"] or b"") <= CHUNK_BYTES):
                    size += len(rows[n]["text"] or b"")
                    n += 1
                chunk, rows = rows[:n], rows[n:]
                ids = np.array([r["doc_id"] for r in chunk], np.int64)
                tags = np.array([r["tag"] for r in chunk], np.int64)
                windows = windows_of(chunk)
                settled, sent = combine(windows, ids)
                part = ((windows.part_hash >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                out = [*_send(windows.take(sent), part[sent], ids, tags, hash_type)]
                # Settled ones only pass through; they are dealt by document.
                done = windows.take(settled)
                away = -1 - ((ids[done.doc] ^ tags[done.doc]) % parts).astype(np.int32)
                out += _send(done, away, ids, tags, hash_type)
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out, strict=True))],
                        [f.split()[0] for f in SENT.split(", ")])

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        place = np.concatenate([np.cumsum(_from_planes(p, np.int32), dtype=np.int32) for p in group["place"]])
        counts = [_from_planes(c, np.int32) for c in group["count"]]
        doc = np.concatenate([np.repeat(np.cumsum(_from_planes(d, np.int64)), c)
                              for d, c in zip(group["doc"], counts, strict=True)])
        tag = np.concatenate([np.repeat(_from_planes(t, np.int64), c) for t, c in zip(group["tag"], counts, strict=True)])
        if group["part"].iloc[0] >= 0:
            sizes = [int(c.sum()) for c in counts]
            hits = decide(np.concatenate([_from_planes(h, hash_type) for h in group["hash"]]),
                          np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), doc,
                          np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n).astype(bool)
                                          for m, n in zip(group["mark"], sizes, strict=True)]))
            place, doc, tag = place[hits], doc[hits], tag[hits]
        order = np.lexsort((place, tag, doc))
        place, doc, tag = place[order], doc[order], tag[order]
        starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])]) if len(doc) else []
        ends = [*starts[1:], len(doc)] if len(doc) else []
        return pd.DataFrame({"doc_id": doc[starts] if len(doc) else doc, "tag": tag[starts] if len(doc) else tag,
                             "places": [place[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]})

    sent = docs.select("doc_id", "tag", "text", *columns).mapInArrow(run, SENT)
    found = sent.groupBy("part").applyInPandas(reduce, FOUND)
    return found.groupBy("doc_id", "tag").agg(F.collect_list("places").alias("places"))
