"""Benchmark items that occur in documents, with a bounded number of edits."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import saved
from bracketry.llm.windows import BASES, rolling_hash, same_hash

#: Characters of a q-gram.
Q = 12

#: Characters of documents that are searched at a time, and of the items of one index.
CHUNK_CHARS, INDEX_CHARS = 1 << 20, 2 << 20

#: Pairs of equal q-grams that are counted at a time.
PAIRS = 1 << 21

#: Items under so many characters are found only without edits and between words.
SHORT_CHARS = 40

#: Bits of the table that tells most q-grams of documents apart from those of the items.
TABLE_BITS = 22


def characters(text: str | None) -> np.ndarray:
    """The code points of a text in lower case with single spaces."""
    plain = " ".join((text or "").lower().split())
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32)


def edits_within(item: np.ndarray, region: np.ndarray, most: int) -> int | None:
    """Fewest edits that turn ``item`` into some part of ``region``; None if over ``most``.

    Row i of the alignment holds the cells in a band of the region: the item
    starts in the first ``len(region) - len(item) + most + 1`` places.
    """
    width = len(region) - len(item) + 2 * most + 1
    # Cell j of row i ends at place i + j - most of the region.
    row = np.where(np.arange(width) >= most, 0, most + 1)
    padded = np.concatenate([np.zeros(most + 1, np.uint32), region, np.zeros(width, np.uint32)])
    steps = np.arange(width)
    for i, char in enumerate(item):
        match = row + (padded[i + 1:i + 1 + width] != char)
        delete = np.append(row[1:], most + 1) + 1
        row = np.minimum(match, delete)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > most:
            return None
    # Places behind the region's end don't count.
    last = row[:max(0, len(region) - len(item) + most + 1)]
    return int(last.min()) if len(last) and last.min() <= most else None


@dataclass
class ItemIndex:
    """The q-grams of some benchmark items, built once in each task."""

    items: Sequence[tuple[int, str]]
    edit_share: float

    @cached_property
    def texts(self) -> list[np.ndarray]:
        return [characters(t) for _, t in self.items]

    @cached_property
    def budgets(self) -> np.ndarray:
        """Edits allowed in each item: its share, as far as the lemma then still asks for a q-gram; none in a short one."""
        lengths = np.array([len(t) for t in self.texts], np.int64)
        most = np.minimum((lengths * self.edit_share).astype(np.int64), np.maximum(0, (lengths - Q) // Q))
        return np.where(lengths < SHORT_CHARS, 0, most)

    @cached_property
    def needed(self) -> np.ndarray:
        """Q-grams that survive so many edits: each edit destroys Q at most."""
        return np.array([len(t) for t in self.texts]) - Q + 1 - self.budgets * Q

    @cached_property
    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct q-gram hashes, where their postings start and end, and each posting's item and place."""
        hashes = [rolling_hash(t.astype(np.uint64), Q, BASES[0]) for t in self.texts]
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        hashes = np.concatenate(hashes)
        order, starts = same_hash(hashes)
        return hashes[order][starts], starts, np.r_[starts[1:], len(order)], item[order], place[order]

    @cached_property
    def table(self) -> np.ndarray:
        table = np.zeros(1 << TABLE_BITS, bool)
        table[self.grams[0] >> np.uint64(64 - TABLE_BITS)] = True
        return table

    def _bands(self, hashes: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Items and bands of diagonals in which the stream shares enough q-grams with the item.

        Pairs of equal q-grams are counted part by part, so a text that repeats
        one q-gram of an item over and over needs no more memory than another.
        """
        known, starts, ends, item, place = self.grams
        at = np.flatnonzero(self.table[hashes >> np.uint64(64 - TABLE_BITS)])
        which = np.searchsorted(known, hashes[at])
        same = known[np.minimum(which, len(known) - 1)] == hashes[at]
        at, which = at[same], which[same]
        span = len(hashes) + Q + offset + 2
        total = np.cumsum(ends[which] - starts[which])
        cuts = np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS))
        found = []
        for part_at, part in zip(np.split(at, cuts), np.split(which, cuts), strict=True):
            # One entry per shared q-gram of a document and an item, with its diagonal.
            counts = ends[part] - starts[part]
            posting = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[part], counts)
            items, diagonal = item[posting], np.repeat(part_at, counts) - place[posting]
            # k edits shift a match by k diagonals at most, so one of these overlapping bands holds all of it.
            band = (diagonal + offset) // (self.budgets[items] + 1)
            found.append(np.unique(np.concatenate([items * span + band, items * span + band + 1]), return_counts=True))
        keys, of_key = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        tally = np.bincount(of_key, np.concatenate([n for _, n in found]), len(keys))
        keys = keys[tally >= self.needed[keys // span]]
        return keys // span, keys % span

    def _edits(self, i: int, region: np.ndarray) -> int | None:
        """Fewest edits that turn item ``i`` into a part of the region; None if too many."""
        text = self.texts[i]
        if len(text) >= SHORT_CHARS:
            return edits_within(text, region, int(self.budgets[i]))
        words = "".join(map(chr, text))
        inner = re.search(rf"(?<!\w){re.escape(words)}(?!\w)", "".join(map(chr, region)))
        return 0 if inner else None

    def search(self, texts: list[np.ndarray]) -> list[list[dict]]:
        """For each document, the items found in it with their fewest edits."""
        found: list[dict[int, int]] = [{} for _ in texts]
        lengths = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(lengths) - lengths
        stream = np.concatenate(texts) if texts else np.zeros(0, np.uint32)
        offset = max(len(t) for t in self.texts)
        verified: dict[tuple[int, bytes], int | None] = {}  # repetitive texts have many equal regions
        for i, b in zip(*self._bands(rolling_hash(stream.astype(np.uint64), Q, BASES[0]), offset), strict=True):
            i, b, k, text = int(i), int(b), int(self.budgets[i]), self.texts[i]
            low = (b - 1) * (k + 1) - offset - k
            high = low + 2 * (k + 1) + 2 * k + len(text)
            middle = min(max((low + high) // 2, 0), len(stream) - 1)
            for doc in {int(np.searchsorted(begin, p, "right")) - 1 for p in (max(low, 0), middle, min(high, len(stream)) - 1)}:
                # A character more on either side shows whether a short item stands between words.
                more = len(text) < SHORT_CHARS
                region = stream[max(low - more, begin[doc]):min(high + more, begin[doc] + lengths[doc])]
                if len(region) + k >= len(text) and found[doc].get(i) != 0:
                    key = i, xxhash.xxh3_128_digest(region.tobytes())
                    if key not in verified:
                        verified[key] = self._edits(i, region)
                    if (edits := verified[key]) is not None:
                        found[doc][i] = min(edits, found[doc].get(i, edits))
        return [[{"item_id": self.items[i][0], "edits": e} for i, e in sorted(f.items())] for f in found]


def _searcher(items: list[tuple[int, str]], edit_share: float):
    @F.pandas_udf("array<struct<item_id:bigint,edits:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items, edit_share)
        for texts in batches:
            out, part, size = [], [], 0
            for text in texts:
                part.append(characters(text))
                size += len(part[-1])
                if size >= CHUNK_CHARS:
                    out += index.search(part)
                    part, size = [], 0
            yield pd.Series(out + index.search(part))

    return search.asNondeterministic()  # else Spark may run it again for a filter on its result


def with_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, min_chars: int = Q) -> DataFrame:
    """Add ``leaks``, the benchmark items found in a document, to every row of ``docs``.

    ``leaks`` is an array of (item_id, edits): items of ``benchmark`` (item_id,
    text) that a part of the document's ``text`` equals but for ``edits``
    inserted, deleted or replaced characters, at most ``edit_share`` of the
    item's length. Letter case and the amount of white space don't matter.

    By the q-gram lemma, such a part shares a known number of the item's
    q-grams, all within a few diagonals. Shared q-grams are counted in
    overlapping bands of diagonals; regions that reach the number are verified
    by a banded alignment. Documents are searched where they are read. The
    benchmark is taken in blocks of bounded size, one after another, so it may
    have any size.

    Null and empty texts have no leaks. Items under 40 characters are found only
    without edits and between words, so that ordinary text isn't hit. Those under
    ``min_chars``, null ones too, say too little to tell a leak and are ignored. Repeated
    items are reported by each item_id; equal rows once. Empty tables are fine.
    A column of ``docs`` named ``leaks`` is replaced.
    """
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
             .where(F.length(F.trim(F.regexp_replace("text", r"\s+", " "))) >= min_chars))
    items = saved(items, "decontamination")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS + 1
    leaks: Column = F.array().cast("array<struct<item_id:bigint,edits:int>>")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            leaks = F.concat(leaks, _searcher([tuple(r) for r in rows], edit_share)("text"))
    return docs.withColumn("leaks", leaks)
