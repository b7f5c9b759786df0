"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

#: Seed of the shingle hash; Spark's own ``xxhash64`` of one string uses the same.
HASH_SEED = 42

#: Shingles tallied at a time, so that a very long text needs no more memory.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number.

    A-Z count as a-z. Words end at ASCII white space. Every shingle counts as
    often as it occurs. A text shorter than a shingle is one shingle; a text
    without words, or no text, has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        part = words[start:min(start + CHUNK, n) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")
