"""Corpus operators against searches through every possible answer, on rows made up for the tests."""

import collections
import os
import random
import re
import zlib
from itertools import product

import pytest
import xxhash

from bracketry.llm import url_filter
from bracketry.llm.chat_format import format_chats
from bracketry.llm.mixing import water_fill
from bracketry.llm.queries import sharded_documents
from bracketry.llm.simhash_dedup import simhash_groups


def _judged(url, rules):
    """Host, path, rule and verdict of a URL, trying each rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = re.split("[?#]", rest[end:])[0]
    fits = [(len(h) + len(p), len(h), h + p, action) for (h, p), action in rules.items()
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("digits", [1, 8])
def test_urls_against_every_rule(spark, monkeypatch, digits):
    """With one digit, nearly all rules share their prefix with others; the full digests still tell them apart."""
    monkeypatch.setattr(url_filter, "PREFIX_DIGITS", digits)
    pick = random.Random(1)

    def host():
        return ".".join(pick.choices(["a", "b", "net", "É"], k=pick.randint(1, 4)))

    def path():
        return "/" + "".join(pick.choices("xy/", k=pick.randint(0, 3)))
    rules = {(host().replace("É", "c"), path()): pick.choice(["allow", "block"]) for _ in range(60)}
    urls = [pick.choice(["http://", "s://", "", "://"]) + pick.choice([str.upper, str])(host())
            + pick.choice(["", path(), path() + "?x://b/", "#" + path(), "?" + path()]) for _ in range(600)] + [None, "", "://", "a://\nb/x"]
    got = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(
        [(*k, v) for k, v in rules.items()], "host string, path string, action string")).collect()
    assert len(got) == len(urls)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == {u: _judged(u, rules) for u in urls}


def test_chat_repairs_cost_the_least(spark):
    """All sequences of up to four roles, against all ways to relabel, join and insert turns."""
    names = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}
    least = {}
    for n in range(1, 5):
        ways = collections.defaultdict(lambda: 99)  # labels -> least cost of joined and inserted turns
        for labels in product("sua", repeat=n):
            for before in product(["", "s", "u", "a", "+"], repeat=n):  # "+" joins a turn to the one before
                if before[0] == "+" or any(b == "+" and labels[i] != labels[i - 1] for i, b in enumerate(before)):
                    continue
                if re.fullmatch("s?(ua)*u?", "".join(b + x for b, x in zip(before, labels) if b != "+")):
                    ways[labels] = min(ways[labels], sum({"": 0, "+": 1}.get(b, 3) for b in before))
        for roles in product("sua?", repeat=n):
            least[roles] = min(cost + sum(0 if r == x else 1 if r == "?" else 2 for r, x in zip(roles, labels))
                               for labels, cost in ways.items())
    rows = [(c, t, names[r], "said") for c, roles in enumerate(least) for t, r in enumerate(roles)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: r["cost"] for r in chats} == dict(enumerate(least.values()))
    for r in chats:
        assert re.fullmatch("s?(ua)*u?", "".join(re.findall(r"<\|im_start\|>(\w)", r["text"])))


def test_fingerprints_bit_by_bit(spark):
    pick = random.Random(2)
    texts = [None, "", " \n", "One", "one TWO", "É é\u00a0x  y\tz", "a b c " * 40] + [
        pick.choice([" ", "\n", "\x0b"]).join(pick.choices(["Red", "blue", "Ü", "green"], k=pick.randint(1, 60))) for _ in range(60)]

    def bits(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        said = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(said[i:i + 3]) for i in range(max(1, len(said) - 2))] if said else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=3, max_bits=3).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2 ** 64 for r in got} == {i: bits(t) for i, t in enumerate(texts)}


def test_water_level_found_by_halving(spark):
    pick = random.Random(3)
    for share in (0.2, 1.0, 1.5, 3.0):
        sources = [(f"s{i}", pick.randint(0, 1000), float(pick.randint(1, 9))) for i in range(12)]
        budget = share * sum(size for _, size, _ in sources)
        low, high = 0.0, 1e6
        for _ in range(100):
            level = (low + high) / 2
            low, high = (level, high) if sum(min(w * level, 2 * s) for _, s, w in sources) < budget else (low, level)
        got = water_fill(spark.createDataFrame(sources, "source string, source_size long, weight double"), budget, 2.0).collect()
        assert {r["source"]: r["target"] for r in got} == pytest.approx({n: min(w * high, 2 * s) for n, s, w in sources})


def test_places_in_shards(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = sharded_documents(spark, tables).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "bytes" and r["grown_shard"] is None
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
