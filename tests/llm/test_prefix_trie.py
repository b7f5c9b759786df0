"""The trie of conversation prefixes against a dictionary of all prefixes, on turns made up for the tests."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from bracketry.llm.prefix_trie import WIDTH, prefix_trie, with_places

TURNS = "conv_id long, turn int, role string, text string, node_a string, top int"


def by_hand(rows, also=()):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(turns[c])] for c in sorted({*turns, *also})}
    members, children = collections.defaultdict(list), collections.Counter()
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not leaves[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            for total in (leaves, saved):
                total[node[:-1]] += total[node]
            children[node[:-1]] += 1
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in m if len(talks[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def result(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.fixture(scope="module")
def rows():
    """Short talks with few different turns, copies of a long one, nulls, ties and repeated rows."""
    pick = random.Random(5)
    talks = [(c, t, pick.choice(["user", "assistant", None]), pick.choice(["é", "yes", None]), "x", 0)
             for c in range(-40, 80) for t in range(pick.randrange(6))]
    long = [(c, t, "user", f"turn {t % 7}", None, None) for c in (500, 501, 7000, 9_000_000_000)
            for t in range(3 * WIDTH + (c == 501))]
    odd = [(900, None, "b", "y", None, 1), (900, None, "a", "y", None, 1), (900, 1, "a", "", None, 1), (900, 1, "a", None, None, 1),
           (None, 1, "a", "lost", None, None)]
    return talks + long + odd


def test_every_node(spark, rows):
    assert result(prefix_trie(spark.createDataFrame(rows, TURNS))) == by_hand(rows)


def test_conversations_without_turns(spark, rows):
    silent = spark.createDataFrame([(1,), (-50,), (10_000,), (10_000,), (None,)], "conv_id long")
    assert result(prefix_trie(spark.createDataFrame(rows, TURNS), silent)) == by_hand(rows, [1, -50, 10_000])
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie(nothing).count() == 0
    assert result(prefix_trie(nothing, silent)) == by_hand([], [1, -50, 10_000])


def test_places_count_from_nought_in_every_conversation(spark, rows):
    placed = with_places(spark.createDataFrame(rows, TURNS))
    counts = placed.groupBy("conv_id").agg(F.count("*").alias("n"), F.countDistinct("place").alias("places"), F.min("place"),
                                           F.max("place").alias("last")).collect()
    assert all((r["n"], r["n"] - 1, 0) == (r["places"], r["last"], r["min(place)"]) for r in counts)
    assert sum(r["n"] for r in counts) == len(rows)
