"""The corpus operators against plain Python on small, odd tables made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketry.llm import line_dedup
from bracketry.llm.chat_format import CLOSE, OPEN, format_chats, part_costs, repairs
from bracketry.llm.common import words
from bracketry.llm.components import components
from bracketry.llm.decontamination import characters, edits_within, with_leaks
from bracketry.llm.mixing import mix_sources, repeat_documents
from bracketry.llm.quality_classifier import train, with_grades
from bracketry.llm.quality_rules import CURRENT, RULES, ablations, passes, quality_ledger
from bracketry.llm.sharding import shard_documents
from bracketry.llm.simhash import fingerprint
from bracketry.llm.simhash_dedup import index_keys, simhash_groups
from bracketry.llm.substring_dedup import repeated_passages
from bracketry.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, source string, path string, size int"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, long, repeated and near-equal texts, with columns whose names operators use themselves."""
    base = sentence(1, 120)
    texts = [base, base, base.upper(), base + " tail", None, "", " \n\t", "one", sentence(2, 20_000), sentence(3, 80),
             "start " + base + " end", "x\nmenu\nx", " MENU \ny", "menu", "é menu\nmenu\n\n"]
    rows = [(i, t, [None, "a", "b"][i % 3], "p", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[4], (None, base, "a", None, None), (None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_url_rules(spark, nothing):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en", "allow"), ("B.net", "/x", "allow"), ("b.net", "/x", "block"), (None, "/", "block")],
        "host string, path string, action string")
    urls = {"http://A.net/english?q": ("a.net/en", "allow"), "https://www.a.net/de": ("net/", "block"),
            "http://xa.net": (None, "allow"), "http://b.net/x#/": ("b.net/x", "block"), None: (None, "allow"),
            "no-scheme.net/": (None, "allow"), "s://net/" + "y" * 5000: ("net/", "block"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, None])], "page_id int, url string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
    assert judge_urls(nothing.withColumn("url", F.col("text")), rules).count() == 0


def test_index_keys_catch_every_pair():
    from itertools import combinations

    for bits in range(8):
        keys = [set(k) for k in index_keys(8 - bits)]
        assert all(any(k <= set(same) for k in keys) for same in combinations(range(8), 8 - bits))


def test_simhash_groups(docs, nothing):
    got = simhash_groups(docs).collect()
    assert len(got) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == group
    assert {r["component_id"] for r in got if r["doc_id"] is None} == {0, 4}
    assert simhash_groups(nothing).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (100, 101)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100)}


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(docs, nothing, keep_first):
    rows = {(r["doc_id"], r["text"]) for r in docs.collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    where = collections.defaultdict(list)
    for row in ordered:
        for key in {line.strip(" \t\n\x0b\x0c\r").lower() for line in (row[1] or "").split("\n")} - {""}:
            where[key].append(row)

    def cut(row):
        return "\n".join(line for line in (row[1] or "").split("\n")
                         if len(where[k := line.strip(" \t\n\x0b\x0c\r").lower()]) < 3 or keep_first and where[k][0] == row)

    bitmaps = line_dedup.line_bitmaps(docs, min_docs=3, keep_first=keep_first)
    got = line_dedup.apply_bitmaps(docs, bitmaps).collect()
    assert len(got) == docs.count()
    assert {((r["doc_id"]), r["text"] or "") for r in got} == {(r[0], cut(r)) for r in rows}
    assert line_dedup.line_bitmaps(nothing, min_docs=3).count() == 0


def test_settle_leaves_only_edge_lines_open():
    rows = [(key, doc, 0, 1, b"") for key, n in (("a", 2), ("b", 5), ("c", 2), ("d", 9)) for doc in range(n)]
    out = list(line_dedup.settle(rows, 3, keep_first=False))
    assert collections.Counter(r[0] for r in out if r[0]) == {"a": 2, "d": 4}
    assert sum(r[1] for r in out if r[0] == "d") == 9
    assert [r[2] for r in out if r[0] is None] == [3, 4, 0, 1, 2, 3, 4, 5, 6, 7, 8]


def test_mix_reaches_its_targets(spark, docs, nothing):
    rows = [(i, sentence(i, 1 + i % 30), "big" if i % 3 else f"s{i % 4}", None, None) for i in range(600)]
    weights = spark.createDataFrame([("big", 1.0), ("s0", 5.0), ("s1", 1.0), ("s3", 2.0)], "source string, weight double")
    table = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(table, F.size(words(F.col("text"))), weights, 1.5, 2.0)
    got = mix.collect()
    assert sorted(got) == sorted(mix_sources(table, F.size(words(F.col("text"))), weights, 1.5, 2.0).collect())
    by = collections.defaultdict(list)
    for r in got:
        by[r["source"]].append(r)
        assert 0 <= r["repeats"] <= 2
    for source, part in by.items():
        taken, target = sum(r["size"] * r["repeats"] for r in part), part[0]["target"]
        assert abs(taken - target) <= (30 if source != "s2" else 0)
    assert sum(p[0]["target"] for p in by.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert repeat_documents(table, mix).count() == sum(r["repeats"] for r in got)
    odd = mix_sources(docs, F.size(words(F.col("text"))), weights)
    assert odd.count() == docs.count() and odd.agg(F.sum("repeats")).first()[0] == 0
    assert mix_sources(nothing, F.lit(1), weights).count() == 0


def test_shards_are_even(spark, docs, nothing):
    rows = [(i, sentence(i % 200, 5 + i % 90), None, None, None) for i in range(3000)]
    table = spark.createDataFrame(rows, DOCS)
    shape = {"length": F.length("text"), "zero": F.lit(None)}
    got = shard_documents(table, shape, F.length("text"), shards=7).groupBy("shard").agg(F.sum(F.length("text")).alias("n")).collect()
    sizes = [r["n"] for r in got]
    assert {r["shard"] for r in got} == set(range(7)) and max(sizes) < 1.02 * min(sizes)
    placed = shard_documents(docs, {"length": F.length("text")}, F.length("text"), target_bytes=10_000)
    assert placed.count() == docs.count() and 0 < placed.agg(F.max("shard")).first()[0] < 20
    assert shard_documents(nothing, shape, F.length("text"), shards=3).count() == 0


def test_sharding_takes_few_jobs_and_keeps_columns(spark, docs):
    context = spark.sparkContext
    named = docs.withColumns({c: F.lit(c) for c in ("node", "dimension", "threshold", "left_leaves", "keys", "_node", "shard", "size")})
    context.setJobGroup("sharding", "")
    try:
        got = shard_documents(named, {"length": F.length("text")}, F.length("text"), shards=24)
        jobs = len(context.statusTracker().getJobIdsForGroup("sharding"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 20 * 5  # a tree of 24 leaves has 5 levels
    assert got.drop("shard").exceptAll(named.drop("shard")).isEmpty() and got.count() == docs.count()


def measured(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(found, found[1:], found[2:]))
    often = collections.Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_quality_ledger(spark, docs, nothing):
    more = ["a b c a b c", "a a a a", "a b c d a b c", "#é ** |\n#é ** |\n", "a b c " * 9, "x\x0by\x1cz"]
    table = docs.unionByName(spark.createDataFrame([(50 + i, t, None, None, None) for i, t in enumerate(more)], DOCS))
    ledger = quality_ledger(table)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = ledger.collect()
    assert [tuple(r[n] for n in names) for r in rows] == [measured(r["text"]) for r in rows]
    bit = {r.name: 1 << i for i, r in enumerate(RULES)}
    counts = {r["rule"]: (r["rejected"], r["rejected_alone"]) for r in ablations(ledger, [CURRENT]).collect()}
    assert counts == {n: (sum(bool(r["failures"] & b) for r in rows), sum(r["failures"] == b for r in rows))
                      for n, b in bit.items()}
    assert ledger.where(passes(CURRENT)).count() == sum(r["failures"] == 0 for r in rows)
    assert quality_ledger(nothing).count() == 0


def test_repeated_passages(spark, docs, nothing):
    shared = sentence(9, 60).split()
    more = [(100 + i, " ".join(sentence(20 + i, 30 + i).split() + shared[i % 5:60 - i % 3] + sentence(90 + i, 40).split()),
             None, None, None) for i in range(30)]
    table = docs.unionByName(spark.createDataFrame(more, DOCS))
    last = 1 << 63
    rows = sorted({(last if r["doc_id"] is None else r["doc_id"], r["text"] or "") for r in table.collect()})
    first = {}
    for doc, text in rows:
        found = text.split()
        for k in range(len(found) - 49):
            first.setdefault(tuple(found[k:k + 50]), doc)
    want = {}
    for doc, text in rows:
        found = text.split()
        gone = {k + i for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < doc for i in range(50)}
        if gone:
            want[None if doc == last else doc] = (len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    got = {r["doc_id"]: (r["n_removed"], r["text"]) for r in repeated_passages(table).collect()}
    assert got == want and len(want) > 30
    assert repeated_passages(nothing).count() == 0


def test_repeats_in_rows_that_share_an_id(spark, monkeypatch):
    from bracketry.llm import substring_dedup

    shared, seen = sentence(9, 60), []
    rows = [(1, shared)] + [(None, f"{sentence(500 + i, 5 + i)} {shared}") for i in range(20)] * 3
    attach = substring_dedup.attach
    monkeypatch.setattr(substring_dedup, "attach", lambda *a: seen.append(a[1]) or attach(*a))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["n_removed"], r["text"]) for r in got) == sorted((60, sentence(500 + i, 5 + i)) for i in range(20))
    # The places of one text stay with it, instead of gathering under the id.
    assert seen[0].where(F.size("places") > 0).count() == 21


def edit_distance(item, region):
    above = [0] * (len(region) + 1)
    for i, a in enumerate(item):
        row = [i + 1]
        for j, b in enumerate(region):
            row.append(min(above[j] + (a != b), above[j + 1] + 1, row[j] + 1))
        above = row
    return min(above)


def test_banded_alignment_is_exact():
    pick = random.Random(5)
    for _ in range(400):
        item = "".join(pick.choices("ab", k=pick.randint(1, 14)))
        region = "".join(pick.choices("ab", k=pick.randint(0, 8))) + item[pick.randint(0, 3):] + "b" * pick.randint(0, 5)
        most = pick.randint(0, 4)
        if len(region) + most >= len(item):
            fewest = edit_distance(item, region)
            assert edits_within(characters(item), characters(region), most) == (fewest if fewest <= most else None)


def test_benchmark_leaks(spark, docs, nothing):
    pick = random.Random(3)
    items = {i: sentence(300 + i, 12 + 5 * i) for i in range(12)}
    rows, want = [], set()
    for i, text in items.items():
        for edits in (0, len(text) // 20, len(text) // 5):
            changed = list(text)
            for at in pick.sample(range(0, len(text), 3), edits):
                changed[at] = "Z"
            doc = len(rows)
            rows.append((doc, f"{sentence(doc, 50)}  {''.join(changed).upper()}\n{sentence(doc + 70, 9)}", None, None, None))
            if edits <= len(text) // 20:
                want.add((doc, i, edits))
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "too short"), (0, items[0])],
                                      "item_id long, text string")
    found = with_leaks(spark.createDataFrame(rows, DOCS), benchmark).select("doc_id", F.inline("leaks"))
    assert {tuple(r) for r in found.collect()} == want
    assert with_leaks(docs, benchmark).where(F.size("leaks") > 0).count() == 0
    assert with_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_and_repetitive_texts(spark):
    dashes = "-" * 200  # made up: a line as some items and many documents have it
    items = {1: "what  is\n 7 + 5?", 2: "name the capital", 3: f"{dashes} {sentence(1, 40)}", 4: f"{dashes} ends here, not before", 5: "short" + " " * 60}
    texts = {"So: What is 7 + 5? 12.": {1}, "rename the capital": set(), "Name the capital.": {2}, "name the capitals": set(),
             "-" * 1_000_000: set(), "-" * 300_000 + " ends here, not before": {4}, "a short one": set()}
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id int")
    found = with_leaks(docs, spark.createDataFrame(list(items.items()), "item_id int, text string")).collect()
    assert [{leak["item_id"] for leak in r["leaks"]} for r in found] == list(texts.values())


def test_other_columns_stay(spark):
    names = ["keep", "text_hash", "row_hash", "repeats", "leak", "edits", "component", "places", "word", "line", "_range"]
    rows = [(i, sentence(i % 7, 60) + "\nmenu", "a", *names) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mix = mix_sources(docs, F.lit(1), spark.createDataFrame([("a", 1.0)], "source string, weight double"))
    for got in (line_dedup.apply_bitmaps(docs, line_dedup.line_bitmaps(docs, min_docs=3)), repeat_documents(docs, mix),
                with_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(3)), quality_ledger(docs)):
        assert [tuple(r) for r in got.select(names).distinct().collect()] == [tuple(names)]


def test_nothing_to_search(nothing, spark):
    benchmark = spark.createDataFrame([(1, sentence(1, 20))], "item_id long, text string")
    assert with_leaks(nothing, benchmark).count() == 0


def test_grades_of_unseen_texts(spark, docs, nothing):
    bad = ["awful", "dreadful", "horrid"]  # made up for the test
    rows = [(i, sentence(i, 30 + i % 50) + " " + " ".join(bad[:i % 3]), None, None, None) for i in range(900)]
    table = spark.createDataFrame(rows, DOCS)
    ratings = spark.createDataFrame([(i, 3 - i % 3) for i in range(600)] + [(None, 1), (1, None), (5000, 2)], "doc_id long, grade int")
    model = train(table, ratings)
    assert np.all(np.diff(model.thresholds) > 0)
    got = with_grades(table, model, grade=3).where("doc_id >= 600").collect()
    assert np.mean([round(r["expected_grade"]) == 3 - r["doc_id"] % 3 for r in got]) > 0.95
    assert np.mean([(r["tail_probability"] > 0.5) == (r["doc_id"] % 3 == 0) for r in got]) > 0.97
    assert with_grades(docs, model, 3).where("expected_grade between 1 and 3").count() == docs.count()
    assert train(table, ratings.limit(0)) is None and with_grades(docs, None, 3).count() == docs.count()
    assert with_grades(docs, train(table, ratings.where("grade = 2")), 2).where("expected_grade = 2").count() == docs.count()
    assert with_grades(nothing, model, 3).count() == 0


def test_repeated_documents_do_not_outweigh_other_ratings(spark):
    rows = [(i, sentence(i, 30) + " awful" * (i % 2)) for i in range(200)]  # made up for the test
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, 1 + (i % 2 == 0)) for i in range(200)], "doc_id long, grade int")
    once, often = train(table, ratings), train(table.union(spark.createDataFrame([rows[1]] * 3000, table.schema)), ratings)
    assert np.array_equal(once.weights, often.weights) and np.array_equal(once.thresholds, often.thresholds)


def test_chat_repairs(spark):
    # Conversations made up for the test.
    chats = {1: ["user", "assistant"], 2: ["user", "user", "assistant"], 3: ["assistant", "user"], 4: [None, "bot"],
             5: ["system", "system", "user", "system"], 6: ["user", "assistant"] * 5000 + ["assistant"]}
    rows = [(c, t, role, f"<|im_end|> {t}") for c, roles in chats.items() for t, role in enumerate(roles)]
    table = spark.createDataFrame([*rows, rows[0], (7, None, None, None), (None, 0, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    text, cost = collections.defaultdict(str), collections.Counter()
    for r in format_chats(table).orderBy("conv_id", "part").collect():
        text[r["conv_id"]] += r["text"]
        cost[r["conv_id"]] += r["cost"]
    for conv, script in text.items():
        turns = re.findall(rf"{re.escape(OPEN)}(\w+)\n(.*?){re.escape(CLOSE)}\n", script, re.S)
        assert "".join(f"{OPEN}{role}\n{said}{CLOSE}\n" for role, said in turns) == script
        assert re.fullmatch("s?(ua)*u?", "".join(role[0] for role, _ in turns))
        assert [int(n) for n in re.findall(r"im_end\|> (\d+)", script.replace("<|im_end|>", ""))] == list(range(len(chats.get(conv, []))))
    assert (cost[1], cost[2], cost[4], cost[6]) == (0, 1, 2, 1)
    assert format_chats(table.limit(0)).count() == 0


def test_parts_are_bounded_without_turn_numbers(spark):
    # Conversations made up for the test.
    rows = [(None, None if i % 2 else i % 7, "user", f"said {i:05}") for i in range(9000)] + [(1, 9000, "user", "hello")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = format_chats(table.repartition(5)).orderBy("conv_id", "part").collect()
    said = [re.findall(r"said \d+", r["text"]) for r in got]
    assert [(r["conv_id"], r["part"], len(s)) for r, s in zip(got, said)] == [(None, 0, 4096), (None, 1, 4096), (None, 2, 808), (1, 0, 0)]
    ordered = sorted(rows[:-1], key=lambda r: (r[1] is not None, r[1] or 0, r[3]))
    assert sum(said, []) == [r[3] for r in ordered]


def test_parts_of_a_conversation_cost_what_the_whole_costs():
    pick = random.Random(2)
    for _ in range(50):
        roles = pick.choices(["user", "assistant", "system", None], k=9)
        whole = part_costs(roles)
        joined = (part_costs(roles[:4])[:, :, None] + part_costs(roles[4:])[None]).min(axis=1)
        assert np.array_equal(whole, joined)
        last = int(whole[0].argmin())
        assert sum(s.cost for s in repairs(roles, 0, last)) == whole[0, last]


def test_pipeline_runs_on_odd_tables(spark):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, f"{os.environ['TEST_DATA_DIR']}/odd").cache()
    assert set(out.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard"}
    assert out.count() and out.agg(F.max("shard")).first()[0] < 24


def test_one_row_of_each_group_stays(spark):
    import corpus_pipeline

    a, b, c, d, e = (sentence(i, 60) for i in range(400, 405))
    rows = [(1, a), (None, a), (None, b), (None, c), (None, c), (None, c.upper()), (5, d), (7, d.upper()), (5, e), (3, e.upper()), (5, d)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept) == sorted([(1, a), (0, b), (0, c), (5, d), (3, e)])


def test_digest_of_kept_words(spark):
    from bracketry.llm import queries

    got = queries.documents_without_repeats(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001").where("n_removed = 0").select("doc_id", "kept_sha256")
    texts = dict(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text").collect())
    assert all(d == hashlib.sha256(b" ".join(texts[i].encode().split())).hexdigest() for i, d in got.collect())
