"""Each stage of the corpus pipeline on small tables made up for the tests, and all of them on empty ones."""

import collections
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
BAD = ["awful", "dreadful", "horrid"]


def _words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))


def _table(spark, texts, sources=("web",)):
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _save(spark, folder, docs, labels=(), benchmark=()):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(benchmark), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_rejected_documents_go_and_others_stay(spark, tmp_path):
    texts = [_words(i, 40) + (" " + " ".join(BAD) if i % 4 == 0 else "") for i in range(800)]
    docs = _table(spark, texts)
    folder = _save(spark, tmp_path, docs, [(i, 1, int(i % 4 == 0)) for i in range(500)])
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(800) if i % 4}


def test_documents_with_benchmark_items_go(spark, tmp_path):
    items = [(i, _words(1000 + i, 20)) for i in range(5)]
    texts = [_words(i, 60) + (f" {items[i // 10][1]} " if i % 10 == 0 else " ") + _words(i + 500, 60) for i in range(50)] + [None, ""]
    docs = _table(spark, texts)
    kept = corpus_pipeline.without_benchmarks(spark, docs, _save(spark, tmp_path, docs, benchmark=items))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(52) if i % 10 or i == 50}


def test_sources_get_their_shares(spark):
    docs = _table(spark, [_words(i, 10 + i % 20) for i in range(900)], ["a", "b", "c"])
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns
    size, taken = collections.Counter(), collections.Counter()
    for rows, total in ((docs, size), (mixed, taken)):
        for r in rows.collect():
            total[r["source"]] += len(r["text"].split())
    # By weight (5, 2, 1) the first source would get 2.8 times its words. It stops at twice; the others share the rest.
    rest = 1.5 * sum(size.values()) - 2 * size["a"]
    assert dict(taken) == pytest.approx({"a": 2 * size["a"], "b": rest * 2 / 3, "c": rest / 3}, abs=30)


def test_every_row_gets_a_shard(spark):
    docs = _table(spark, [_words(i, 5 + i % 50) for i in range(2000)])
    got = corpus_pipeline.sharded(spark, docs, "").collect()
    bytes_in = collections.Counter()
    for r in got:
        bytes_in[r["shard"]] += len(r["text"]) + 8
    assert sorted(r["doc_id"] for r in got) == list(range(2000))
    assert set(bytes_in) == set(range(24)) and max(bytes_in.values()) < 1.1 * min(bytes_in.values())


def test_empty_tables(spark, tmp_path):
    folder = _save(spark, tmp_path, spark.createDataFrame([], DOCS))
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "shard"]
    assert out.count() == 0
