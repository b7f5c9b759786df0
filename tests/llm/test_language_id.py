"""Language identification on texts made up of a few words in each language."""

import random
from itertools import product

import numpy as np
import pytest

from bracketry.llm.language_id import STRETCH, Model, Words, stretches, train, with_languages

VOCABULARY = {"en": "the house stands where three rivers meet and nothing moves", "de": "der schnee liegt schon über den stillen feldern und wäldern",
              "el": "το σπίτι στέκεται δίπλα στο ποτάμι", "ru": "дом стоит у реки под старыми деревьями"}
DOCS = "doc_id long, text string, lang string, languages int, score int"


def prose(lang, n, seed=0):
    return " ".join(random.Random(f"{lang}{seed}").choices(VOCABULARY[lang].split(), k=n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(lang, 30, i), lang, 1, 1) for i in range(40) for lang in VOCABULARY]
    odd = [(None, prose("en", 9), "en", None, None), (1, None, "de", None, None), (2, "", "ru", None, None), (3, "x", None, None, None)]
    return train(spark.createDataFrame(rows + odd, DOCS))


def test_mixed_texts(spark, model):
    mixed = f"{prose('en', 40)} -- 17 {prose('de', 30)}\n{prose('ru', 3)}. {prose('de', 20)}"
    spans = [(0, 39, "en"), (42, 71, "de"), (72, 74, "ru"), (75, 94, "de")]
    long = " ".join(prose(lang, 20_000, 3) for lang in ("en", "de"))
    texts = {mixed: ("de", spans), None: ("und", []), "": ("und", []), "12 -- !": ("und", []), "\n der schnee": ("de", [(0, 1, "de")]),
             "ДОМ the": None, "漢字": None, "y" * 30_000: None, long: ("de", None)}
    rows = [(i, t, "xx", 5, 5) for i, t in enumerate(texts)] + [(None, mixed, None, None, None)] * 2
    got = with_languages(spark.createDataFrame(rows, DOCS), model).collect()
    assert len(got) == len(rows)
    for row in got:
        found, want = row["languages"], texts[row["text"]]
        assert 0 <= found["score"] <= 1 and row["lang"] in ("xx", None)
        if want:
            assert found["lang"] == want[0] and (found["score"] > 0) == (want[0] != "und")
            if want[1] is not None:
                assert [tuple(s) for s in found["spans"]] == want[1]
        if row["text"] == long:
            assert found["spans"][0]["first_word"] == 0 and found["spans"][-1]["last_word"] == 39_999
            assert abs(found["spans"][0]["last_word"] - 19_999) < 3


def test_held_out_accuracy(spark, model):
    rows = [(i, prose(lang, 6, 900 + i), lang, 1, 1) for i in range(50) for lang in VOCABULARY]
    got = with_languages(spark.createDataFrame(rows, DOCS), model).collect()
    assert all(r["languages"]["lang"] == r["lang"] for r in got)


def test_without_ratings_or_rows(spark, model):
    nothing = spark.createDataFrame([], DOCS)
    assert train(nothing) is None
    assert with_languages(nothing, model).count() == 0
    one = with_languages(spark.createDataFrame([(1, "the house", None, 1, 1)], DOCS), None).first()
    assert tuple(one["languages"]) == ("und", 0.0, [])


def test_labels_are_the_best_path():
    rng = np.random.default_rng(3)
    model = Model(["a", "b", "c"], np.zeros((1 << 16, 3), np.float32), np.ones((30, 3), bool), penalty=1.0)
    words = Words(["x " * 6, "?", "y", "z " * 4])
    scores = rng.normal(size=(len(words.first), 3))
    model.word_scores = lambda _: scores.copy()
    got = model.labels(words)

    def value(path, at):
        return sum(scores[at + i, s] for i, s in enumerate(path)) - sum(a != b for a, b in zip(path, path[1:]))

    for stretch in (0, 2, 3):
        at, n = np.flatnonzero(words.stretch == stretch)[0], (words.stretch == stretch).sum()
        assert tuple(got[at:at + n]) == max(product(range(3), repeat=n), key=lambda p: value(p, at))


def test_stretches_lose_nothing():
    for text in ("", "a", "word " * 9000, "x" * (3 * STRETCH + 1), "\n" * (2 * STRETCH)):
        parts = list(stretches(text))
        assert "".join(parts) == text and all(0 < len(p) <= STRETCH for p in parts)
