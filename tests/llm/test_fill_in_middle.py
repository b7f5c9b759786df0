"""Texts rearranged to fill in their middle: exact round trips, and a plain version with slices of lists."""

import collections
import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bracketry.llm.fill_in_middle import FORMS, Piece, arranged, cut, fill_in_middle, original, parsed, restored, unit_end, written

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


@given(st.text("ab \n\té😀<", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(sorted(FORMS)))
def test_round_trip(text, first, second, form):
    low, high = sorted((min(first, len(text)), min(second, len(text))))
    parts = cut(cut([Piece(text, 0, len(text))], high), low)
    assert [written([p]) for p in parts] == [text[:low], text[low:high], text[high:]]
    pieces = arranged(parts, form)
    assert original(pieces, form) == parts
    assert written(original(parsed(written(pieces), form), form)) == text


@given(st.text("ab \n\x0b", max_size=20))
def test_units(text):
    units = re.findall(UNIT, text)
    assert [unit_end(text, k) for k in range(len(units) + 1)] == [len("".join(units[:k])) for k in range(len(units) + 1)]


def by_hand(doc_id, text):
    text = text or ""
    units = re.findall(UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if draws[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_table(spark):
    texts = ["one", " two words ", None, "", "\n", "é 😀\tü " * 9, "has <S> inside", "x " * 100_000, "y" * 200_000 + "\n" * 9]
    rows = [(i, texts[i % len(texts)], i) for i in range(90)] + [(None, "no id here", 0), (None, None, None), (3, "", 3), (3, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim int").withColumn("form", F.lit("kept"))
    got = fill_in_middle(docs).withColumn("back", restored("fim.text", "fim.form")).collect()
    assert len(got) == len(rows) and {r["form"] for r in got} == {"kept"}
    assert all(tuple(r["fim"]) == by_hand(r["doc_id"], r["text"]) and r["back"] == (r["text"] or "") for r in got)
    assert set(collections.Counter(r["fim"]["form"] for r in got)) == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r["fim"]["form"] for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}
