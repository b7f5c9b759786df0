"""Names found by their rare parts, against comparing all pairs of invented names."""

import itertools
import random

from bracketry.operators.similar_names import likely_pairs, name_parts, plain_name, resubmitted, similar_spellings


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(4)
    words = ["vanilla", "choc", "mint", "swirl", "bar", "no", "1", "2", "é", "deluxe family tub", "ice", "冰淇淋"]
    names = [" ".join(pick.choices(words, k=pick.randrange(1, 7))) for _ in range(300)] + ["", "a", "ab", "abc", "x" * 500, "vanilla " * 90]
    wanted, known = names[::2], [n + pick.choice(["", "", "s", " 7"]) for n in names]
    want = {}
    for a in set(wanted) - {""}:
        for b in set(known) - {""}:
            one, two = set(name_parts(a)), set(name_parts(b))
            if 5 * len(one & two) >= 4 * len(one | two):
                want[a, b] = len(one & two) / len(one | two)
    tables = [spark.createDataFrame([(n,) for n in side], "name string") for side in (wanted, known)]
    got = similar_spellings(*tables).collect()
    assert {(r["wanted"], r["known"]): r["similarity"] for r in got} == want and len(got) == len(want) > 100


def test_spelling_does_not_matter(spark):
    assert plain_name("  Crème  BRÛLÉE\n") == "crème brûlée"
    feed = spark.createDataFrame([(1, None, "CRÈME  brûlée"), (1, None, "CRÈME  brûlée"), (2, "A", "crème brûlée"), (3, "new", None), (4, "x", " ")],
                                 "submission_id long, product_code string, product_name string")
    product = spark.createDataFrame([("B", "Crème brûlée"), ("A", "crème brûlée "), ("C", None), ("D", "")], "product_code string, product_name string")
    assert [tuple(r) for r in resubmitted(feed, product).collect()] == [(1, 2, "A", 1.0)]


def test_names_with_one_word_in_common_are_not_listed_as_pairs(spark):
    first = ["golden", "velvet", "smoky", "wild", "toasted", "alpine", "midnight", "spiced", "frosty", "lazy"]
    last = ["swirl", "crunch", "bites", "scoop", "delight", "ripple", "twist", "cup", "pint", "cone"]
    made_up = [f"{a} quixotic {b}" for a, b in itertools.product(first, last)]
    names = spark.createDataFrame([(side, i, name_parts(n)) for side in ("wanted", "known") for i, n in enumerate(made_up)],
                                  "side string, id long, parts array<string>")
    sets = [set(name_parts(n)) for n in made_up]
    alike = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if 5 * len(a & b) >= 4 * len(a | b)}
    found = {tuple(r) for r in likely_pairs(names, 0.8).collect()}
    assert alike <= found and len(found) < 2 * len(alike)
