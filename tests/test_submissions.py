"""All submissions in order of issue equal a write-by-write model, also with few codes and many ties."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from bracketry import schemas
from bracketry.operators.submissions import apply_submissions
from bracketry.plans import price_lists
from bracketry.sources.tables import read_table
from compare import TABLES
from conftest import data_dir
import model


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _by_code(rows):
    return {r["product_code"]: r for r in rows}


def _expected(t):
    """Apply one write after another."""
    state = {r["product_code"]: dict(r) for r in t["product"]}
    writes = [((r["submitted_at"], 0, r["submission_id"]), r) for r in t["product_feed"]]
    writes += [((r["issued_at"], 2, r["action_id"]), r) for r in t["price_action"]]
    lists = {}
    for r in t["price_list"]:
        lists.setdefault(r["list_id"], []).append(r)
    writes += [((min(r["submitted_at"] for r in lines), 1, i), lines) for i, lines in lists.items()]
    for (_, kind, _), w in sorted(writes, key=lambda x: x[0]):
        touched = []
        if kind == 0 and w["product_code"] is not None and w["product_code"] not in state:
            row = dict.fromkeys(schemas.PRODUCT.fieldNames()) | {
                c: w[c] for c in ("product_code", "product_name", "category", "base_price")}
            state[w["product_code"]] = row
            touched = [(row, row["base_price"])]
        elif kind == 1:
            prices = {}
            for r in w:
                if r["product_code"] in state and r["base_price"] is not None:
                    prices.setdefault(r["product_code"], set()).add(model.round_cents(r["base_price"]))
            touched = [(state[c], min(p)) for c, p in prices.items() if len(p) == 1]
        elif kind == 2 and w["category"] is not None and w["factor"] is not None:
            key = w["category"].rstrip(" ").lower()
            touched = [(r, None if r["base_price"] is None else model.round_cents(r["base_price"] * w["factor"]))
                       for r in state.values() if r["category"] is not None and r["category"].rstrip(" ").lower() == key]
        for row, price in touched:
            row["base_price"] = price
            model.reprice(row, t["tax_bracket"])
    return state


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_tables_equal_model(spark, dataset):
    d = data_dir(dataset)
    t = {n: _rows(read_table(spark, d, n)) for n in TABLES}
    got = _rows(price_lists.apply_all_submissions(spark, d))
    assert len(got) == len(_by_code(got))
    assert _by_code(got) == _expected(t)


@pytest.mark.parametrize("seed", range(4))
def test_crowded_random_submissions_equal_model(spark, seed):
    """Few codes and few moments, so that ties, gaps between brackets and late inserts all meet."""
    rng = random.Random(seed)

    def when():
        return dt.datetime(2026, 1, rng.randint(1, 6))

    def price():
        return rng.choice([None, D("-1.00"), D("1.00"), D("4.99"), D("5.00"), D("7.50"), D("40.00")])

    def category():
        return rng.choice(["Sorbet", "sorbet  ", "Gelato", None])

    codes = ["a", "b", "c", "d", None]
    t = {
        "tax_bracket": [(1, "low", D("0.00"), D("4.00"), D("0.0500")), (2, "open", D("5.00"), D("6.00"), None),
                        (3, "high", D("7.00"), D("20.00"), D("0.1000")), (4, "no bound", None, D("90.00"), D("0.2000"))],
        "product": [(c, c, category(), price(), 3, D("1.11"), D("2.22")) for c in "ab"],
        "product_feed": [(i, rng.choice(codes), "new", category(), price(), "api", when()) for i in range(8)],
        "price_action": [(i, category(), rng.choice([None, D("1.0000"), D("1.2500"), D("0.3333")]), when(), None)
                         for i in range(6)],
        "price_list": [(i, n, rng.choice(codes), price(), at) for i in range(12) for at in [when()] for n in range(3)],
    }
    df = {n: spark.createDataFrame(rows, schemas.TABLES[n]) for n, rows in t.items()}
    got = apply_submissions(*[df[n] for n in ("product", "product_feed", "price_list", "price_action", "tax_bracket")])
    assert _by_code(_rows(got)) == _expected({n: _rows(x) for n, x in df.items()})
