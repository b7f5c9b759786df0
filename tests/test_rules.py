"""The repricing rule on small hand-made catalogues: the five display scenarios
of a price change, and one case per behaviour the rule must keep."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bracketry.functions.money import final_price, scale_price, tax_amount
from bracketry.operators import mutations as M
from bracketry.operators import pricing as P
from bracketry.operators.replay import replay_changes
from bracketry.schemas import CHANGE_LOG, PRODUCT, PRODUCT_SEED, TAX_BRACKET

# Three brackets with invented rates, used by every case here.
BRACKETS = [(1, "Economy", D("0.00"), D("3.99"), D("0.0500")),
            (2, "Standard", D("4.00"), D("6.99"), D("0.0750")),
            (3, "Premium", D("7.00"), D("9.99"), D("0.1000"))]

# Example products, already priced under BRACKETS.
PRODUCTS = [("TP-001", "Plain Cream", "Classic", D("3.50"), 1, D("0.18"), D("3.68")),
            ("TP-002", "Chocolate", "Classic", D("3.75"), 1, D("0.19"), D("3.94")),
            ("TP-005", "Strawberry", "Classic", D("4.50"), 2, D("0.34"), D("4.84")),
            ("TP-008", "Peach Sorbet", "Tropical", D("4.00"), 2, D("0.30"), D("4.30")),
            ("TP-011", "Pistachio", "Classic", D("4.25"), 2, D("0.32"), D("4.57")),
            ("TP-015", "Mint", "Classic", D("3.99"), 1, D("0.20"), D("4.19"))]


@pytest.fixture()
def brackets(spark):
    return spark.createDataFrame(BRACKETS, TAX_BRACKET)


@pytest.fixture()
def product(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCT)


def row(df, code):
    r = df.where(F.col("product_code") == code).collect()
    assert len(r) == 1
    return (r[0]["base_price"], r[0]["tax_bracket_id"], r[0]["tax_amount"], r[0]["final_price"])


def set_price(df, brackets, code, price, **kw):
    return P.reprice_on_update(df, brackets, F.col("product_code") == code,
                               {"base_price": F.lit(price).cast("decimal(10,2)")}, **kw)


def test_t1_price_change_within_bracket(product, brackets):
    assert row(set_price(product, brackets, "TP-001", D("3.75")), "TP-001") == (D("3.75"), 1, D("0.19"), D("3.94"))


def test_t2_price_change_across_brackets(product, brackets):
    assert row(set_price(product, brackets, "TP-008", D("7.50")), "TP-008") == (D("7.50"), 3, D("0.75"), D("8.25"))


def test_t4_insert_is_priced(spark, product, brackets):
    new = spark.createDataFrame([("TP-026", "Salted Caramel Swirl", "Specialty", D("6.00"))], PRODUCT_SEED)
    out = M.replace_rows(product, P.price_new_rows(new, brackets, PRODUCT), "product_code")
    assert row(out, "TP-026") == (D("6.00"), 2, D("0.45"), D("6.45"))
    again = M.replace_rows(out, P.price_new_rows(new, brackets, PRODUCT), "product_code")
    assert again.count() == out.count() == len(PRODUCTS) + 1


def test_t5_lower_edge_belongs_to_its_bracket(product, brackets):
    assert row(set_price(product, brackets, "TP-001", D("4.00")), "TP-001") == (D("4.00"), 2, D("0.30"), D("4.30"))


def test_s1_untouched_rows_stay_stale(product, brackets):
    edited = M.update_by_key(product, "product_code", "TP-001", {"tax_amount": F.lit(D("9.00"))})
    out = set_price(edited, brackets, "TP-002", D("3.80"))
    assert row(out, "TP-001")[2] == D("9.00")


def test_s2_gate_is_on_assignment_not_change(product, brackets):
    edited = M.update_by_key(product, "product_code", "TP-001", {"tax_amount": F.lit(D("9.00"))})
    named = P.reprice_on_update(edited, brackets, F.col("product_code") == "TP-001",
                                {"product_name": F.lit("Vanilla Bean")})
    assert row(named, "TP-001")[2] == D("9.00")
    same = set_price(edited, brackets, "TP-001", D("3.50"))
    assert row(same, "TP-001") == (D("3.50"), 1, D("0.18"), D("3.68"))


@pytest.mark.parametrize("price,expected", [
    (D("0.00"), (1, D("0.00"), D("0.00"))), (D("6.99"), (2, D("0.52"), D("7.51"))),
    (D("7.00"), (3, D("0.70"), D("7.70"))), (D("9.99"), (3, D("1.00"), D("10.99"))),
    (D("2.50"), (1, D("0.13"), D("2.63"))), (D("0.70"), (1, D("0.04"), D("0.74"))),
])
def test_s3_s4_edges_and_rounding(product, brackets, price, expected):
    assert row(set_price(product, brackets, "TP-001", price), "TP-001") == (price, *expected)


@pytest.mark.parametrize("price", [D("10.00"), D("-1.00"), None])
def test_s5_unmatched_price_keeps_old_values(product, brackets, price):
    assert row(set_price(product, brackets, "TP-001", price), "TP-001") == (price, 1, D("0.18"), D("3.68"))


def test_s5_unmatched_insert_has_nulls(spark, product, brackets):
    new = spark.createDataFrame([("TP-030", "Big Tub", "Tubs", D("10.00"))], PRODUCT_SEED)
    out = P.price_on_insert(product, brackets, new)
    assert row(out, "TP-030") == (D("10.00"), None, None, None)


def test_s5_history_matters(product, brackets):
    out = set_price(set_price(product, brackets, "TP-001", D("7.50")), brackets, "TP-001", D("12.00"))
    assert row(out, "TP-001") == (D("12.00"), 3, D("0.75"), D("8.25"))


def test_s5_null_rate_bracket(spark, product):
    b = spark.createDataFrame(BRACKETS[:2] + [(3, "Premium", D("7.00"), D("9.99"), None)], TAX_BRACKET)
    assert row(set_price(product, b, "TP-001", D("7.50")), "TP-001") == (D("7.50"), 3, None, None)


def test_s6_overlapping_brackets_are_rejected(spark):
    b = spark.createDataFrame([(1, "a", D("0.00"), D("4.00"), D("0.05")),
                               (2, "b", D("4.00"), D("6.99"), D("0.075"))], TAX_BRACKET)
    with pytest.raises(ValueError):
        P.check_brackets(b)


def test_s7_rate_edit_reprices_nothing_until_backfill(spark, product):
    b = spark.createDataFrame([(1, "Economy", D("0.00"), D("3.99"), D("0.0600"))] + BRACKETS[1:], TAX_BRACKET)
    assert row(product, "TP-001") == (D("3.50"), 1, D("0.18"), D("3.68"))
    assert row(P.backfill(product, b), "TP-001") == (D("3.50"), 1, D("0.21"), D("3.71"))


def test_s8_delete_twice_is_harmless(product):
    once = M.delete_where(product, F.col("product_code") == "TP-001")
    twice = M.delete_where(once, F.col("product_code") == "TP-001")
    assert twice.count() == len(PRODUCTS) - 1
    assert sorted(product.exceptAll(twice).select("product_code").collect()) == [("TP-001",)]


def test_s9_direct_write_survives_unless_price_assigned(product, brackets):
    out = P.reprice_on_update(product, brackets, F.col("product_code") == "TP-001",
                              {"tax_amount": F.lit(D("9.00")), "base_price": F.lit(D("3.75"))})
    assert row(out, "TP-001") == (D("3.75"), 1, D("0.19"), D("3.94"))


def test_s10_rule_origin_writes_do_not_reprice(product, brackets):
    out = set_price(product, brackets, "TP-001", D("7.50"), origin="rule")
    assert row(out, "TP-001") == (D("7.50"), 1, D("0.18"), D("3.68"))


def test_s11_price_is_rounded_before_lookup(product, brackets):
    out = set_price(product, brackets, "TP-001", D("3.995"))
    assert row(out, "TP-001") == (D("4.00"), 2, D("0.30"), D("4.30"))


def test_s12_repeated_or_null_keys_are_rejected(spark):
    from bracketry.operators.keys import assert_unique_keys
    dup = spark.createDataFrame([PRODUCTS[0], PRODUCTS[0]], PRODUCT)
    with pytest.raises(ValueError):
        assert_unique_keys(dup, "product_code")
    null = spark.createDataFrame([(None,) + PRODUCTS[0][1:]], PRODUCT)
    with pytest.raises(ValueError):
        assert_unique_keys(null, "product_code")


def test_replay_skips_insert_on_live_code_and_history_matters(spark, product, brackets):
    # invented change records
    log = spark.createDataFrame([
        (1, "TP-001", "I", "user", True, True, "Dup", "X", D("1.00"), None, None),
        (2, "TP-001", "U", "user", False, True, None, None, D("7.50"), None, None),
        (3, "TP-001", "U", "user", False, True, None, None, D("12.00"), None, None),
        (3, "TP-001", "U", "user", False, True, None, None, D("12.00"), None, None),
        (4, "TP-002", "D", "user", False, False, None, None, None, None, None),
        (5, "TP-002", "I", "rule", True, True, "New", "Y", D("5.00"), None, None),
        (6, "TP-099", "U", "user", True, True, "Ghost", None, D("5.00"), None, None),
    ], CHANGE_LOG)
    out = replay_changes(product, log, brackets)
    assert row(out, "TP-001") == (D("12.00"), 3, D("0.75"), D("8.25"))
    assert row(out, "TP-002") == (D("5.00"), None, None, None)
    assert out.where(F.col("product_code") == "TP-099").count() == 0


def test_money_functions_use_exact_decimals(spark):
    df = spark.createDataFrame([(D("0.70"),), (D("-2.50"),), (None,)], "p decimal(10,2)")
    got = df.select(tax_amount("p", D("0.0500")).alias("t"), final_price("p", D("0.0500")).alias("f")).collect()
    assert [tuple(r) for r in got] == [(D("0.04"), D("0.74")), (D("-0.13"), D("-2.63")), (None, None)]
    with pytest.raises(TypeError):
        scale_price("p", 1.2)


def test_single_price_list_reprices_listed_rows(spark, product, brackets):
    prices = spark.createDataFrame([("TP-001", D("7.504")), ("TP-002", D("12.00")), ("TP-404", D("1.00"))],
                                   "product_code string, base_price decimal(12,4)")
    out = P.apply_price_list(product, prices, brackets)
    assert out.count() == len(PRODUCTS)
    assert row(out, "TP-001") == (D("7.50"), 3, D("0.75"), D("8.25"))
    assert row(out, "TP-002") == (D("12.00"), 1, D("0.19"), D("3.94"))
    assert row(out, "TP-005") == (D("4.50"), 2, D("0.34"), D("4.84"))
