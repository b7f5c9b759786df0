"""Building blocks not covered by the job-level tests."""

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F
from bracketry.operators import mutations as M
from bracketry.operators import pricing as P
from bracketry.operators.selection import exists_by_key, key_join, missing_by_key
from bracketry.schemas import PRODUCT
from bracketry.sources import versions
from bracketry.sources.tables import read_table
from conftest import data_dir

# Invented rows.
ROWS = [("A", "alpha", "Gelato", D("1.00"), 1, D("0.04"), D("1.04")),
        ("B", "beta", "GELATO ", D("2.00"), 1, D("0.08"), D("2.08")),
        ("C", None, None, None, None, None, None)]


def test_update_from_assigns_matched_rows_only(spark):
    df = spark.createDataFrame(ROWS, PRODUCT)
    src = spark.createDataFrame([("A", "new a"), ("Z", "ghost")], "product_code string, name string")
    out = {r["product_code"]: r["product_name"] for r in M.update_from(df, src, "product_code", {"product_name": "name"}).collect()}
    assert out == {"A": "new a", "B": "beta", "C": None}


def test_insert_rows_fills_missing_columns_with_null(spark):
    df = spark.createDataFrame(ROWS, PRODUCT)
    new = spark.createDataFrame([("D", D("3.00"))], "product_code string, base_price decimal(10,2)")
    out = M.insert_rows(df, new).where("product_code = 'D'").first()
    assert (out["base_price"], out["product_name"], out["tax_bracket_id"]) == (D("3.00"), None, None)


def test_key_joins(spark):
    df = spark.createDataFrame(ROWS, PRODUCT)
    keys = spark.createDataFrame([("A",), ("Z",), (None,)], "product_code string")
    assert [r[0] for r in exists_by_key(keys, df, "product_code").collect()] == ["A"]
    assert sorted(r[0] or "" for r in missing_by_key(keys, df, "product_code").collect()) == ["", "Z"]
    assert key_join(df, keys, "product_code").count() == 1


def test_incomplete_version_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    df = spark.createDataFrame(ROWS, PRODUCT)
    first = versions.write_table(df, root)
    os.makedirs(os.path.join(root, "v00000001-0123456789ab"))
    with open(os.path.join(root, "v00000001-0123456789ab", "part-0.parquet"), "w") as f:
        f.write("half written")
    assert versions.latest_version(spark, root) == first
    second = versions.write_table(df.limit(1), root)
    assert second.split("/")[-1].startswith("v00000002")
    assert versions.read_latest(spark, root, PRODUCT).count() == 1


def test_backfill_is_idempotent_and_keeps_row_count(spark):
    d = data_dir("odd")
    product, brackets = read_table(spark, d, "product"), read_table(spark, d, "tax_bracket")
    once = P.backfill(product, brackets)
    twice = P.backfill(once, brackets)
    assert once.count() == product.count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("product_code").isNull()).count() == 0
