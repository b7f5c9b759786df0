"""Projections, filters, gates, key joins and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.text import category_equals, text_equals
from bracketry.schemas import PRICING_COLUMNS


def project_pricing(df: DataFrame) -> DataFrame:
    """Code, name, base price, bracket, tax and final price, as stored."""
    return df.select(*PRICING_COLUMNS)


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Point lookup; empty for an absent key.  Plain equality reaches the Parquet scan."""
    return df.where(F.col(key) == F.lit(value))


def filter_by_category(df: DataFrame, value: str, folded: bool = True) -> DataFrame:
    """Rows of one category.  ``folded`` ignores case and trailing spaces; otherwise exact."""
    cond = category_equals("category", value) if folded else text_equals("category", value)
    return df.where(cond)


def assigned_column_gate(changes: DataFrame, flag: str = "sets_price") -> DataFrame:
    """Change records that assign a watched column -- assigned, not changed: a
    record assigning the same value or NULL passes the gate."""
    return changes.where(F.col(flag))


def origin_gate(changes: DataFrame, origin: str = "user") -> DataFrame:
    """Change records not written by an automatic rule, so that a job never
    reprices its own output."""
    return changes.where(F.col("origin") == F.lit(origin))


def key_join(df: DataFrame, changes: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join of a table to its change set on the key."""
    return df.join(changes, key, how)


def exists_by_key(keys: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Rows of ``keys`` whose key is present in ``df`` (SQL ``EXISTS``)."""
    return keys.join(df.select(key), key, "left_semi")


def missing_by_key(keys: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Rows of ``keys`` whose key is absent from ``df`` or NULL (``NOT EXISTS``)."""
    return keys.join(df.select(key), key, "left_anti")


def order_by_key(df: DataFrame, key: str = "product_code") -> DataFrame:
    """Sort ascending on the key in binary (code point) order."""
    return df.orderBy(F.col(key).asc())

