"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

TABLES = ["product", "product_prior", "tax_bracket", "price_action", "change_log", "price_list", "product_feed"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in records]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False, limit: int = 5) -> str | None:
    if ordered:
        if spark_rows == duck_rows:
            return None
        for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
            if a != b:
                return f"row {i}: spark {a} != duckdb {b}"
        return f"lengths differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}")


def last_states(states):
    """The product table after the last record of every code, from the states around each record."""
    after = [c for c in states.columns if c.startswith("after_")]
    last = states.groupBy("product_code").agg(F.max_by(F.struct("live_after", *after), "seq").alias("s"))
    return last.where("s.live_after").select("product_code", *[F.col(f"s.{c}").alias(c[6:]) for c in after])
