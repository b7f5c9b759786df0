"""Key checks and winner selection.

A product code must identify one row: the repricing rule finds touched rows
again by code, so a repeated code could take another row's tax and a NULL code
is never found.  These checks are Spark jobs; run them once per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_or_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or occur more than once, with their row counts.

    One aggregation with map-side partial counts, so a hot key costs one row
    per map task in the shuffle.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(
        F.col(key).isNull() | (F.col("rows") > 1))


def assert_unique_keys(df: DataFrame, key: str, what: str = "table") -> None:
    """Fail when ``key`` is NULL or repeated in ``df``."""
    bad = duplicate_or_null_keys(df, key).limit(1).collect()
    if bad:
        raise ValueError(f"{what}: key {key} value {bad[0][key]!r} occurs {bad[0]['rows']} times "
                         "or is NULL; keys must be unique and not null")


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order_cols`` (compared in order).

    ``max_by`` is a partial aggregate, so a key holding many rows is reduced on
    the map side before the shuffle; exact repeated rows are harmless.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(c) for c in order_cols])
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_w")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(winner)
            .select(*[F.col("_w")[c].alias(c) for c in cols]))


def latest_submission_per_code(feed: DataFrame) -> DataFrame:
    """Winning new-product submission per code: latest submitted_at, ties to the
    higher submission_id; NULL codes are ignored, codes compare exactly."""
    return latest_per_key(feed, "product_code", ["submitted_at", "submission_id"])
