"""Estimates that stay cheap at any size: mergeable sketches and exact-size samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, count_col: str, min_share: float, report_share: float,
                  distinct_by: str | None = None) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, each with its count.

    Candidates come from Spark's frequent-items sketch (one pass, at most
    ``1 / support`` counters per partition, so memory is bounded); it may add
    false candidates but never misses a key above its support.  The candidates,
    a bounded list, are then counted exactly and kept when their count reaches
    ``report_share`` of the (HyperLogLog-estimated) total.
    """
    support = min(min_share / 2, report_share)
    cands = df.stat.freqItems([key], support).first()[0] or []
    cands = [c for c in cands if c is not None]
    if distinct_by is None:
        total = df.count()
    else:
        total = df.agg(F.approx_count_distinct(distinct_by, 0.01)).first()[0]
    if not cands:
        return df.sparkSession.createDataFrame([], f"{key} string, {count_col} double")
    subset = df.where(F.col(key).isin(cands))
    counted = subset.groupBy(key).agg(
        (F.countDistinct(distinct_by) if distinct_by else F.count(F.lit(1))).cast("double").alias(count_col))
    return counted.where(F.col(count_col) >= F.lit(report_share * total))


def exact_sample(df: DataFrame, key: str, n: int, seed: int = 17) -> DataFrame:
    """A uniform sample of exactly ``n`` rows (all rows if fewer), without replacement.

    Each row gets a pseudo-random rank, ``xxhash64(key, seed)``, and the ``n``
    smallest ranks are taken without a global sort.  Ranks are spread evenly
    over all 64-bit integers, so the n-th one is known to lie in a narrow band.
    One pass counts the rows below the band, which are all in; only the band's
    rows are ordered to pick the rest.  Should many rows share a key and the band
    miss, all rows are ordered.
    """
    total = df.count()
    if n >= total:
        return df
    ranked = df.withColumn("_rank", F.xxhash64(F.col(key), F.lit(seed)))
    share = n / total
    margin = 6 * math.sqrt(share * (1 - share) / total) + 1 / total

    def rank_at(q: float) -> Column:
        return F.lit(min(max(int((q - 0.5) * 2 ** 64), -2 ** 63), 2 ** 63 - 1))

    below = F.col("_rank") < rank_at(share - margin)
    band = ~below & (F.col("_rank") <= rank_at(share + margin))
    taken, near = ranked.agg(F.count_if(below), F.count_if(band)).first()
    if not taken <= n <= taken + near:
        return ranked.orderBy("_rank", key).limit(n).drop("_rank")
    rest = ranked.where(band).orderBy("_rank", key).limit(n - taken)
    return ranked.where(below).unionByName(rest).drop("_rank")


def proportion_interval(successes: Column, n: Column, population: Column, z: float = 1.96):
    """Normal-approximation interval for a sampled share, with the finite
    population correction; clipped to [0, 1]."""
    p = successes / n
    fpc = F.when(population > 1, (population - n) / (population - 1)).otherwise(F.lit(0.0))
    se = F.sqrt(p * (1 - p) / n * fpc)
    return p, F.greatest(F.lit(0.0), p - z * se), F.least(F.lit(1.0), p + z * se)


def sample_size(total: int, share: float, minimum: int) -> int:
    return min(total, max(math.ceil(share * total), minimum))
