"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketry.runtime import new_run_dir

#: ASCII white space: what separates words in all operators of this package.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z; every other character stays as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def words(text: Column) -> Column:
    """The text's words; an empty array for a text without words, or no text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE + "+"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and go on from the copy.

    For results that several later steps read. The copy cuts the lineage and
    outlives lost executors. Its folder is named for the job and never reused;
    whoever owns the checkpoint folder may empty it once the job has ended.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows with a summary that has one row per key, whatever a key's share of the rows.

    Keys compare null-safe. The digest among the join keys makes Spark deal out
    both sides anew instead of reusing the aggregate's partitioning, which
    adaptive execution could not split for a hot key.
    """
    digest = F.xxhash64(*[F.col(k) for k in keys])
    left = rows.withColumn("_digest", digest)
    right = summary.select(digest.alias("_key_digest"), *[F.col(k).alias(f"_key_{k}") for k in keys],
                           *[c for c in summary.columns if c not in keys])
    same = F.col("_digest") == F.col("_key_digest")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return left.join(right, same, how).drop("_digest", "_key_digest", *[f"_key_{k}" for k in keys])


def one_of_each(rows: DataFrame, keys: list[str], job: str) -> DataFrame:
    """One row for each combination of the keys, any one of those that share it.

    Rows that already are the only ones of their keys are not shuffled, so wide
    rows cost little where few are repeated.
    """
    repeated = saved(rows.groupBy(*keys).count().where("count > 1").select(*keys), job)
    if repeated.isEmpty():
        return rows
    return attach(rows, repeated, keys, "left_anti").union(
        attach(rows, repeated, keys, "left_semi").dropDuplicates(keys))


def running_total(rows: DataFrame, group: list[str], order: str, value: Column, name: str,
                  ties_together: bool = False) -> DataFrame:
    """Add the sum of ``value`` over the rows of the group that come before this one.

    ``rows`` is read three times, so pass a saved table. ``order`` names a
    column of evenly spread 64-bit hashes. Each group is cut into ranges of the
    hash: one pass sums the ranges, another adds up inside them. With about the
    square root of the row count as the number of ranges, neither a range nor
    the list of ranges grows faster than that root, so no task holds a whole
    group. Rows of a group with equal hashes stand in arbitrary order or, with
    ``ties_together``, all get the sum before the first of them.
    """
    ranges = int(rows.count() ** 0.5) + 1
    upper = F.shiftrightunsigned(F.col(order), 33)
    rows = rows.withColumn("_range", F.shiftright(upper * F.lit(ranges).cast("long"), 31).cast("int"))
    by = [*group, "_range"]
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*by).agg(F.sum(value).alias("_sum"))
               .select(*by, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(*by).orderBy(order)
    inside = (inside.rangeBetween if ties_together else inside.rowsBetween)(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (attach(within, offsets, by).withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_range", "_offset", "_within"))
