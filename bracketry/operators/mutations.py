"""Row mutations as DataFrame transformations.

Each returns the whole next table; none reprices by itself (``pricing`` adds
that).  Assignments are evaluated against the old row: the touched flag is
computed first and every assignment goes into one ``withColumns``, so a
predicate may test the very column being changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.sources.tables import conform

TOUCHED = "_touched"


def _assign(df: DataFrame, flag: Column, assignments: Mapping[str, Column]) -> DataFrame:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({
        c: F.when(flag, e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()
    })


def flag_rows(df: DataFrame, where: Column, name: str = TOUCHED) -> DataFrame:
    """Add a boolean column marking the rows ``where`` holds for (NULL counts as false)."""
    return df.withColumn(name, F.coalesce(where, F.lit(False)))


def update_where(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE cond``; values are cast to the column types."""
    return _assign(flag_rows(df, where), F.col(TOUCHED), assignments).drop(TOUCHED)


def update_by_key(df: DataFrame, key: str, value, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign on the row whose key equals ``value`` exactly; an absent key changes nothing."""
    return update_where(df, F.col(key) == F.lit(value), assignments)


def changed_rows(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """New images of the rows a statement touches, including rows whose value
    stays the same: the change set a trigger would receive."""
    flagged = flag_rows(df, where)
    return _assign(flagged.where(F.col(TOUCHED)), F.lit(True), assignments).drop(TOUCHED)


def update_from(df: DataFrame, source: DataFrame, key: str, assignments: Mapping[str, str]) -> DataFrame:
    """``UPDATE ... FROM``: assign ``df`` columns from source columns of the row
    with the same key.  Unmatched rows stay as they are.  ``source`` must have
    unique keys (check with ``keys.assert_unique_keys``).

    ``assignments`` maps a target column to a source column name.
    """
    src = source.select(F.col(key), F.lit(True).alias("_src_hit"),
                        *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()])
    joined = df.join(src, key, "left")
    hit = F.coalesce(F.col("_src_hit"), F.lit(False))
    out = _assign(joined, hit, {t: F.col(f"_src_{t}") for t in assignments})
    return out.select(*df.columns)


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that give only some of the columns; the rest are NULL."""
    return df.unionByName(conform(rows, df.schema))


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove matching rows.  A row whose predicate is NULL stays."""
    return df.where(~F.coalesce(where, F.lit(False)))


def replace_rows(df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Delete each key of ``rows`` if present, then insert ``rows``: rerunnable,
    and no old column value carries over."""
    kept = df.join(rows.select(key), key, "left_anti")
    return kept.unionByName(conform(rows, df.schema))
