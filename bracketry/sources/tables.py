"""Declared-schema reads of the catalogue tables and literal sources."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry import schemas


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema; nothing is inferred.

    Column pruning and filters placed on the result reach the Parquet scan.
    """
    return spark.read.schema(schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known catalogue tables from a folder of tables."""
    return scan_table(spark, table_path(tables_dir, name), schemas.TABLES[name])


def values_source(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A relation from literal rows, like SQL ``VALUES``."""
    return spark.createDataFrame(list(rows), schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast given columns, fill absent ones with NULL."""
    cols: list[Column] = []
    present = set(df.columns)
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols).to(schema)


def load_seed(source: DataFrame, schema: T.StructType = schemas.PRODUCT) -> DataFrame:
    """Load initial rows into the declared product schema without pricing them.

    Columns the source lacks (the derived ones, typically) are NULL: loading
    does not fire the repricing rule.
    """
    return conform(source, schema)
