"""Shared plumbing of the named jobs: table access and publishing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bracketry.runtime import new_run_dir
from bracketry.schemas import PRODUCT
from bracketry.sources import versions
from bracketry.sources.tables import read_table


class Tables:
    """Declared-schema access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def publish_table(df: DataFrame, run_dir: str, table: str = "product",
                  schema: T.StructType = PRODUCT) -> DataFrame:
    """Publish ``df`` as a new complete version of ``run_dir/table``; return it read back."""
    return versions.publish(df.select(*schema.fieldNames()), f"{run_dir}/{table}", schema)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
