"""Immutable table versions that readers see only once complete.

A versioned table is a folder holding one sub-folder per version,
``v<number>-<id>``.  A version is written once, by one Spark job, into a folder
nobody reads yet; Spark's committer writes ``_SUCCESS`` only after every task's
output is committed, so a version is complete exactly when that marker exists.
Readers resolve the highest-numbered complete version.  Publishing never
overwrites or removes anything, so a failed or interrupted write leaves the
previous complete version in place.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def list_versions(spark: SparkSession, table_dir: str, complete_only: bool = True) -> list[tuple[int, str]]:
    """(number, path) of the versions of a table, oldest first."""
    fs, jvm = _fs(spark, table_dir)
    pattern = "v*/_SUCCESS" if complete_only else "v*"
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{pattern}")) or []
    names = [(status.getPath().getParent() if complete_only else status.getPath()).getName() for status in found]
    return sorted((int(m.group(1)), f"{table_dir.rstrip('/')}/{m.group(0)}") for m in map(_VERSION.match, names) if m)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return versions[-1][1] if versions else None


def write_version(df: DataFrame, table_dir: str, number: int | None = None, folder_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its path.

    ``number`` pins the version number (a stream batch uses its batch id, so a
    retried batch recognises its own finished output); by default it is one
    above the highest version present, complete or not.  ``folder_by`` names a
    column whose values each get a folder of their own (see ``version_folders``).
    """
    spark = df.sparkSession
    if number is None:
        existing = list_versions(spark, table_dir, complete_only=False)
        number = existing[-1][0] + 1 if existing else 0
    path = f"{table_dir.rstrip('/')}/v{number:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path, partitionBy=folder_by)
    return path


def version_folders(spark: SparkSession, table_dir: str, up_to: int, folder_by: str, values: list[int]) -> list[str]:
    """The folders of ``folder_by`` values in all complete versions numbered ``up_to`` or lower."""
    if not values:
        return []
    fs, jvm = _fs(spark, table_dir)
    wanted = "{" + ",".join(map(str, values)) + "}"
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/v*/{folder_by}={wanted}")) or []
    complete = {path.rsplit("/", 1)[1] for n, path in list_versions(spark, table_dir) if n <= up_to}
    return [status.getPath().toString() for status in found if status.getPath().getParent().getName() in complete]


def complete_version(spark: SparkSession, table_dir: str, number: int) -> str | None:
    """Path of a complete version with this number, if one was published; other versions are not looked at."""
    fs, jvm = _fs(spark, table_dir)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/v{number:08d}-*/_SUCCESS")) or []
    names = sorted(status.getPath().getParent().getName() for status in found)
    return f"{table_dir.rstrip('/')}/{names[0]}" if names else None


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return read_version(spark, path, schema)


def publish(df: DataFrame, table_dir: str, schema: T.StructType, number: int | None = None) -> DataFrame:
    """Write a new version and return the rows read back from it.

    Reading back cuts the lineage: later steps start from the written files,
    not from the plan that produced them.
    """
    path = write_version(df, table_dir, number)
    return read_version(df.sparkSession, path, schema)


def write_table(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Persist a write as the next complete version of the table at ``table_dir``
    (or as version ``version``); later reads of the latest version see it."""
    return write_version(df, table_dir, version)
