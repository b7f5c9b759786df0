"""Streaming reads of the catalogue tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketry import schemas


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table landing in ``source_dir``.

    Files named ``<table>.parquet`` or ``<table>-<anything>.parquet`` are picked
    up in arrival order; the schema is declared, never inferred.
    """
    reader = (spark.readStream.schema(schemas.TABLES[table])
              .option("pathGlobFilter", f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)
