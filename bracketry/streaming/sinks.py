"""Output tables written one micro-batch at a time, exactly once.

``foreachBatch`` may run a batch again after a failure.  Each batch is written
as a version numbered by its batch id (see ``sources.versions``); a batch whose
version is already complete is not written again, and an interrupted write
leaves an incomplete folder that readers ignore.  Reading a batch table either
unions every complete batch (append semantics) or keeps, per key, the row of
the latest batch (upsert semantics, for update-mode aggregates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bracketry.sources import versions

BATCH_COL = "_batch"


class BatchTable:
    """A table at ``path`` holding one immutable version per stream batch."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        return versions.complete_version(spark, self.path, batch_id) is not None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's rows unless this batch was already written."""
        if self.done(df.sparkSession, batch_id):
            return
        out = df.select(*self.schema.fieldNames()).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        versions.write_version(out, self.path, batch_id)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every row of every complete batch, with its batch id."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.LongType(), True)])
        paths = [p for _, p in versions.list_versions(spark, self.path)]
        if not paths:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("recursiveFileLookup", "true").parquet(*paths)

    def read_rows(self, spark: SparkSession) -> DataFrame:
        return self.read_all(spark).drop(BATCH_COL)

    def read_latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Per key, the row written by the latest batch (a partial aggregate)."""
        rows = self.read_all(spark)
        cols = [c for c in self.schema.fieldNames() if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("_r"))
        return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


class KeyedTable(BatchTable):
    """A batch table from which the rows of some keys can be read without the rest.

    Every batch keeps its rows in folders by a hash of ``key``, and a read opens
    only the folders that the wanted keys fall into.  A key with very many rows
    in one batch still gets them written by several tasks.
    """

    PART = "_part"

    def __init__(self, path: str, schema: T.StructType, key: str, parts: int = 64):
        super().__init__(path, schema)
        self.key = key
        self.part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.done(df.sparkSession, batch_id):
            rows = df.select(*self.schema.fieldNames(), self.part.alias(self.PART))
            versions.write_version(rows.hint("rebalance", F.col(self.PART)), self.path, batch_id, self.PART)

    def read_keys(self, keys: DataFrame, up_to: int) -> DataFrame:
        """The rows of ``keys`` (a column named like the key) in all batches up to ``up_to``."""
        spark = keys.sparkSession
        parts = [r[0] for r in keys.select(self.part).distinct().collect()]
        folders = versions.version_folders(spark, self.path, up_to, self.PART, parts)
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders).join(keys, self.key, "left_semi")


DAY_MICROS = 86_400_000_000


class OnceTable(BatchTable):
    """A batch table that takes each record once, in whatever order copies arrive.

    Copies of a record share ``key`` and the time in ``landed``.  A batch is
    therefore compared only with the stored records of the days it contains.
    Records lie in folders by the week they landed in, so the files of other
    weeks are not opened however many batches there were, and nothing has to be
    kept in stream state or given up as too late.
    """

    WEEK = "_week"

    def __init__(self, path: str, schema: T.StructType, key: str, landed: str):
        super().__init__(path, schema)
        self.key = key
        self.landed = landed
        self.day = F.floor(F.unix_micros(landed) / DAY_MICROS)
        self.week = F.coalesce(F.floor(self.day / 7), F.lit(-1)).cast("int")

    def write(self, df: DataFrame, batch_id: int) -> None:
        if not self.done(df.sparkSession, batch_id):
            rows = df.select(*self.schema.fieldNames(), F.lit(batch_id).cast("bigint").alias(BATCH_COL), self.week.alias(self.WEEK))
            versions.write_version(rows.hint("rebalance", F.col(self.WEEK)), self.path, batch_id, self.WEEK)

    def stored(self, batch: DataFrame, before: int) -> DataFrame:
        """The records of the days in ``batch`` that batches numbered under ``before`` stored."""
        spark = batch.sparkSession
        found = batch.select(self.day.alias("day"), self.week.alias("week")).distinct().collect()
        folders = versions.version_folders(spark, self.path, before - 1, self.WEEK, sorted({r["week"] for r in found}))
        if not folders:
            return spark.createDataFrame([], self.schema)
        landed, held = F.col(self.landed), F.lit(False)
        for day in (r["day"] for r in found):
            if day is None:
                held = held | landed.isNull()
            else:
                start = int(day) * DAY_MICROS
                held = held | ((landed >= F.timestamp_micros(F.lit(start)))
                               & (landed < F.timestamp_micros(F.lit(start + DAY_MICROS))))
        return spark.read.schema(self.schema).parquet(*folders).where(held)

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's records that no earlier batch held; return them.

        A retried batch gets the rows that it stored the first time.
        """
        spark = batch.sparkSession
        if not self.done(spark, batch_id):
            earlier = self.stored(batch, batch_id).select(self.key)
            self.write(batch.dropDuplicates([self.key]).join(earlier, self.key, "left_anti"), batch_id)
        return (spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                .parquet(versions.complete_version(spark, self.path, batch_id)))
