"""Where jobs put the tables they publish.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(the same folder ``DataFrame.checkpoint()`` uses), so that written tables
survive the loss of any executor.  Only a local-mode session with no such
setting gets a private scratch folder, as in tests.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for published tables and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that every "
                "executor can reach before running jobs that publish tables")
        root = tempfile.mkdtemp(prefix="bracketry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; never reused, never removed."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/bracketry/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used where a plan reads one intermediate result more than once: without it
    each reader would recompute the result (scans, shuffles and all).  The
    checkpoint is reliable storage, so the copy survives executor loss.  The
    copy is read back without a known partitioning, so a later window on the
    same keys shuffles it once more.
    """
    shared_root(df.sparkSession)
    # Checkpoint files are written by a second pass over the result; keep the
    # first pass's output until then so nothing is computed twice.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def materialize_partitioned(df: DataFrame, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Like ``materialize``, but keep the result hash-partitioned on ``cols``.

    The result is written as a bucketed table in the shared folder and read
    back; Spark knows a bucketed table's partitioning, so windows, aggregates
    and joins on ``cols`` need no further shuffle.  Bucketed tables need a
    catalog entry: with the session's in-memory catalog that entry is private
    to the session; with any other catalog this falls back to ``materialize``
    rather than register tables in a shared metastore.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory":
        return materialize(df)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bracketry_{uuid.uuid4().hex[:16]}"
    path = f"{shared_root(spark)}/bracketry/_intermediate/{name}"
    df.write.bucketBy(n, *cols).option("path", path).mode("errorifexists").saveAsTable(name)
    return spark.table(name)
