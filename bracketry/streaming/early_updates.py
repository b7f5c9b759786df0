"""Updates that came before their product was created, each with the insert that followed.

An update is early while no insert of its code with a lower seq has been
received.  More records can only end that, or name an insert with a lower seq.
Answers therefore merge by a minimum and a logical and, whatever the order of
the batches: copies, late records and repeated batches need no bookkeeping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bracketry.runtime import materialize
from bracketry.schemas import CHANGE_LOG
from bracketry.streaming.sinks import DAY_MICROS, KeyedTable

NEVER = 2 ** 63 - 1
ALWAYS = -2 ** 63

INSERTS = T.StructType([CHANGE_LOG["product_code"], T.StructField("at", T.LongType()), CHANGE_LOG["seq"]])
ANSWERS = T.StructType([CHANGE_LOG["seq"], CHANGE_LOG["product_code"], CHANGE_LOG["changed_at"],
                        T.StructField("insert_seq", T.LongType()), T.StructField("early", T.BooleanType())])


def leading_inserts(inserts: DataFrame) -> DataFrame:
    """The inserts (product_code, at, seq) that no earlier one of their code precedes in seq.

    Only these can be the first insert by some time.  Each code is scanned day
    by day, and what is left of its days, in a log written roughly in time
    order one row a day at most, once more.
    """
    points = inserts.groupBy("product_code", "at").agg(F.min("seq").alias("seq"))
    day = Window.partitionBy("product_code", F.floor(F.col("at") / DAY_MICROS))
    for part in (day, Window.partitionBy("product_code")):
        lowest = F.min("seq").over(part.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
        points = (points.withColumn("_lowest", lowest)
                  .where(F.col("_lowest").isNull() | (F.col("seq") < F.col("_lowest"))).drop("_lowest"))
    return points


def with_first_insert(updates: DataFrame, inserts: DataFrame, within_days: int) -> DataFrame:
    """Add ``insert_seq`` and ``early`` to ``updates``.

    The leading inserts of a code cut time into steps with one answer each, so
    an update meets exactly one of them and no pairs are listed.
    """
    by_code = Window.partitionBy("product_code")
    in_time = by_code.orderBy("at")
    steps = leading_inserts(inserts).select(
        "product_code", "at", F.col("seq").alias("_insert"), F.min("seq").over(by_code).alias("_first"),
        F.when(F.row_number().over(in_time) == 1, F.lit(ALWAYS)).otherwise(F.col("at")).alias("_from"),
        F.lead("at", 1, NEVER).over(in_time).alias("_until"))
    until = F.coalesce(F.unix_micros("changed_at") + F.lit(within_days * DAY_MICROS), F.lit(ALWAYS))
    u, s = updates.withColumn("_latest", until).alias("u"), steps.alias("s")
    met = u.join(s, (F.col("u.product_code") == F.col("s.product_code"))
                 & (F.col("_latest") >= F.col("_from")) & (F.col("_latest") < F.col("_until")), "left")
    return met.select("u.*", F.when(F.col("_latest") >= F.col("at"), F.col("_insert")).alias("insert_seq"),
                      F.coalesce(F.col("seq") < F.col("_first"), F.lit(True)).alias("early")).drop("_latest")


def merged(answers: DataFrame) -> DataFrame:
    """The early updates, each with its latest answer."""
    return (answers.groupBy("seq", "product_code", "changed_at")
            .agg(F.min("insert_seq").alias("insert_seq"), F.bool_and("early").alias("early"))
            .where("early").drop("early"))


class EarlyUpdates:
    """``foreachBatch`` handler keeping the early updates of all records received so far.

    Products of ``product`` exist from the start; their records are left out. A
    record without a code names no product, so such an update stays early.
    An insert without ``changed_at`` ends earliness but follows no update in
    time; an update without it has no insert.  A batch reads the stored inserts
    of its codes, and the stored updates only of codes it brings inserts for.
    """

    def __init__(self, product: DataFrame, out_dir: str, within_days: int = 7):
        self.codes = product.select("product_code")
        self.within_days = within_days
        self.inserts = KeyedTable(f"{out_dir}/inserts", INSERTS, "product_code")
        self.answers = KeyedTable(f"{out_dir}/early_updates", ANSWERS, "product_code")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.answers.done(batch.sparkSession, batch_id):
            return
        records = materialize(batch.where(F.col("op").isin("I", "U")).select("seq", "product_code", "op", "changed_at")
                              .join(self.codes, "product_code", "left_anti"))
        inserts = records.where("op = 'I'")
        at = F.coalesce(F.unix_micros("changed_at"), F.lit(NEVER)).alias("at")
        self.inserts.write(leading_inserts(inserts.select("product_code", at, "seq")), batch_id)

        stored = merged(self.answers.read_keys(inserts.select("product_code").distinct(), batch_id - 1))
        new = records.where("op = 'U'").select("seq", "product_code", "changed_at").distinct()
        updates = (stored.withColumnRenamed("insert_seq", "_before").withColumn("_stored", F.lit(True))
                   .unionByName(new.withColumns({"_before": F.lit(None).cast("long"), "_stored": F.lit(False)})))
        known = self.inserts.read_keys(records.select("product_code").distinct(), batch_id)
        answered = with_first_insert(updates, known, self.within_days)
        changed = ~F.col("early") | ~F.col("insert_seq").eqNullSafe(F.col("_before"))
        self.answers.write(answered.where(F.when(F.col("_stored"), changed).otherwise(F.col("early"))), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        return merged(self.answers.read_rows(spark))
