"""From raw documents to balanced shards of a training corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps, which are written and read again as the next
one's ``docs``. All steps but the last return the columns they were given.
Nulls, empty and repeated documents are treated as the operator of each step
states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm import queries
from bracketry.llm.common import attach, one_of_each, read, saved, words
from bracketry.llm.decontamination import with_leaks
from bracketry.llm.mixing import mix_sources, repeat_documents
from bracketry.llm.sharding import shard_documents
from bracketry.llm.simhash_dedup import simhash_groups


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that more likely than not are badly written or toxic."""
    return queries.graded(docs, queries.ratings(spark, tables_dir)).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id.

    Rows without id come after all others. Rows that share an id, or have none,
    are told apart by their texts; of rows equal in both, any one is kept.
    """
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))
    groups = simhash_groups(rows, shingle_words=3, max_bits=3, also=["_text_hash"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text_hash"))
    kept = saved(groups.groupBy("component").agg(first.alias("first")).select("first.doc_id", "first._text_hash"),
                 "corpus_pipeline")
    keys = ["doc_id", "_text_hash"]
    return one_of_each(attach(rows, kept, keys, "left_semi"), keys, "corpus_pipeline").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    found = with_leaks(docs, read(spark, tables_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources have their weights in the mix."""
    mix = mix_sources(docs, F.size(words(F.col("text"))), queries.source_weights(docs), total_share=1.5, max_epochs=2.0)
    return repeat_documents(docs, mix)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return shard_documents(docs, queries.shard_dimensions(), queries.text_bytes(), shards=queries.SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder of tables after all stages."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
