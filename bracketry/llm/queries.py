"""The corpus operators applied to a folder of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketry.llm.chat_format import format_chats
from bracketry.llm.common import attach, read, running_total, saved, words
from bracketry.llm.decontamination import with_leaks
from bracketry.llm.fill_in_middle import fill_in_middle, restored
from bracketry.llm.language_id import train as train_languages
from bracketry.llm.language_id import with_languages
from bracketry.llm.line_dedup import apply_bitmaps, line_bitmaps
from bracketry.llm.mixing import mix_sources
from bracketry.llm.quality_classifier import train, with_grades
from bracketry.llm.quality_rules import BASE, CURRENT, passes, quality_ledger
from bracketry.llm.sharding import shard_documents
from bracketry.llm.simhash_dedup import simhash_groups
from bracketry.llm.substring_dedup import repeated_passages
from bracketry.llm.url_filter import judge_urls

#: URL rules: host, path, action.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]

#: Weights of the sources in order of their names, starting anew after the last.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

SHARDS = 24


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page, with its host, path and rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash over three-word shingles and its group within three bits."""
    groups = simhash_groups(read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, take the weights in turn."""
    # One row per source, so one task can number them.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix of one and a half times the corpus."""
    docs = read(spark, tables_dir, "documents")
    mix = mix_sources(docs, F.size(words(F.col("text"))), source_weights(docs), total_share=1.5, max_epochs=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                      "source", "repeats")


def shard_dimensions() -> dict[str, Column]:
    """Language and length: documents read together are then alike in both."""
    lang = F.coalesce("lang", F.lit(""))
    return {"lang": F.ascii(lang) * 256 + F.ascii(F.substring(lang, 2, 1)),
            "length": F.log2(F.length(F.coalesce("text", F.lit(""))) + F.lit(1.0))}


def text_bytes() -> Column:
    """Size of a document in a shard: its UTF-8 text and an eight-byte length."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there, for shards of near-equal size."""
    docs = read(spark, tables_dir, "documents")
    placed = shard_documents(docs, shard_dimensions(), text_bytes(), shards=SHARDS)
    rows = saved(placed.select(
        "doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.xxhash64("doc_id").alias("_order")), "sharding")
    return running_total(rows, ["shard"], "_order", F.lit(1).cast("long"), "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measurements of every document, its failed rules and whether the current policy keeps it."""
    ledger = quality_ledger(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(CURRENT)).alias("kept"), "failures")


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document, and a digest of what stays without lines found in ten or more documents."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    cut = apply_bitmaps(docs, line_bitmaps(docs, min_docs=10, min_chars=1))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of what stays when repeated passages of 50 words go."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages(docs, min_words=50).select(
        "doc_id", "text_hash", "n_removed", F.sha2("text", 256).alias("cut_sha256")).distinct()
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    whole = tokens.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                          F.sha2(F.array_join("words", " "), 256).alias("whole_sha256"))
    return attach(whole, cut, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, up to a twentieth of its characters."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, grade): one point for good writing and one for not being toxic."""
    return read(spark, tables_dir, "labels").select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def graded(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """Documents with their grades; ``kept`` if they more likely than not deserve both points, or nothing is rated."""
    judged = with_grades(docs, train(docs, rated), grade=2)
    return judged.withColumn("kept", F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True)))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document, learned from the rated ones, and whether it is kept."""
    judged = graded(read(spark, tables_dir, "documents"), ratings(spark, tables_dir))
    return judged.select("doc_id", "expected_grade", "tail_probability", "kept")


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as one transcript with repaired turns, and what the repair took."""
    return format_chats(read(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state theirs."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train_languages(docs.where(~held_out))
    return with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("languages.lang").alias("lang_pred"), "languages.score")


def middles_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged to fill in its middle, as digests of the result and of the text restored from it."""
    fim = fill_in_middle(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return fim.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(restored("text", "form"), 256).alias("restored_sha256"))
