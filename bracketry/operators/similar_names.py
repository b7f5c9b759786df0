"""Products whose names closely resemble a submitted one, without comparing all pairs of names.

Two names are compared by their parts, the distinct runs of three characters.
Sets that share four fifths of their parts must also share one among the rarest
fifth of either, so names meet only on those (prefix filtering), and only if they
have about as many parts.  Common parts thus bring few names together, and each
spelling is compared once however many products carry it.  Names that share a
rare word but little else are told apart where they meet, by 256 marks that
stand for all their parts; only what is left is listed as pairs and compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.runtime import materialize

LENGTH = 3

#: Parts whose frequency is known when the rarest of a name are chosen; all others count as rare.
COMMON_PARTS = 10_000

MARKS = ["marks_0", "marks_1", "marks_2", "marks_3"]


def plain_name(name: str | None) -> str:
    """Composed accents, lower case, single spaces and none at the ends."""
    return " ".join(unicodedata.normalize("NFC", name or "").lower().split())


def name_parts(name: str) -> list[str]:
    """The distinct runs of three characters; a shorter name is its only part."""
    return sorted({name[i:i + LENGTH] for i in range(max(1, len(name) - LENGTH + 1))}) if name else []


def _plain(name: Column | str) -> Column:
    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_name)

    return plain(name)


def _spellings(rows: DataFrame, side: str) -> DataFrame:
    """Distinct plain names with their parts."""
    @F.pandas_udf("array<string>")
    def parts(names: pd.Series) -> pd.Series:
        return names.map(name_parts)

    return rows.select("name").where("name != ''").distinct().select(
        F.lit(side).alias("side"), "name", parts("name").alias("parts"))


def _marks() -> list[Column]:
    """256 bits, each telling whether an odd number of the parts falls on it: names differ in at most as many bits as parts."""
    return [F.expr(f"aggregate(parts, 0L, (marks, part) -> marks ^ if(pmod(xxhash64(part), 256) div 64 = {i}, "
                   f"shiftleft(1L, cast(pmod(xxhash64(part), 64) AS int)), 0L))").alias(m) for i, m in enumerate(MARKS)]


def _rare_parts(names: DataFrame, similarity: float) -> DataFrame:
    """Each name under the rarest of its parts, one of which any name that similar to it has among its own."""
    counts = (names.select(F.explode("parts").alias("part")).groupBy("part").count()
              .orderBy(F.desc("count"), "part").limit(COMMON_PARTS).collect())
    common = {r["part"]: r["count"] for r in counts}

    @F.pandas_udf("array<string>")
    def rarest(parts: pd.Series) -> pd.Series:
        def chosen(found) -> list[str]:
            n = len(found) - int(similarity * len(found) + 1 - 1e-9) + 1
            return sorted(found, key=lambda p: (common.get(p, 0), p))[:n]
        return parts.map(chosen)

    size = F.floor(F.log(F.size("parts")) / F.log(F.lit(1 / similarity)))
    return names.select("side", "id", F.size("parts").alias("n"), *_marks(), size.alias("size"),
                        F.explode(rarest("parts")).alias("part"))


def likely_pairs(names: DataFrame, similarity: float) -> DataFrame:
    """(wanted_id, known_id) of all names that may be similar enough, and few others."""
    rare = materialize(_rare_parts(names, similarity))
    # Sizes of similar names differ by one class at most, or two where rounding falls badly.
    asked = rare.where("side = 'wanted'").select(F.col("id").alias("wanted_id"), "n", *MARKS, "part", F.explode(
        F.sequence(F.col("size") - 2, F.col("size") + 2)).alias("size")).alias("a")
    offered = rare.where("side = 'known'").select(F.col("id").alias("known_id"), "n", *MARKS, "part", "size").alias("o")
    # Of all parts of two similar names, at most this share is in one name only.
    apart = (1 - similarity) / (1 + similarity) * (F.col("a.n") + F.col("o.n")) + 1e-9
    alike = sum(F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"o.{m}"))) for m in MARKS) <= apart
    met = (F.col("a.part") == F.col("o.part")) & (F.col("a.size") == F.col("o.size"))
    return asked.join(offered, met & alike).select("wanted_id", "known_id").distinct()


def similar_spellings(wanted: DataFrame, known: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(wanted, known, similarity) for plain names of the two tables that share enough parts.

    ``similarity`` is the number of parts in both names over that in either.
    Names that fold to nothing match nothing.
    """
    # Names can be long, so pairs are found by number.
    names = materialize(_spellings(wanted, "wanted").unionByName(_spellings(known, "known"))
                        .withColumn("id", F.monotonically_increasing_id()))
    pairs = likely_pairs(names, similarity)
    for side in ("wanted", "known"):
        pairs = pairs.join(names.where(F.col("side") == side).select(
            F.col("id").alias(f"{side}_id"), F.col("name").alias(side), F.col("parts").alias(f"{side}_parts")), f"{side}_id")
    both = F.size(F.array_intersect("wanted_parts", "known_parts"))
    either = F.size("wanted_parts") + F.size("known_parts") - both
    return pairs.withColumn("similarity", both / either).where(F.col("similarity") >= similarity).select(
        "wanted", "known", "similarity")


def resubmitted(feed: DataFrame, product: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Submissions of codes the catalogue lacks whose name is much like that of products it has.

    One row per submission with ``matches`` (products), the ``best_code`` among
    them, the lowest of the most similar, and its ``similarity``.
    """
    # Codes take far more memory than their compressed files suggest, so no task is given all of them.
    codes = product.select("product_code").hint("merge")
    new = (feed.dropDuplicates(["submission_id"]).join(codes, "product_code", "left_anti")
           .select("submission_id", _plain("product_name").alias("name")))
    known = (product.select("product_code", _plain("product_name").alias("name")).groupBy("name")
             .agg(F.count(F.lit(1)).alias("products"), F.min("product_code").alias("code")))
    new, known = materialize(new), materialize(known)
    best = F.min(F.struct((-F.col("similarity")).alias("far"), "code"))
    found = (similar_spellings(new, known, similarity).join(known.withColumnRenamed("name", "known"), "known")
             .groupBy(F.col("wanted").alias("name")).agg(F.sum("products").alias("matches"), best.alias("best")))
    return new.join(found, "name").select("submission_id", "matches", F.col("best.code").alias("best_code"),
                                          (-F.col("best.far")).alias("similarity"))
