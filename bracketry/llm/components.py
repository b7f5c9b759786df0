"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import attach, saved


def _toward_least(pairs: DataFrame) -> DataFrame:
    """Per node ``u``, the least node among it and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v); component is its least node.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to the node's least neighbour, then do so for its smaller neighbours.
    Each step keeps the components, and the number of rounds grows with the
    logarithm of the longest chain. No step gathers a component in one task.
    """
    links = saved(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        larger = (attach(both, _toward_least(both), ["u"]).where("v > u")
                  .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        smaller = attach(larger, _toward_least(larger), ["u"])
        links = saved(smaller.select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("x"))
            .select("x.*").where("u <> v").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
