"""Allow and block rules for URLs, looked up by hash prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import ascii_lower, attach

#: Hex digits of a rule's SHA-256 that form the join key (32 bits).
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages`` (url, ...).

    ``rules`` has (host, path, action), action being ``allow`` or ``block``. A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's. The longest fitting rule decides, then the one with the longer
    host; of equal rules with both actions, ``block`` does. Rows that no rule
    fits get ``default`` and a null rule.

    Each distinct (host, start of path) is expanded once into host suffixes and
    path prefixes of the lengths that rules have. The expressions meet the
    rules on a short prefix of their SHA-256, then the full digests are
    compared. URLs thus cost the same however many rules there are.

    A null URL or one without ``://`` has empty host and path. Rules with a
    null host, path or action are ignored; repeated rules count once. Repeated
    rows of ``pages`` are all returned; its columns named like the four added
    ones are replaced. Empty tables are fine.
    """
    added = ("host", "path", "rule", "verdict")
    known = (rules.select(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("action"))
             .dropna().groupBy("rule_host", "rule_path").agg(F.max("action").alias("action")))
    # Distinct numbers up to the longest URL: a bounded list, whatever the number of rules.
    shape = known.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
                      F.collect_set(F.length("rule_path")).alias("lengths")).first()
    labels, lengths = sorted(shape["labels"]), sorted(shape["lengths"])

    judged = (pages.drop(*[c for c in pages.columns if c.lower() in added])
              .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
              .withColumn("_start", F.substring("path", 1, max(lengths, default=0))))
    n_labels, n_chars = F.size(F.split("host", r"\.")), F.length("_start")
    suffixes = F.array(*[F.when(n_labels >= n, F.substring_index("host", ".", -n)) for n in labels])
    prefixes = F.array(*[F.when(n_chars >= n, F.substring("_start", 1, n)) for n in lengths])
    expressions = (judged.select("host", "_start").distinct()
                   .withColumn("_suffix", F.explode(F.array_compact(suffixes.cast("array<string>"))))
                   .withColumn("_prefix", F.explode(F.array_compact(prefixes.cast("array<string>"))))
                   .withColumn("_sha", _digest(F.col("_suffix"), F.col("_prefix"))))
    # Rules whose digests share a prefix travel together: about one each, as prefixes have 32 bits.
    prefix = F.substring("_sha", 1, PREFIX_DIGITS).alias("_key")
    buckets = (known.withColumn("_sha", _digest(F.col("rule_host"), F.col("rule_path"))).groupBy(prefix)
               .agg(F.collect_list(F.struct(F.col("_sha").alias("_rule_sha"), "rule_host", "rule_path", "action")).alias("_rules")))
    fits = (expressions.withColumn("_key", prefix).join(buckets, "_key")
            .select("host", "_start", "_sha", F.inline("_rules")).where("_sha = _rule_sha"))
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = fits.groupBy("host", "_start").agg(F.max_by(
        F.struct(F.concat("rule_host", "rule_path").alias("rule"), "action"), order).alias("_best"))
    return (attach(judged, best, ["host", "_start"], "left")
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.action", F.lit(default))})
            .drop("_start", "_best"))
