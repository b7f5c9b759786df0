"""Quality rules evaluated once into a ledger of failure bits, judged by policies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.llm.common import SPACE, words


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``fails`` gives a boolean column."""

    name: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Policy:
    """A version of the selection: the names of the rules whose failure rejects a document."""

    version: str
    rules: tuple[str, ...]


def _share_over(part: str, whole: str, percent: int) -> Callable[[], Column]:
    return lambda: F.col(part) * 100 > F.col(whole) * percent


#: All rules, in the order of their bits. New rules go to the end, so that old ledgers stay readable.
RULES = (
    Rule("few_words", lambda: F.col("n_words") < 50),
    Rule("repeated_words", _share_over("n_repeat_words", "n_words", 50)),
    Rule("symbols", _share_over("n_symbols", "n_words", 10)),
    Rule("duplicate_lines", _share_over("n_dup_lines", "n_lines", 30)),
    Rule("short_words", lambda: F.col("word_chars") < F.col("n_words") * 2),
    Rule("long_words", lambda: F.col("word_chars") > F.col("n_words") * 15),
)

#: What every policy rejects.
BASE = Policy("base", ("few_words", "repeated_words"))
CURRENT = Policy("2026-1", tuple(r.name for r in RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words in windows of ``width`` words that occur twice or more in the text.

    Windows are sorted by their 64-bit hash, so that equal ones are neighbours;
    the places of repeated ones, sorted again, give the words they cover.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1), p + width) - p))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeats(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["h"] == b["h"], F.lit(False))

        return F.sort_array(F.transform(
            F.filter(ordered, lambda w, i: same(w, F.get(ordered, i + 1)) | same(w, F.get(ordered, i - 1))),
            lambda w: w["at"]))

    def windows(t: Column) -> Column:
        return F.sort_array(F.transform(F.slice(t, 1, F.greatest(F.size(t) - width + 1, F.lit(0))), lambda _, i: F.struct(
            F.xxhash64(*[F.get(t, i + k) for k in range(width)]).alias("h"), i.alias("at"))))

    return _let(_let(_let(tokens, windows), repeats), covered)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements that the rules test; all are 0 for a null or empty text."""
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, SPACE + "+", "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return (docs.withColumn("_words", words(F.col("text")))
            .withColumns({
                "n_words": F.size("_words").cast("long"), "word_chars": F.length(bare).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
                "_lines": F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("kinds")),
                "n_repeat_words": repeated_window_words(F.col("_words")).cast("long")})
            .withColumns({"n_lines": F.col("_lines.n").cast("long"),
                          "n_dup_lines": (F.col("_lines.n") - F.col("_lines.kinds")).cast("long")})
            .drop("_words", "_lines"))


def quality_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add measurements and ``failures``, a long with one bit per failed rule, to every row.

    Each rule is evaluated once; policies are applied to the ledger later,
    without reading the texts again. Measurements: n_words, word_chars (code
    points in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (those equal to an earlier one) and n_repeat_words (words in three-word
    windows that occur twice or more). A null or empty text measures 0 and
    fails ``few_words``. Every row is judged on its own, repeated rows alike.
    Columns of ``docs`` with the names of added ones are replaced.
    """
    bits = reduce(Column.bitwiseOR, [F.when(r.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                                     for i, r in enumerate(rules)])
    return measure(docs).withColumn("failures", bits)


def policy_mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the rules that the policy names."""
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def ablations(ledger: DataFrame, policies: Sequence[Policy], rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each policy and each of its rules: what the rule rejects, and what only it rejects.

    Returns (version, rule, rejected, rejected_alone); the second is how many
    more documents the policy would keep without the rule. Documents are first
    counted by their failure bits, of which there are few kinds.
    """
    kinds = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(name).alias("rule"),
                 F.lit(policy_mask(p, rules)).cast("long").alias("mask"),
                 F.lit(1 << [r.name for r in rules].index(name)).cast("long").alias("bit"))
        for p in policies for name in p.rules])).alias("x")
    hit = F.col("failures").bitwiseAND(F.col("x.mask"))
    return (kinds.select("failures", "n", wanted).groupBy("x.version", "x.rule").agg(
        F.coalesce(F.sum(F.when(hit.bitwiseAND(F.col("x.bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(hit == F.col("x.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone")))
