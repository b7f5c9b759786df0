"""Replay of an ordered change log over a product table, as if the repricing
rule ran after every write.

Semantics, per product code, in ``seq`` order (records repeated under one seq
count once; codes compare exactly; the table's codes start live):

* ``I`` is skipped on a live code; otherwise it creates the row with the
  record's name, category and price and NULL derived columns;
* ``U`` is skipped unless live; it sets the name where ``sets_name`` and the
  price where ``sets_price`` (NULL included);
* ``D`` removes a live row, else it is skipped;
* after an applied user-origin ``I``, or user-origin ``U`` with ``sets_price``,
  the row is repriced at its new price: a holding bracket sets bracket id, tax
  and final price; with no bracket the three values stay.  Rule-origin writes
  never reprice.

Taking the last change per code and repricing it is wrong: after 7.50 and then
an unmatched 12.00 the row holds 12.00 with the tax of 7.50.  The final table
(``replay_changes``) takes each column from the last update that set it, by
aggregates.  The state around every record (``replay_states``) takes two
ordered scans (``scan.last_before``):

1. liveness -- a code is live before a record when its last earlier ``I`` or
   ``D`` (the table's own row counts as an ``I``) was an ``I``; that decides
   which records apply;
2. values -- each column of the row is the value of the last applied record
   that set it; the three derived columns move together, as one struct, from
   the last applied record that priced the row.

Both scans are parallel even when one code holds a large share of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bracketry.functions.time import utc_day
from bracketry.operators.lookback import lowest_since
from bracketry.operators.pricing import derive_prices, with_fresh_pricing
from bracketry.operators.scan import hot_key_blocks, last_before
from bracketry.runtime import materialize_partitioned
from bracketry.schemas import PRODUCT, PRODUCT_COLUMNS

SEED_SEQ = -(2 ** 63)
KEY = "product_code"

_STATE_FIELDS = ["product_name", "category", "base_price", "tax_bracket_id", "tax_amount", "final_price"]


def _records(base: DataFrame, log: DataFrame) -> DataFrame:
    """The table's rows as seed records that sort before every change, plus the log."""
    seeds = base.select(
        F.col(KEY), F.lit(SEED_SEQ).cast("bigint").alias("seq"), F.lit("S").alias("op"),
        F.lit(None).cast("string").alias("origin"), F.lit(True).alias("sets_name"),
        F.lit(True).alias("sets_price"), "product_name", "category", "base_price",
        F.lit(None).cast("timestamp").alias("changed_at"),
        "tax_bracket_id", "tax_amount", "final_price")
    changes = log.select(
        F.col(KEY), "seq", "op", "origin", "sets_name", "sets_price", "product_name", "category",
        "base_price", "changed_at",
        F.lit(None).cast("int").alias("tax_bracket_id"), F.lit(None).cast(PRODUCT["tax_amount"].dataType).alias("tax_amount"),
        F.lit(None).cast(PRODUCT["final_price"].dataType).alias("final_price"))
    return seeds.unionByName(changes)


def replay_states(base: DataFrame, log: DataFrame, brackets: DataFrame,
                  hot_share: float = 1 / 64, hot_min_rows: int = 1_000, blocks: int = 64) -> DataFrame:
    """One row per record (the table's rows as ``op = 'S'`` seeds, then each
    distinct ``seq``), with ``applied``, ``live_before``, ``live_after`` and the
    row's six value columns before (``before_*``) and after (``after_*``) it.

    Brackets must not overlap (check them first).
    """
    block = hot_key_blocks(log, KEY, "seq", hot_share, hot_min_rows, blocks)
    recs = _records(base, log)
    recs = recs.withColumn("_block", F.when(F.col("op") == "S", F.lit(0)).otherwise(block))
    recs = recs.repartition(KEY, "_block").dropDuplicates([KEY, "_block", "seq"])

    kind = F.col("op")
    repriceable = (F.col("origin") == "user") & ((kind == "I") | ((kind == "U") & F.col("sets_price")))
    recs = materialize_partitioned(with_fresh_pricing(recs, brackets, "base_price", "rp_", only=repriceable),
                                   [KEY, "_block"])

    # 1. liveness
    live_ev = F.when(kind.isin("S", "I"), F.lit(True)).when(kind == "D", F.lit(False))
    recs = last_before(recs, KEY, "_block", "seq", {"_live": live_ev})
    live_before = F.coalesce(F.col("_live"), F.lit(False))
    applied = (kind == "S") | ((kind == "I") & ~live_before) | (kind.isin("U", "D") & live_before)
    recs = materialize_partitioned(
        recs.withColumn("live_before", live_before).withColumn("applied", applied).drop("_live"), [KEY, "_block"])

    # 2. values set by applied records
    a = F.col("applied")
    creates = a & kind.isin("S", "I")
    fresh = F.struct(F.col("rp_bracket_id").alias("b"), F.col("rp_tax_amount").alias("t"),
                     F.col("rp_final_price").alias("f"))
    stored = F.struct(F.col("tax_bracket_id").alias("b"), F.col("tax_amount").alias("t"),
                      F.col("final_price").alias("f"))
    none = F.struct(F.lit(None).cast("int").alias("b"), F.lit(None).cast("decimal(10,2)").alias("t"),
                    F.lit(None).cast("decimal(10,2)").alias("f"))
    events = {
        "_name": F.when(creates | (a & (kind == "U") & F.col("sets_name")), F.struct(F.col("product_name").alias("v"))),
        "_cat": F.when(creates, F.struct(F.col("category").alias("v"))),
        "_price": F.when(creates | (a & (kind == "U") & F.col("sets_price")), F.struct(F.col("base_price").alias("v"))),
        "_der": (F.when(a & (kind == "S"), stored)
                 .when(a & (kind == "I") & F.col("rp_matched"), fresh)
                 .when(a & (kind == "I"), none)
                 .when(a & (kind == "U") & F.col("rp_matched"), fresh)),
    }
    recs = recs.withColumns({f"_e{n}": e for n, e in events.items()})
    # the version an applied record closes: the last applied S, I or U before it
    opens = F.when(a & kind.isin("S", "I", "U"), F.col("seq"))
    recs = last_before(recs, KEY, "_block", "seq", {**{n: F.col(f"_e{n}") for n in events}, "_opened": opens})

    def before(n):
        return F.when(F.col("live_before"), F.col(n))

    def after(n):
        return F.coalesce(F.col(f"_e{n}"), F.col(n))

    live_after = F.when(a, kind != "D").otherwise(F.col("live_before"))
    return recs.select(
        KEY, "seq", "op", "origin", "sets_name", "sets_price", "changed_at", "_block", "applied", "live_before",
        live_after.alias("live_after"), F.when(a, F.col("_opened")).alias("closes_seq"),
        before("_name")["v"].alias("before_product_name"),
        before("_cat")["v"].alias("before_category"),
        before("_price")["v"].alias("before_base_price"),
        before("_der")["b"].alias("before_tax_bracket_id"),
        before("_der")["t"].alias("before_tax_amount"),
        before("_der")["f"].alias("before_final_price"),
        after("_name")["v"].alias("after_product_name"),
        after("_cat")["v"].alias("after_category"),
        after("_price")["v"].alias("after_base_price"),
        after("_der")["b"].alias("after_tax_bracket_id"),
        after("_der")["t"].alias("after_tax_amount"),
        after("_der")["f"].alias("after_final_price"),
    )


def _beside(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join of log records with a summary of one row per code.

    The digest among the join keys makes Spark deal out both sides anew rather
    than reuse the summary's partitioning, so that adaptive execution can split
    the records of a hot code over many tasks.
    """
    digest = F.xxhash64(KEY).alias("_digest")
    return rows.select("*", digest).join(summary.select("*", digest), [KEY, "_digest"], "left").drop("_digest")


def code_outcomes(base: DataFrame, log: DataFrame, brackets: DataFrame) -> DataFrame:
    """One row per code of the table or the log: where its final row comes from.

    The last delete of a code, applied or not, leaves it without a row.  So its
    final row is the first insert after that delete or, without any delete, the
    table's own row, and every later update applies.  All of this is found by
    aggregates that reduce the records before they move; no record is ordered
    and repeated records do no harm.

    ``start_seq`` is the seq of the creating insert, ``SEED_SEQ`` for the table's
    own row, NULL for a code that ends without a row.  ``stored`` and ``created``
    are the two possible first rows.  ``name``, ``price`` and ``rated`` are the
    last values an update set, ``rated`` being the last price that repriced the
    row under some bracket; each counts only if its ``*_seq`` follows ``start_seq``.
    """
    op, seq = F.col("op"), F.col("seq")
    ended = log.where(op == "D").groupBy(KEY).agg(F.max("seq").alias("ended_seq"))
    created = (_beside(log.where(op == "I").select(KEY, "seq", "origin", "product_name", "category", "base_price"), ended)
               .where(F.col("ended_seq").isNull() | (seq > F.col("ended_seq")))
               .groupBy(KEY).agg(F.min("seq").alias("created_seq"),
                                 F.min_by(F.struct("origin", "product_name", "category", "base_price"), seq).alias("created")))

    updates = with_fresh_pricing(log.where(op.isin("U", "D")), brackets, "base_price", "_r_",
                                 only=(op == "U") & F.col("sets_price") & (F.col("origin") == "user"))
    sets = {"name": ("product_name", (op == "U") & F.col("sets_name")),
            "price": ("base_price", (op == "U") & F.col("sets_price")),
            "rated": ("base_price", F.col("_r_matched"))}
    events = updates.select(KEY, F.when(op == "D", seq).alias("ended_seq"),
                            *[F.col(c).alias(n) for n, (c, _) in sets.items()],
                            *[F.when(when, seq).alias(f"{n}_seq") for n, (_, when) in sets.items()])
    rows = base.select(KEY, F.struct(*_STATE_FIELDS).alias("stored"))
    per_code = rows.unionByName(events, allowMissingColumns=True).groupBy(KEY).agg(
        F.any_value("stored", True).alias("stored"), F.max("ended_seq").alias("ended_seq"),
        *[F.max_by(n, f"{n}_seq").alias(n) for n in sets], *[F.max(f"{n}_seq").alias(f"{n}_seq") for n in sets])
    kept = F.col("stored").isNotNull() & F.col("ended_seq").isNull()
    return per_code.join(created, KEY, "full").withColumn(
        "start_seq", F.when(kept, F.lit(SEED_SEQ)).otherwise(F.col("created_seq")))


def follows_start(name: str) -> Column:
    """Whether the last update of ``name`` in ``code_outcomes`` belongs to the final row."""
    return F.coalesce(F.col(f"{name}_seq") > F.col("start_seq"), F.lit(False))


def replay_changes(base: DataFrame, log: DataFrame, brackets: DataFrame) -> DataFrame:
    """The product table after the whole log (see module docstring): one row per live code.

    Only the last values matter here, so it needs none of the ordered scans
    behind ``replay_states``.
    """
    own = F.col("start_seq") == SEED_SEQ

    def first(c):
        return F.when(own, F.col(f"stored.{c}")).otherwise(F.col(f"created.{c}"))

    def of_own_row(c):
        return F.when(own, F.col(f"stored.{c}")).alias(c)

    rated_on_insert = F.when(~own & (F.col("created.origin") == "user"), F.col("created.base_price"))
    rows = code_outcomes(base, log, brackets).where(F.col("start_seq").isNotNull()).select(
        KEY, F.when(follows_start("name"), F.col("name")).otherwise(first("product_name")).alias("product_name"),
        first("category").alias("category"),
        F.when(follows_start("price"), F.col("price")).otherwise(first("base_price")).alias("base_price"),
        of_own_row("tax_bracket_id"), of_own_row("tax_amount"), of_own_row("final_price"),
        F.when(follows_start("rated"), F.col("rated")).otherwise(rated_on_insert).alias("_rated"))
    return derive_prices(rows, brackets, price="_rated").select(*PRODUCT_COLUMNS)


def final_prices_over_time(base: DataFrame, log: DataFrame, brackets: DataFrame, period: str, first: Column) -> DataFrame:
    """What ``replay_changes`` gives as final price after each period, for all periods at once.

    The replay after a period takes the records whose ``period`` is that one or
    an earlier one, in seq order, which need not be the order of periods.  One row
    per code and period that may change it: ``live``, ``final_price``, and
    ``until``, the next such period.  The table's own rows begin with ``first``.

    Each code is reduced to one row per period before running aggregates carry
    its past forward, so records move once however many periods follow them.  The
    insert that creates a row is the first after the last delete.  It is sought
    among the inserts since a period that brought a delete; so an insert counts
    again in each such period that leaves it valid.
    """
    op, seq, when = F.col("op"), F.col("seq"), F.col(period)
    log = log.where(F.col(KEY).isNotNull())
    deletes = (log.where(op == "D").groupBy(KEY, when.alias("at")).agg(F.max("seq").alias("seq"))
               .groupBy(KEY).agg(F.collect_list(F.struct("at", "seq")).alias("deletes")))
    priced = with_fresh_pricing(log.select(KEY, "seq", "op", "origin", "sets_price", "base_price", period), brackets, "base_price", "_r_",
                                only=(F.col("origin") == "user") & ((op == "I") | ((op == "U") & F.col("sets_price"))))
    final = F.when(F.col("_r_matched"), F.col("_r_final_price"))

    ended = F.array_min(F.transform(F.filter("deletes", lambda d: d["seq"] > seq), lambda d: d["at"]))
    counts_in = F.filter(F.array_union(F.array(when), F.coalesce(F.transform("deletes", lambda d: d["at"]), F.array())),
                         lambda at: (at >= when) & (F.col("_ended").isNull() | (at < F.col("_ended"))))
    inserts = (_beside(priced.where(op == "I").select(KEY, "seq", period, final.alias("created")), deletes)
               .withColumn("_ended", ended).select(KEY, F.explode(counts_in).alias("period"), seq.alias("created_seq"), "created"))
    updates = priced.where(op.isin("U", "D")).select(
        KEY, when.alias("period"), F.when(op == "D", seq).alias("ended_seq"),
        F.when((op == "U") & F.col("_r_matched"), seq).alias("rated_seq"), final.alias("rated"))
    own = base.select(KEY, first.alias("period"), F.lit(True).alias("own"), F.col("final_price").alias("stored"))
    rows = (own.unionByName(updates, allowMissingColumns=True).unionByName(inserts, allowMissingColumns=True)
            .groupBy(KEY, "period").agg(
                F.max("own").alias("own"), F.max("stored").alias("stored"), F.max("ended_seq").alias("ended_seq"),
                F.max_by("rated", "rated_seq").alias("rated"), F.max("rated_seq").alias("rated_seq"),
                F.min_by("created", "created_seq").alias("created"), F.min("created_seq").alias("created_seq")))

    so_far = Window.partitionBy(KEY).orderBy("period")
    rows = rows.select(
        KEY, "period", F.lead("period").over(so_far).alias("until"), "created", "created_seq",
        *[F.max(c).over(so_far).alias(c) for c in ("own", "stored", "ended_seq", "rated_seq")],
        F.max_by("rated", "rated_seq").over(so_far).alias("rated"))
    # The first insert of the periods since the last delete changed, in the same order as above, so nothing is sorted again.
    ended_seq = F.coalesce("ended_seq", F.lit(SEED_SEQ))
    newest = F.when(F.col("created_seq").isNotNull(), F.struct(ended_seq.alias("after"), (-F.col("created_seq")).alias("first")))
    rows = rows.withColumns({"created": F.max_by("created", newest).over(so_far), "created_seq": -F.max(newest).over(so_far)["first"]})
    kept = F.col("own").isNotNull() & F.col("ended_seq").isNull()
    start = F.when(kept, F.lit(SEED_SEQ)).when(F.col("created_seq") > ended_seq, F.col("created_seq"))
    return rows.select(KEY, "period", "until", start.isNotNull().alias("live"),
                       F.when(F.col("rated_seq") > start, F.col("rated")).when(kept, F.col("stored"))
                       .otherwise(F.col("created")).alias("final_price"))


def last_applied_deletes(base: DataFrame, log: DataFrame) -> DataFrame:
    """(product_code, seq): the last delete that removed a row, per code of the table that was ever deleted.

    Any insert leaves its code live, so it is the first delete after the last
    insert before the code's last delete.
    """
    op, seq = F.col("op"), F.col("seq")
    records = log.select(KEY, "seq", "op")
    deletes = records.where(op == "D")
    last = deletes.join(base.select(KEY), KEY, "left_semi").groupBy(KEY).agg(F.max("seq").alias("_last"))
    revived = (_beside(records.where(op == "I"), last).where(seq < F.col("_last"))
               .groupBy(KEY).agg(F.max("seq").alias("_revived")))
    bounds = last.join(revived, KEY, "left")
    return (_beside(deletes, bounds)
            .where(F.col("_last").isNotNull() & (F.col("_revived").isNull() | (seq > F.col("_revived"))))
            .groupBy(KEY).agg(F.min("seq").alias("seq")))


def compact_log(base: DataFrame, log: DataFrame, brackets: DataFrame) -> DataFrame:
    """The records of ``log`` that the table after it still depends on, each once.

    For a code with a row at the end: the insert that created the row, if any,
    and the last updates to set its name, to set its price and to reprice it.
    For a code of ``base`` that was deleted: its last applied delete.  Replaying
    them over ``base`` gives the same table as the whole log.
    """
    needed = F.array(F.when(F.col("start_seq") != SEED_SEQ, F.col("start_seq")),
                     *[F.when(follows_start(n), F.col(f"{n}_seq")) for n in ("name", "price", "rated")])
    kept = (code_outcomes(base, log, brackets).select(F.explode(needed).alias("seq")).where("seq is not null")
            .unionByName(last_applied_deletes(base, log).select("seq")))
    return log.join(kept, "seq", "left_semi").dropDuplicates(["seq"]).select(*log.columns)


def lasting_records(log: DataFrame, brackets: DataFrame) -> DataFrame:
    """The records of ``log`` that can still decide a final row, whatever records arrive later; each once.

    Whatever comes, a code's final row begins after its last delete, and of its
    updates only the last to set the name, to set the price and to reprice it
    count.  So these are kept, and the inserts after the last delete: a delete
    that arrives late decides which of them creates the row.  Replaying them
    gives the same table as the whole log, also together with any new records.
    """
    op, seq = F.col("op"), F.col("seq")
    update = op == "U"
    priced = with_fresh_pricing(log, brackets, "base_price", "_r_", only=update & F.col("sets_price") & (F.col("origin") == "user"))
    last = priced.groupBy(KEY).agg(
        F.max(F.when(op == "D", seq)).alias("_ended"),
        F.array(*[F.max(F.when(when, seq)) for when in
                  (update & F.col("sets_name"), update & F.col("sets_price"), F.col("_r_matched"))]).alias("_last"))
    after = F.coalesce(seq > F.col("_ended"), F.lit(True))
    kept = (seq == F.col("_ended")) | (after & ((op == "I") | F.exists("_last", lambda s: s == seq)))
    return _beside(log, last).where(kept).dropDuplicates([KEY, "seq"]).select(*log.columns)


def applied_changes(states: DataFrame) -> DataFrame:
    """Applied log records (seeds excluded)."""
    return states.where(F.col("applied") & (F.col("op") != "S"))


def change_effects(states: DataFrame) -> DataFrame:
    """Per applied record: price, bracket and final price just before and after it."""
    ins = F.col("op") == "I"
    dele = F.col("op") == "D"

    def old(c):
        return F.when(~ins, F.col(f"before_{c}"))

    def new(c):
        return F.when(~dele, F.col(f"after_{c}"))

    refresh = ((F.col("op") == "U") & F.col("sets_price")
               & F.col("after_base_price").eqNullSafe(F.col("before_base_price")))
    return applied_changes(states).select(
        "seq", KEY, "op", "origin",
        old("base_price").alias("old_price"), new("base_price").alias("new_price"),
        old("tax_bracket_id").alias("old_bracket_id"), new("tax_bracket_id").alias("new_bracket_id"),
        old("final_price").alias("old_final_price"), new("final_price").alias("new_final_price"),
        refresh.alias("same_price_refresh"))


def lowest_before_cuts(states: DataFrame, days: int = 30) -> DataFrame:
    """Per applied update that lowered the final price: the lowest final price ended by it, or by an
    earlier record made less than ``days`` before it."""
    made = F.unix_micros("changed_at")
    old, new = F.col("before_final_price"), F.col("after_final_price")
    since = F.when((F.col("op") == "U") & (new < old), made - F.lit(days * 86_400_000_000))
    found = lowest_since(applied_changes(states), KEY, "_block", "seq", value=old, time=made, since=since,
                         name="lowest_prior_price")
    return found.where((F.col("op") == "U") & (new < old)).select(
        "seq", KEY, "changed_at", old.alias("old_final_price"), new.alias("new_final_price"), "lowest_prior_price")


def bracket_crossings(states: DataFrame) -> DataFrame:
    """Daily counts of applied updates that moved the stored bracket, by old and new bracket."""
    moved = applied_changes(states).where(
        (F.col("op") == "U") & ~F.col("before_tax_bracket_id").eqNullSafe(F.col("after_tax_bracket_id")))
    return (moved.groupBy(utc_day("changed_at").alias("day"),
                          F.col("before_tax_bracket_id").alias("old_bracket_id"),
                          F.col("after_tax_bracket_id").alias("new_bracket_id"))
            .agg(F.count(F.lit(1)).alias("crossings")))


def history_versions(states: DataFrame) -> DataFrame:
    """One row per state a product held: the table's rows from ``valid_from_seq``
    NULL, then one per applied ``I`` or ``U``; each version ends at the seq of
    the code's next applied record (NULL while open).

    Every applied update or delete closes the open version, whose start it
    knows (``closes_seq``; an applied insert follows a delete and closes
    nothing), so the
    end of each version is an equi-join on (code, seq).  Seqs are unique, so
    the join spreads evenly however many records one code holds.
    """
    versions = states.where(F.col("applied") & F.col("op").isin("S", "I", "U"))
    closers = (states.where(F.col("applied") & F.col("op").isin("U", "D"))
               .select(KEY, F.col("closes_seq").alias("seq"), F.col("seq").alias("valid_to_seq")))
    return versions.join(closers, [KEY, "seq"], "left").select(
        KEY, F.when(F.col("op") != "S", F.col("seq")).alias("valid_from_seq"), "valid_to_seq",
        *[F.col(f"after_{c}").alias(c) for c in _STATE_FIELDS])


def seq_cut(log: DataFrame, before: Column) -> int | None:
    """The highest seq among records matching ``before``, or None."""
    return log.where(before).agg(F.max("seq")).first()[0]
