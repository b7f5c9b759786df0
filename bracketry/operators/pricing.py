"""The repricing rule and the writes that fire it.

When a write inserts a product or assigns its base price, the touched row is
matched to the tax bracket whose closed range holds the (stored, cent-rounded)
price, and three stored columns are refreshed::

    tax_bracket_id = the bracket with min_price <= base_price <= max_price
    tax_amount     = round(base_price * tax_rate, 2)
    final_price    = round(base_price + tax_amount, 2)

A matched bracket with a NULL rate writes NULL tax and final price.  When no
bracket holds the price, the three columns keep what they held (NULL for a new
row).  Untouched rows pass through unchanged, stale or not; the rule is gated on
the price being *assigned*, not on it changing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketry.functions.money import final_price, tax_amount, to_money
from bracketry.functions.text import fold_category
from bracketry.operators.mutations import TOUCHED, _assign, flag_rows, insert_rows
from bracketry.operators.ranges import DEFAULT_MAX_BROADCAST_RANGES, assert_no_overlaps, range_join, row_count, small
from bracketry.schemas import MONEY, TOTAL
from bracketry.sources.tables import conform


def check_brackets(brackets: DataFrame) -> DataFrame:
    """Fail when two brackets overlap (the owning bracket would be ambiguous)."""
    assert_no_overlaps(brackets, "tax_bracket_id", "min_price", "max_price")
    return brackets


def _bracket_side(brackets: DataFrame) -> DataFrame:
    return brackets.select(
        F.col("tax_bracket_id").alias("_bk_id"), F.col("min_price").alias("_bk_lo"),
        F.col("max_price").alias("_bk_hi"), F.col("tax_rate").alias("_bk_rate"),
        F.lit(True).alias("_bk_hit"))


def with_fresh_pricing(df: DataFrame, brackets: DataFrame, price: Column | str = "base_price",
                       prefix: str = "fresh_", only: Column | None = None,
                       keep_rate: bool = False) -> DataFrame:
    """Add ``{prefix}matched``, ``{prefix}bracket_id``, ``{prefix}tax_amount`` and
    ``{prefix}final_price`` (and ``{prefix}tax_rate`` with ``keep_rate``): the
    pricing of ``price`` under ``brackets``, ignoring stored values.  Rows where
    ``only`` is false are left unmatched.

    Brackets must not overlap (see ``check_brackets``), so the row count is kept.
    """
    p = F.col(price) if isinstance(price, str) else price
    value = p if only is None else F.when(only, p)
    joined = (df.withColumn("_bk_price", p)
              .transform(lambda d: range_join(d, _bracket_side(brackets), value, "_bk_lo", "_bk_hi", "left",
                                              ranges_rows=row_count(brackets))))
    if keep_rate:
        joined = joined.withColumn(f"{prefix}tax_rate", F.col("_bk_rate"))
    return (joined.withColumns({
        f"{prefix}matched": F.coalesce(F.col("_bk_hit"), F.lit(False)),
        f"{prefix}bracket_id": F.col("_bk_id"),
        f"{prefix}tax_amount": tax_amount(F.col("_bk_price"), F.col("_bk_rate")),
        f"{prefix}final_price": final_price(F.col("_bk_price"), F.col("_bk_rate")),
    }).drop("_bk_id", "_bk_lo", "_bk_hi", "_bk_rate", "_bk_hit", "_bk_price"))


def derive_prices(df: DataFrame, brackets: DataFrame, touched: Column | None = None,
                  price: str = "base_price") -> DataFrame:
    """Refresh bracket, tax and final price on the touched rows (all rows by
    default).  Rows whose price no bracket holds keep their three values."""
    cols = df.columns
    priced = with_fresh_pricing(df, brackets, price, "_dp_", only=touched)
    hit = F.col("_dp_matched")
    return priced.withColumns({
        "tax_bracket_id": F.when(hit, F.col("_dp_bracket_id")).otherwise(F.col("tax_bracket_id")),
        "tax_amount": F.when(hit, F.col("_dp_tax_amount")).otherwise(F.col("tax_amount")),
        "final_price": F.when(hit, F.col("_dp_final_price")).otherwise(F.col("final_price")),
    }).select(*cols)


def reprice_on_update(df: DataFrame, brackets: DataFrame, where: Column,
                      assignments: Mapping[str, Column], origin: str = "user") -> DataFrame:
    """``UPDATE ... SET ... WHERE ...`` followed by the rule: when the statement
    assigns ``base_price`` and is not itself made by a rule, the touched rows are
    repriced at their new price.  One scan, no shuffle: the touched flag stands
    in for the key join back to the table."""
    flagged = flag_rows(df, where)
    updated = _assign(flagged, F.col(TOUCHED), assignments)
    if "base_price" in assignments and origin == "user":
        updated = derive_prices(updated, brackets, touched=F.col(TOUCHED))
    return updated.drop(TOUCHED)


def price_new_rows(rows: DataFrame, brackets: DataFrame, schema) -> DataFrame:
    """Rows in insert shape, in the full schema, priced on insert (NULLs when no bracket)."""
    return derive_prices(conform(rows, schema), brackets)


def price_on_insert(df: DataFrame, brackets: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert rows and fill their derived columns; existing rows are untouched."""
    return insert_rows(df, price_new_rows(rows, brackets, df.schema))


def backfill(df: DataFrame, brackets: DataFrame) -> DataFrame:
    """Reprice every row at its stored price, as if the price were assigned to
    itself -- the explicit step after a bracket or rate edit, which by itself
    reprices nothing."""
    return derive_prices(df, brackets)


# ---------------------------------------------------------------- price lists

def price_list_lines(lines: DataFrame) -> DataFrame:
    """Usable list lines: non-NULL code and price, price rounded to cents."""
    return (lines.where(F.col("product_code").isNotNull() & F.col("base_price").isNotNull())
            .withColumn("price", to_money("base_price")))


def list_code_prices(lines: DataFrame) -> DataFrame:
    """One row per (list_id, product_code) with its rounded price range;
    ``conflict`` when the lines give two different prices."""
    return (price_list_lines(lines).groupBy("list_id", "product_code")
            .agg(F.min("price").alias("price"), F.max("price").alias("max_price"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("conflict", F.col("price") != F.col("max_price")))


def conflicting_lines(lines: DataFrame) -> DataFrame:
    """Lines of a code given two different rounded prices within one list."""
    bad = list_code_prices(lines).where("conflict").select("list_id", "product_code")
    return (lines.join(bad, ["list_id", "product_code"], "left_semi")
            .withColumn("reason", F.lit("conflicting_prices")))


def apply_price_list(df: DataFrame, prices: DataFrame, brackets: DataFrame, key: str = "product_code") -> DataFrame:
    """Give many rows each its own new price (``prices``: key, base_price, one row
    per key) and reprice them -- the set-based form of one UPDATE per row.
    Rows without a price keep everything; an unmatched price keeps the old
    derived values."""
    src = prices.select(F.col(key), to_money("base_price").alias("_ap_price"), F.lit(True).alias("_ap_hit"))
    joined = df.join(src, key, "left")
    hit = F.coalesce(F.col("_ap_hit"), F.lit(False))
    updated = joined.withColumn("base_price", F.when(hit, F.col("_ap_price")).otherwise(F.col("base_price")))
    return derive_prices(updated, brackets, touched=hit).select(*df.columns)


def apply_price_lists(product: DataFrame, brackets: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply price lists in ascending ``list_id`` order, each line assigning its
    price and repricing the row, as one set-based job.

    Applying lists one after another leaves, per product, the price of its last
    applied line, and the bracket, tax and final price of its last applied line
    whose price some bracket holds (a line with no bracket keeps what was there).
    Both are ``max_by`` aggregates over ``list_id`` -- partial aggregates, so a
    product named in every list is pre-reduced on the map side.
    """
    usable = (list_code_prices(lines).where(~F.col("conflict"))
              .join(product.select("product_code"), "product_code", "left_semi"))
    priced = with_fresh_pricing(usable, brackets, "price", "new_")
    per_code = priced.groupBy("product_code").agg(
        F.max_by("price", "list_id").alias("_pl_price"),
        F.max_by(F.struct(F.col("new_bracket_id").alias("b"), F.col("new_tax_amount").alias("t"),
                          F.col("new_final_price").alias("f")),
                 F.when(F.col("new_matched"), F.col("list_id"))).alias("_pl_hit"),
        F.max(F.when(F.col("new_matched"), F.col("list_id"))).alias("_pl_hit_list"),
        F.lit(True).alias("_pl_applied"))
    return merge_assignments(product, per_code)


def merge_assignments(product: DataFrame, per_code: DataFrame) -> DataFrame:
    """Apply per-code results (``_pl_price``, ``_pl_hit``, ``_pl_hit_list``,
    ``_pl_applied``) to the product table; products without one stay as they are."""
    cols = product.columns
    joined = product.join(per_code, "product_code", "left")
    applied = F.coalesce(F.col("_pl_applied"), F.lit(False))
    hit = F.col("_pl_hit_list").isNotNull()
    return joined.withColumns({
        "base_price": F.when(applied, F.col("_pl_price")).otherwise(F.col("base_price")),
        "tax_bracket_id": F.when(hit, F.col("_pl_hit.b")).otherwise(F.col("tax_bracket_id")),
        "tax_amount": F.when(hit, F.col("_pl_hit.t")).otherwise(F.col("tax_amount")),
        "final_price": F.when(hit, F.col("_pl_hit.f")).otherwise(F.col("final_price")),
    }).select(*cols)


def assign_prices_unpriced(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign the price of each product's last usable list line, without repricing."""
    usable = list_code_prices(lines).where(~F.col("conflict"))
    per_code = usable.groupBy("product_code").agg(F.max_by("price", "list_id").alias("_new_price"))
    cols = product.columns
    return (product.join(per_code, "product_code", "left")
            .withColumn("base_price", F.when(F.col("_new_price").isNotNull(), F.col("_new_price"))
                        .otherwise(F.col("base_price")))
            .select(*cols))


# ------------------------------------------------------------- price actions

WRITES = "array<struct<at:struct<time:bigint,kind:int,id:bigint>,price:decimal(10,2),factor:decimal(6,4)>>"


def order_of(time: str, kind: int, ident: str) -> Column:
    """Where a write stands among all others: by time, then kind of write, then id."""
    return F.struct(F.unix_micros(time).alias("time"), F.lit(kind).alias("kind"),
                    F.col(ident).cast("bigint").alias("id"))


def bracket_test(brackets: DataFrame) -> Callable[[Column], Column]:
    """A function telling whether some bracket holds a price, as an expression
    for use inside array functions, where no join can go.  The ranges become one
    constant: a bracket table is a short list kept by hand."""
    ranges = [(r["min_price"], r["max_price"]) for r in
              brackets.where("min_price <= max_price").select("min_price", "max_price").collect()]
    if not ranges:
        return lambda price: F.lit(False)
    held = F.array(*[F.struct(F.lit(lo).cast(MONEY).alias("lo"), F.lit(hi).cast(MONEY).alias("hi"))
                     for lo, hi in ranges])
    return lambda price: F.coalesce(F.exists(held, lambda r: price.between(r["lo"], r["hi"])), F.lit(False))


def category_steps(actions: DataFrame, at: Column) -> DataFrame:
    """Per folded category (``_key``), its actions as ``_steps``: writes in the order ``at``."""
    write = F.struct(at.alias("at"), F.lit(None).cast(MONEY).alias("price"), F.col("factor").alias("factor"))
    steps = (actions.where(F.col("category").isNotNull() & F.col("factor").isNotNull())
             .groupBy(fold_category("category").alias("_key"))
             .agg(F.array_sort(F.collect_list(write)).cast(WRITES).alias("_steps")))
    return small(steps, actions)


def apply_writes(rows: DataFrame, brackets: DataFrame, writes: Column,
                 max_constant_brackets: int = DEFAULT_MAX_BROADCAST_RANGES // 100) -> DataFrame:
    """Apply to each row its own ordered array of price writes (``WRITES``).

    A write gives the row a price or multiplies the one it has, rounded to cents
    at once, so the order counts.  Each write reprices the row; what remains of
    that is the pricing of the last price that some bracket held.  So the fold
    only carries two prices, and the bracket is looked up once, at the end.

    With more brackets than ``max_constant_brackets`` the fold keeps every price
    instead, and a range join finds the last one held.  Codes must be unique.
    """
    writes = F.coalesce(writes, F.array().cast(WRITES))

    def written(price, w):
        return F.coalesce(w["price"], to_money(price * w["factor"]))

    if row_count(brackets) > max_constant_brackets:
        return _apply_writes_by_join(rows, brackets, writes, written)
    in_bracket = bracket_test(brackets)
    start = F.struct(F.col("base_price").alias("price"), F.lit(None).cast(MONEY).alias("rated"))

    def step(state, w):
        price = written(state["price"], w)
        return F.struct(price.alias("price"), F.when(in_bracket(price), price).otherwise(state["rated"]).alias("rated"))

    end = F.aggregate(writes, start, step)
    return derive_prices(rows.withColumn("_end", end).withColumns({
        "base_price": F.col("_end.price"), "_rated": F.col("_end.rated")}), brackets, price="_rated")


def _apply_writes_by_join(rows: DataFrame, brackets: DataFrame, writes: Column,
                          written: Callable[[Column, Column], Column]) -> DataFrame:
    """``apply_writes`` for any number of brackets: every price a row had meets them in a range join."""
    had = F.aggregate(writes, F.array("base_price"), lambda prices, w: F.concat(prices, F.array(written(F.element_at(prices, -1), w))))
    priced = rows.withColumn("_had", had)
    later = F.filter(F.transform("_had", lambda p, i: F.struct(i.alias("n"), p.alias("price"))), lambda x: x["n"] > 0)
    steps = priced.select("product_code", F.explode(later).alias("_step")).select("product_code", "_step.*")
    rated = (with_fresh_pricing(steps, brackets, "price", "_w_").where("_w_matched")
             .groupBy("product_code").agg(F.max_by("price", "n").alias("_rated")))
    moved = priced.withColumn("base_price", F.element_at("_had", -1)).join(rated, "product_code", "left")
    return derive_prices(moved, brackets, price="_rated")


def apply_price_actions(product: DataFrame, brackets: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply bulk price actions one after another in ``action_id`` order.

    Each action multiplies the price of every product of its category (case and
    trailing spaces folded) by its factor, rounded to cents, and reprices the
    row -- also for a factor of 1.  The products stay where they are: each meets
    the steps of its category, which are broadcast if the action table is small.
    """
    at = F.struct(F.lit(0).cast("bigint").alias("time"), F.lit(0).alias("kind"), F.col("action_id").alias("id"))
    joined = product.join(category_steps(actions, at), fold_category("category") == F.col("_key"), "left")
    return apply_writes(joined, brackets, F.col("_steps")).select(*product.columns)


def sum_money(col) -> Column:
    """Sum of money values as decimal(20,2), NULLs skipped, 0.00 when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
