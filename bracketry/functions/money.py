"""Exact money arithmetic on decimal columns.

Prices are ``decimal(10,2)`` and rates ``decimal(5,4)``; products of decimals
are exact in Spark, and ``round`` on a decimal rounds half away from zero.
Never mix in doubles: ``price * 1.2`` with a Python float is a double and is
off by a cent on some prices.  Pass ``Decimal`` values instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bracketry.schemas import MONEY


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (Decimal, int)):
        return F.lit(Decimal(c))
    if isinstance(c, float):
        raise TypeError("money arithmetic takes Decimal values, not floats")
    return F.col(c)


def to_money(value) -> Column:
    """Round to cents, half away from zero, and store as ``decimal(10,2)``."""
    return F.round(_col(value), 2).cast(MONEY)


def tax_amount(price, rate) -> Column:
    """round(price x rate, 2); NULL when either is NULL."""
    return to_money(_col(price) * _col(rate))


def final_price(price, rate) -> Column:
    """round(price + round(price x rate, 2), 2): the tax is rounded first, then added."""
    return to_money(_col(price) + tax_amount(price, rate))


def scale_price(price, factor) -> Column:
    """price x factor, coerced to the stored money type (rounded to cents)."""
    return to_money(_col(price) * _col(factor))
