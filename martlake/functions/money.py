"""Exact money arithmetic in integer cents.

Money is DECIMAL(16,2).  Ratios such as ``paid * amount / original`` are
computed on DECIMAL(38,0) cent counts with integral division, so there is no
floating point and no scale loss from Spark's decimal division rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timeparts import int_div

MONEY = "decimal(16,2)"
SUM_MONEY = "decimal(38,2)"
CENTS = "decimal(38,0)"


def to_cents(amount: Column) -> Column:
    """A decimal amount with at most two places as DECIMAL(38,0) cents."""
    return (amount.cast(SUM_MONEY) * F.lit(100)).cast(CENTS)


def from_cents(cents: Column, as_type: str = MONEY) -> Column:
    return (cents.cast(SUM_MONEY) / F.lit(100)).cast(as_type)


def round_half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) with halves toward positive infinity, exactly.

    Both inputs are integral decimals.  floor(n/d + 1/2) = floor((2n + d) / 2d); the
    sign of the denominator is moved to the numerator so floor division is on a
    positive divisor.  A zero denominator gives 0.
    """
    sign = F.when(denominator < 0, F.lit(-1)).otherwise(F.lit(1)).cast(CENTS)
    num = ((F.lit(2).cast(CENTS) * numerator + denominator) * sign).cast(CENTS)
    den = (F.lit(2).cast(CENTS) * denominator * sign).cast(CENTS)
    safe_den = F.when(den == 0, F.lit(1).cast(CENTS)).otherwise(den)
    floored = int_div(num - F.pmod(num, safe_den), safe_den)
    return F.when(denominator == 0, F.lit(0)).otherwise(floored).cast(CENTS)


def line_amount(price: Column, quantity: Column) -> Column:
    """Line value price x quantity as DECIMAL(38,2)."""
    return (price.cast(SUM_MONEY) * quantity.cast("decimal(20,0)")).cast(SUM_MONEY)


def round_money(x: Column) -> Column:
    """Round a decimal to cents with halves toward positive infinity."""
    return (F.floor(x.cast("decimal(38,6)") * F.lit(100) + F.lit(0.5).cast("decimal(2,1)")) / F.lit(100)).cast(SUM_MONEY)
