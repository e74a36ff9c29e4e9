"""Exact money arithmetic: integer cents in, decimal(18,2) out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from belay.config import TAX_DIVISOR

MONEY = "decimal(18,2)"


def cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def pre_tax(total: Column) -> Column:
    """total / 1.0825 rounded half-even to cents."""
    return F.bround(total / F.lit(Decimal(TAX_DIVISOR)), 2).cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum that is 0 rather than null over no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
