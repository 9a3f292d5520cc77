"""Exact arithmetic on monetary amounts. Amounts are always decimals; only ratios are doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.schema import MONEY, MONEY_SUM


def round_money(amount: Column | str) -> Column:
    """Round to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum, using the same decimal type for individual amounts and partial sums."""
    return F.sum(amount).cast(MONEY_SUM)


def mean_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents.

    Spark's ``avg`` rounds to six decimal places, so double rounding can be off by a cent. A 24-digit dividend gives
    the quotient a scale of 16, which is enough to round correctly for any count below 10^14.
    """
    return round_money(F.try_divide(total.cast("decimal(24,2)"), count)).cast(MONEY)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
