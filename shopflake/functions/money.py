"""Exact decimal arithmetic for money columns.

Revenue is always the sum of sale totals (never price x quantity). Sums are
kept in ``decimal(20,2)``; means are rounded half up, not to even, and are
computed from exact decimal sums so no floating-point drift enters before the
final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def revenue(col: str | Column = "total_price") -> Column:
    """Sum of the non-null values as ``decimal(20,2)``; NULL when none."""
    return F.sum(F.col(col) if isinstance(col, str) else col).cast(MONEY)


def money(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places.

    NULL when the numerator is NULL or the denominator is NULL or zero.
    """
    return F.round(F.try_divide(numerator, denominator.cast("decimal(20,0)")), scale)


def mean_half_up(col: str | Column, scale: int = 6) -> Column:
    """Mean of the non-null values, rounded half up, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio_half_up(F.sum(c), F.count(c), scale).cast("double")
