"""Null-safe arithmetic that never yields NaN or raises on zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    n, d = col(num), col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def trunc_div(column_name: str, divisor: int) -> Column:
    """Exact integer division of a long column, truncated toward zero (``-7 div 6 = -1``)."""
    return F.expr(f"`{column_name}` div {int(divisor)}")


def hours(samples, samples_per_hour: int) -> Column:
    """Airtime in hours from a sample count."""
    return col(samples).cast("double") / F.lit(float(samples_per_hour))


def sq(x) -> Column:
    c = col(x)
    return c * c


def is_pos_inf(x) -> Column:
    return col(x) == F.lit(float("inf"))


def is_finite(x) -> Column:
    c = col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
