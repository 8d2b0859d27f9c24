"""Exact money arithmetic.

Fares, amounts and distances carry at most two decimals. Summing them as whole cents
in 64-bit integers gives the same total in any row order, and rounding a mean of cents
with integer division is exact, so rounded reports do not depend on how Spark split
the work. Use these forms only for inputs with at most two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A two-decimal value as whole cents (bigint)."""
    return F.round(_col(c) * 100).cast("bigint")


def round_half_away_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded to a whole number, halves away from zero, in exact
    integer arithmetic. NULL when ``den`` is not positive or either side is NULL."""
    num = num.cast("bigint")
    den = den.cast("bigint")
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.when(num < 0, -magnitude).otherwise(magnitude))


def exact_sum(c: str | Column) -> Column:
    """Sum of a two-decimal column, exact, as a double; NULL when all values are NULL."""
    return F.sum(cents(c)) / F.lit(100.0)


def exact_max(c: str | Column) -> Column:
    """Largest value of a two-decimal column, rounded to cents."""
    return F.max(cents(c)) / F.lit(100.0)


def exact_min(c: str | Column) -> Column:
    """Smallest value of a two-decimal column, rounded to cents."""
    return F.min(cents(c)) / F.lit(100.0)


def exact_mean(c: str | Column, places: int) -> Column:
    """Mean of the non-NULL values of a two-decimal column rounded to ``places``
    (0 to 2), halves away from zero, exact; NULL when there are none."""
    total = F.sum(cents(c))
    n = F.count(_col(c))
    return round_half_away_div(total, n * (10 ** (2 - places))) / F.lit(float(10**places))


def exact_count_mean(c: str | Column, places: int) -> Column:
    """Mean of the non-NULL values of an integer column rounded to ``places``, exact."""
    total = F.sum(_col(c).cast("bigint"))
    n = F.count(_col(c))
    return round_half_away_div(total * (10**places), n) / F.lit(float(10**places))
