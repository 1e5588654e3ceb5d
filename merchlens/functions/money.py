"""Exact money arithmetic.

Amounts are stored as doubles holding whole cents. Summing doubles drifts, and
rounding a drifted sum can move a result by a cent, so every sum is taken over
integer cents (``long``), which is exact and stays inside whole-stage codegen.
A long holds sums up to about 9.2e16 currency units per group; past that Spark's
ANSI mode stops with an overflow error instead of returning a wrong number.

Rounding is half away from zero to two places. A mean is rounded from the
exact quotient of cents by count: ``round(cents / n) / 100``. A quotient of two
integers below 2**53 that lies on a half is exact in binary, and one that does
not cannot be rounded onto a half, so the rounding direction is always right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: str | Column) -> Column:
    """Whole cents of an amount as ``long``; NULL stays NULL.

    ``amount * 100`` lies within a rounding error of an integer, so any
    rounding mode gives the same result; ``rint`` is the cheapest.
    """
    return F.rint(_col(amount) * F.lit(100.0)).cast("long")


def sum_cents(amount: str | Column) -> Column:
    """Exact sum of non-NULL amounts in cents; NULL when every amount is NULL."""
    return F.sum(cents(amount))


def cents_to_money(total_cents: str | Column) -> Column:
    """An exact cent total as a double amount (already on two places)."""
    return _col(total_cents) / F.lit(100.0)


def round_half_away(value: str | Column, places: int = 2) -> Column:
    """Round a double half away from zero to ``places`` decimals."""
    return F.round(_col(value), places)


def mean_money(total_cents: str | Column, count: str | Column) -> Column:
    """Exact mean of cents over a count, rounded half away from zero to cents.

    NULL when the count is zero or NULL.
    """
    q = F.try_divide(_col(total_cents).cast("double"), _col(count).cast("double"))
    return F.round(q, 0) / F.lit(100.0)


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for a zero whole."""
    q = F.try_divide(_col(part).cast("double") * F.lit(100.0 * 10 ** places),
                     _col(whole).cast("double"))
    return F.round(q, 0) / F.lit(float(10 ** places))


def rounded_quotient(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a whole number, rounded half away from zero, in exact arithmetic.

    For products that a double can't hold; ``whole`` is positive, and 0 gives NULL.
    """
    a, b = _col(part).cast("decimal(37,0)"), _col(whole).cast("decimal(19,0)")
    size = F.call_function("div", F.abs(a) * F.lit(2) + b, F.nullif(b, F.lit(0).cast("decimal(19,0)")) * F.lit(2))
    return F.when(a < 0, -size).otherwise(size)
