"""The installment default-risk model.

A sale of amount ``p`` paid in ``n`` installments defaults with cumulative
probability ``q = 1 - (1 - d)^n`` for a monthly default rate ``d``. A defaulter
pays ``floor(n / 2)`` of the ``n`` installments before stopping. With gross
margin ``g`` the expected profit is ``g * p`` for a single payment (n <= 1),
and otherwise

    (1 - q) * g * p + q * (f * p - (1 - g) * p),   f = floor(n / 2) / n

which reduces to ``p * (g - q * (1 - f))``. Profit is linear in ``p`` with a
factor that depends on ``n`` alone, so sums of profit can be taken as the
factor times the exact sum of amounts per installment count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly default rate and gross margin of the market-entry model.
MONTHLY_DEFAULT_RATE = 0.229
GROSS_MARGIN = 0.25
# Installment value the export uses as an error code.
INSTALLMENTS_ERROR_CODE = 999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(x: float | Column) -> Column:
    """A model parameter given as a number or as a column."""
    return x if isinstance(x, Column) else F.lit(float(x))


def payment_type(installments: str | Column) -> Column:
    """``single`` when n <= 1 (negative counts included), else ``installment``."""
    n = _col(installments)
    return F.when(n <= 1, F.lit("single")).when(n.isNotNull(), F.lit("installment"))


def cumulative_default(installments: str | Column,
                       default_rate: float | Column = MONTHLY_DEFAULT_RATE) -> Column:
    """``1 - (1 - d)^n`` for every n; n = 0 gives 0 and negative n a negative value."""
    n = _col(installments).cast("double")
    return F.lit(1.0) - F.pow(F.lit(1.0) - _num(default_rate), n)


def profit_factor(installments: str | Column,
                  default_rate: float | Column = MONTHLY_DEFAULT_RATE,
                  gross_margin: float | Column = GROSS_MARGIN) -> Column:
    """Expected profit per unit of amount for ``n`` installments.

    ``g`` for n <= 1; ``g - q * (1 - floor(n / 2) / n)`` otherwise. The division
    is only reached for n >= 2, so it never divides by zero.
    """
    n = _col(installments)
    q = cumulative_default(n, default_rate)
    paid_share = F.floor(n / F.lit(2)).cast("double") / n.cast("double")
    g = _num(gross_margin)
    return (F.when(n <= 1, g)
            .when(n.isNotNull(), g - q * (F.lit(1.0) - paid_share)))


def expected_profit(amount: str | Column, installments: str | Column,
                    default_rate: float | Column = MONTHLY_DEFAULT_RATE,
                    gross_margin: float | Column = GROSS_MARGIN) -> Column:
    """Expected profit of one sale; NULL when the amount is NULL."""
    return _col(amount) * profit_factor(installments, default_rate, gross_margin)


# Decimal types of the exact model: rates carry 18 places, powers and factors 30.
RATE_DECIMAL = "decimal(20,18)"
FACTOR_DECIMAL = "decimal(38,30)"


def _exact_power(base: Column, n: Column) -> Column:
    """``base ** n`` for an integer ``n`` by repeated decimal multiplication.

    Meant for aggregated rows (one per installment count), not for every sale.
    """
    one = F.lit(1).cast(FACTOR_DECIMAL)
    steps = F.sequence(F.lit(1), F.abs(n))
    product = F.aggregate(steps, one, lambda acc, _: (acc * base).cast(FACTOR_DECIMAL))
    positive = F.when(n == 0, one).otherwise(product)
    return F.when(n < 0, (one / positive).cast(FACTOR_DECIMAL)).otherwise(positive)


def cumulative_default_exact(installments: str | Column,
                             default_rate: float | Column = MONTHLY_DEFAULT_RATE) -> Column:
    """``1 - (1 - d)^n`` in decimal arithmetic, so percentages on a half round the right way."""
    n = _col(installments)
    base = (F.lit(1) - _num(default_rate).cast(RATE_DECIMAL)).cast(RATE_DECIMAL)
    return (F.lit(1) - _exact_power(base, n)).cast(FACTOR_DECIMAL)


def profit_factor_exact(installments: str | Column,
                        default_rate: float | Column = MONTHLY_DEFAULT_RATE,
                        gross_margin: float | Column = GROSS_MARGIN) -> Column:
    """``profit_factor`` in decimal arithmetic.

    ``g`` for n <= 1; otherwise ``(g*n - q*(n - floor(n/2))) / n``, dividing
    last, so every rate with a finite decimal expansion gives an exact factor
    whenever the factor itself has one.
    """
    n = _col(installments)
    g = _num(gross_margin).cast(RATE_DECIMAL)
    q = cumulative_default_exact(n, default_rate)
    nd = n.cast("decimal(10,0)")
    unpaid = (n - F.floor(n / F.lit(2))).cast("decimal(10,0)")
    numerator = (g * nd - q * unpaid).cast(FACTOR_DECIMAL)
    return (F.when(n <= 1, g.cast(FACTOR_DECIMAL))
            .when(n.isNotNull(), (numerator / nd).cast(FACTOR_DECIMAL)))


def profit_of_cents(total_cents: str | Column, installments: str | Column,
                    default_rate: float | Column = MONTHLY_DEFAULT_RATE,
                    gross_margin: float | Column = GROSS_MARGIN) -> Column:
    """Expected profit, as a decimal amount, of an exact cent total paid in ``n`` installments."""
    c = _col(total_cents).cast("decimal(20,0)")
    return c * profit_factor_exact(installments, default_rate, gross_margin) / F.lit(100)
