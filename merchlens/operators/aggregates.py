"""Generic aggregates over any table, with money summed exactly in cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.money import cents, cents_to_money


def group_metrics(df: DataFrame, keys: list[str | Column], measure: str,
                  names: tuple[str, str, str] = ("transactions", "total", "mean")) -> DataFrame:
    """Rows, exact sum and exact mean of ``measure`` per group; NULL keys form a group.

    Rows count every row, NULL measures included; the sum and mean skip NULLs
    and are NULL when every measure is NULL. Nothing is rounded.
    """
    rows, total, mean = names
    c = cents(measure)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(rows), cents_to_money(F.sum(c)).alias(total),
                 (F.try_divide(F.sum(c).cast("double"), F.count(measure).cast("double"))
                  / F.lit(100.0)).alias(mean)))


def group_count_distinct(df: DataFrame, keys: list[str | Column], column: str,
                         out: str) -> DataFrame:
    """Exact number of distinct non-NULL ``column`` values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(out))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, NULL included as one value."""
    return df.select(column).distinct()


def global_metrics(df: DataFrame, column: str) -> DataFrame:
    """One row: non-NULL count, minimum and maximum of ``column``."""
    return df.agg(F.count(column).alias("count"), F.min(column).alias("min"),
                  F.max(column).alias("max"))


def conditional_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row with the number of rows meeting each named predicate, in one pass."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def ratio_of_means(numerator: str | Column, denominator: str | Column) -> Column:
    """Mean of the numerator over mean of the denominator (not a mean of ratios).

    NULL when the denominator's mean is zero or NULL.
    """
    return F.try_divide(F.avg(numerator), F.avg(denominator))
