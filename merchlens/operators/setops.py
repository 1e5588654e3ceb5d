"""Key set differences between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_difference(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``left`` absent from ``right``; NULL matches NULL.

    ``EXCEPT DISTINCT``: Spark plans it as a null-safe left anti join after
    aggregating both sides, so repeated keys never reach the shuffle twice.
    """
    return left.select(key).subtract(right.select(key))


def unmatched_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` equals no key of ``right``; NULL matches NULL."""
    keys = right.select(F.col(key).alias("_k")).distinct()
    return left.join(keys, left[key].eqNullSafe(keys["_k"]), "left_anti")
