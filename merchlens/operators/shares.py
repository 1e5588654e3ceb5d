"""Shares of a subgroup within its group, computed on aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.money import percent


def share_within_group(df: DataFrame, group: list[str], count_col: str, out: str,
                       mask_null_group: bool = True) -> DataFrame:
    """Add ``out`` = 100 * count / group total, rounded half away from zero.

    ``df`` holds one row per (group, subgroup) with a count. The total comes
    from a window sum over the group, which needs no second aggregate and no
    join. With ``mask_null_group`` a NULL group gets a NULL share, as a join
    back on the group key would give.
    """
    total = F.sum(count_col).over(Window.partitionBy(*group))
    share = percent(F.col(count_col), total)
    if mask_null_group:
        null_group = None
        for g in group:
            cond = F.col(g).isNull()
            null_group = cond if null_group is None else (null_group | cond)
        share = F.when(~null_group, share)
    return df.withColumn(out, share)


def share_of_all(df: DataFrame, count_col: str, out: str) -> DataFrame:
    """Add ``out`` = 100 * count / sum of counts over all rows of a small aggregate."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, percent(F.col(count_col), total))
