"""Row reduction: keep one record per key, or collapse exact repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def keep_best_per_key(df: DataFrame, key: str, preference: list[Column],
                      tie_break: list[str] | None = None) -> DataFrame:
    """One whole row per ``key``: the smallest by ``preference``, NULLs last.

    Remaining ties are broken by ``tie_break`` columns (default: every other
    column in table order), each ascending with NULL last, so the survivor is
    deterministic and running the operator on its own output changes nothing.

    The choice is a ``min`` over a struct of (preference..., tie_break...),
    grouped by key, and the record is read back from the winning struct, so no
    column travels twice. Spark sorts each task's rows by key for it and keeps
    one row per key before the shuffle, so a hot key never gathers in one task.
    """
    columns = df.columns
    if tie_break is None:
        tie_break = [c for c in columns if c != key]
    order: list[Column] = []
    for p in preference:
        order.extend(_nulls_last(p))
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    for c in tie_break:
        fields += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    fields += [F.col(c) for c in columns if c != key and c not in tie_break]
    return (df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_best"))
            .select([F.col(c) if c == key else F.col("_best")[c].alias(c) for c in columns]))


def count_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
