"""Ordinal rank of the registry's sales band."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales bands from best to worst; any other value, NULL included, ranks last.
SALES_RANGE_ORDER = ["A", "B", "C", "D"]


def sales_range_rank(band: str | Column = "most_recent_sales_range",
                     order: list[str] = SALES_RANGE_ORDER) -> Column:
    """1 for the first band of ``order``, 2 for the next, and so on; else len+1.

    Values are compared exactly, so ``c`` or `` B`` rank last.
    """
    b = F.col(band) if isinstance(band, str) else band
    pairs = list(enumerate(order, start=1))
    first_rank, first_band = pairs[0]
    chain = reduce(lambda acc, p: acc.when(b == F.lit(p[1]), F.lit(p[0])),
                   pairs[1:], F.when(b == F.lit(first_band), F.lit(first_rank)))
    return chain.otherwise(F.lit(len(order) + 1))
