"""Merchant ids that look like one business, linked through shared names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.operators.components import connected_components


def name_key(name: str | Column = "merchant_name") -> Column:
    """A name lower-cased, with runs of white space made one space, and trimmed."""
    n = F.col(name) if isinstance(name, str) else name
    return F.trim(F.regexp_replace(F.lower(n), r"(?U)\s+", " "))


def merchant_identity_groups(merchants: DataFrame) -> DataFrame:
    """Group ids whose registry records share a normalized name, transitively.

    Every record of every id counts, so an id with two differently named
    records joins both names' groups. ``group_id`` is the smallest id of the
    group and ``group_size`` its number of ids; an id with no named record is
    a group of one.
    """
    ids = merchants.select("merchant_id").where(F.col("merchant_id").isNotNull()).distinct()
    edges = (merchants.where(F.col("merchant_id").isNotNull() & F.col("merchant_name").isNotNull())
             .select("merchant_id", name_key("merchant_name").alias("_key")))
    labels = connected_components(ids, edges, "merchant_id", "_key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("merchant_id", F.col("label").alias("group_id"), "group_size"))
