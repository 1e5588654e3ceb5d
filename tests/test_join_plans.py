"""Joins of whole purchase tables: none sorts the sales or gathers a large group of them in one task."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from merchlens.plans import prepare, quality
from merchlens.sources.delivery import _likely_in, combined_history
from merchlens.sources.schemas import MERCHANTS_SCHEMA, PURCHASES_SCHEMA


@pytest.fixture()
def large(spark):
    """Tables are planned as if they were too large to send to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def purchases(spark, amounts):
    return spark.createDataFrame([("m1", "2018-01-05 10:00:00", a, 1, 2, "A", 1, 7, 8) for a in amounts],
                                 PURCHASES_SCHEMA)


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_a_delivery_is_looked_up_without_sorting_the_history(spark, large):
    found = combined_history(purchases(spark, [1.0, 1.0, 2.0]), purchases(spark, [2.0, 3.0, 3.0]))
    assert "ShuffledHashJoin [_hash" in plan(found)
    assert sorted(r["purchase_amount"] for r in found.collect()) == [1.0, 1.0, 2.0, 3.0, 3.0]


def test_the_history_is_not_shuffled_to_meet_a_delivery(spark, large):
    held, new = (spark.range(a, a + 3000).select(F.xxhash64("id").alias("_hash"), "id") for a in (0, 2000))
    likely = _likely_in(held, new.select("_hash"))
    assert "Exchange hashpartitioning(id" not in plan(likely) and "SortMergeJoin" not in plan(likely)
    found = {r["id"] for r in likely.collect()}
    assert found >= set(range(2000, 3000)) and len(found) < 1010


def test_a_large_delivery_lets_few_other_rows_of_the_history_pass(spark, large):
    held, new = (spark.range(a, b).select(F.xxhash64("id").alias("_hash"), "id")
                 for a, b in ((0, 2_000_000), (1_999_000, 4_000_000)))
    found = _likely_in(held, new.select("_hash")).agg(F.count_if(F.col("id") >= 1_999_000), F.count("id")).first()
    assert found[0] == 1000 and found[1] < 1300


def test_purchases_are_enriched_without_sorting_them(spark, large):
    registry = spark.createDataFrame([], MERCHANTS_SCHEMA)
    found = prepare.enrich_transactions(purchases(spark, [1.0, 1.0]), registry)
    assert "SortMergeJoin" not in plan(found)
    assert [r["merchant_name"] for r in found.collect()] == ["m1", "m1"]


def test_outliers_are_found_without_gathering_a_category(spark, large):
    found = quality.outlier_purchases(purchases(spark, [1.0, 1.0, 2.0, 500.0]))
    assert "BroadcastHashJoin [coalesce(category" in plan(found)
    assert [(r["purchase_amount"], r["category_median"], r["merchant_median"]) for r in found.collect()] == [
        (500.0, 1.0, 1.0)]
