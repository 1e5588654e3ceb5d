"""Laws the analyses keep on the real tables, and errors on missing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from merchlens.plans import analyses, jobs, prepare
from merchlens.sources import MissingColumnsError, read_purchases, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_counts_sum_to_purchases(spark, data_dir):
    rows = jobs.purchases(spark, data_dir).count()
    assert jobs.enrich_transactions(spark, data_dir).count() == rows
    assert _total(jobs.merchant_popularity(spark, data_dir), "total_transactions") == rows
    assert _total(jobs.city_summary(spark, data_dir), "total_transactions") == rows
    assert _total(jobs.city_category_mix(spark, data_dir), "tx_count") == rows
    assert _total(jobs.hourly_distribution(spark, data_dir), "transactions") == rows
    assert _total(jobs.monthly_trend(spark, data_dir), "transactions") == rows


def test_shares_sum_to_about_100(spark, data_dir):
    mix = jobs.city_category_mix(spark, data_dir).where(F.col("merchant_city_id").isNotNull())
    sums = mix.groupBy("merchant_city_id").agg(F.sum("pct_of_city").alias("s"),
                                              F.count(F.lit(1)).alias("k")).collect()
    for r in sums:
        assert abs(r["s"] - 100) <= 0.005 * r["k"] + 1e-9
    hours = _total(jobs.hourly_distribution(spark, data_dir), "pct_of_total")
    assert abs(hours - 100) <= 0.005 * 25


def test_dedupe_is_idempotent_on_the_registry(spark, data_dir):
    once = jobs.dedupe_merchants(spark, data_dir)
    twice = prepare.dedupe_merchants(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == jobs.merchants(spark, data_dir).select("merchant_id").distinct().count()


def test_repartitioning_and_time_zone_change_nothing(spark, data_dir):
    purchases, merchants = jobs.purchases(spark, data_dir), jobs.merchants(spark, data_dir)

    def run(p):
        facts = prepare.prepared_facts(p)
        registry = prepare.registry_attributes(merchants)
        return (analyses.top_merchants_by_month_city(facts, registry).collect(),
                analyses.peak_hours_by_category(facts).collect(),
                analyses.monthly_trend(facts).collect())

    base = [sorted(map(tuple, r), key=repr) for r in run(purchases)]
    shuffled = [sorted(map(tuple, r), key=repr) for r in run(purchases.repartition(5, "city_id"))]
    assert shuffled == base
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        zoned = [sorted(map(tuple, r), key=repr) for r in run(purchases)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert zoned == base


def test_missing_column_is_named(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    broken = os.path.join(scratch, "data")
    read_purchases(spark, table_path(source, "purchases")).drop("category", "installments") \
        .write.parquet(table_path(broken, "purchases"))
    spark.read.parquet(table_path(source, "merchants")).write.parquet(table_path(broken, "merchants"))
    with pytest.raises(MissingColumnsError, match="category, installments"):
        jobs.load_purchases(spark, broken)
    with pytest.raises(MissingColumnsError, match="category"):
        jobs.batch_report_run(spark, broken, os.path.join(scratch, "out"))
