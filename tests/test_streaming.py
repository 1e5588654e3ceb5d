"""Streaming jobs reach the batch answer, also when resumed from their checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from merchlens.plans.prepare import loaded_purchases_sql
from merchlens.sources import read_purchases, table_path
from merchlens.streaming import feeds
from merchlens.streaming import jobs as stream_jobs
from tests.oracle import assert_same_rows

CASES = [
    ("stream_enrich_new_purchases", stream_jobs.STREAM_ENRICH_NEW_PURCHASES_SQL),
    ("stream_quarantine_new_purchases", stream_jobs.STREAM_QUARANTINE_NEW_PURCHASES_SQL),
    ("stream_dedupe_new_purchases", stream_jobs.STREAM_DEDUPE_NEW_PURCHASES_SQL),
    ("stream_category_hourly_revenue", stream_jobs.STREAM_CATEGORY_HOURLY_REVENUE_SQL),
    ("stream_merchant_running_totals", stream_jobs.STREAM_MERCHANT_RUNNING_TOTALS_SQL),
    ("stream_merchant_sessions", stream_jobs.STREAM_MERCHANT_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, data_root, scratch, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    df = getattr(stream_jobs, name)(spark, data_dir, os.path.join(scratch, "run"))
    assert_same_rows(df, data_dir, sql)


@pytest.mark.parametrize("name", ["stream_dedupe_new_purchases", "stream_category_hourly_revenue"])
def test_stream_reads_a_folder_of_files(spark, data_root, scratch, name):
    source, data_dir = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "data")
    read_purchases(spark, table_path(source, "new_purchases")).repartition(3).write.parquet(
        table_path(data_dir, "new_purchases"))
    one, many = (getattr(stream_jobs, name)(spark, d, os.path.join(scratch, k))
                 for d, k in ((source, "one"), (data_dir, "many")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0 and one.count() > 0


def _split_feed(spark, data_dir, feed_dir, parts):
    """Write the delivery as ``parts`` files, each repeating some earlier rows."""
    raw = read_purchases(spark, table_path(data_dir, "new_purchases"))
    rows = raw.withColumn("_part", F.abs(F.xxhash64(*raw.columns)) % parts)
    paths = []
    for i in range(parts):
        piece = rows.where(F.col("_part") == i).drop("_part")
        if i:
            # Made-up redelivery: a file repeats rows that an earlier file held.
            piece = piece.unionByName(rows.where(F.col("_part") == 0).drop("_part").limit(25))
        path = os.path.join(feed_dir, f"part-{i}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_resumed_streams_lose_and_repeat_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    staged = os.path.join(scratch, "staged")
    parts = _split_feed(spark, data_dir, staged, 3)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    out = os.path.join(scratch, "out")

    def run():
        feed = feeds.read_feed(spark, feed_dir, max_files_per_trigger=1)
        feeds.run_until_caught_up(feeds.start_dedupe(
            feed, os.path.join(out, "dedupe"), os.path.join(out, "dedupe-ckpt")))
        feeds.run_until_caught_up(feeds.start_merchant_running_totals(
            feed, os.path.join(out, "totals"), os.path.join(out, "totals-ckpt"),
            snapshot_every=2))
        feeds.run_until_caught_up(feeds.start_enrich(
            feed, spark.read.parquet(os.path.join(scratch, "registry")),
            os.path.join(out, "enriched"), os.path.join(out, "enriched-ckpt")))

    from merchlens.plans.prepare import dedupe_merchants
    from merchlens.sources import read_merchants
    dedupe_merchants(read_merchants(spark, table_path(data_dir, "merchants"))).write.parquet(
        os.path.join(scratch, "registry"))

    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(feed_dir, f"{i}-{f}"))
        run()
        run()

    everything = spark.read.parquet(feed_dir)
    dedup = spark.read.parquet(os.path.join(out, "dedupe"))
    assert dedup.count() == everything.distinct().count()
    assert dedup.exceptAll(everything.distinct()).count() == 0
    totals = feeds.read_merchant_running_totals(spark, os.path.join(out, "totals"))
    assert totals.agg(F.sum("transactions")).first()[0] == everything.count()
    assert os.listdir(os.path.join(out, "totals", "snapshots"))
    expected = (everything.groupBy("merchant_id")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     (F.sum(F.rint(F.col("purchase_amount") * 100).cast("long")) / 100.0)
                     .alias("revenue")))
    got = totals.select("merchant_id", "transactions", "revenue")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(os.path.join(out, "enriched")).count() == everything.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watermarked_daily_revenue_of_final_days(spark, data_root, scratch, folder):
    """One file arrives at once, so no row is late: every day that ended two days
    before the newest time is final and complete, and no other day is written."""
    data_dir = os.path.join(data_root, folder)
    daily = stream_jobs.stream_city_daily_revenue_watermarked(spark, data_dir, scratch)
    assert daily.count() > 0
    assert_same_rows(daily, data_dir, f"""
        WITH timed AS (SELECT * FROM ({loaded_purchases_sql("new_purchases")})
                       WHERE purchase_date IS NOT NULL)
        SELECT city_id, CAST(purchase_date AS DATE) AS day, count(*) AS transactions,
               sum(CAST(round(purchase_amount * 100) AS BIGINT)) / 100.0 AS revenue
        FROM timed GROUP BY 1, 2
        HAVING CAST(day AS TIMESTAMP) + INTERVAL 3 DAY <= (SELECT max(purchase_date) FROM timed)""")
