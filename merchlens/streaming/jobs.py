"""Runnable streaming jobs: each drives a stream over a data folder's new delivery.

``new_purchases.parquet`` of the data folder is read as the arriving feed. Each
job runs until it has caught up with the files present, keeping its progress in
a checkpoint folder, and returns its final table. Without an ``out_dir`` the
job uses a fresh folder under the session's checkpoint directory; pass the same
``out_dir`` again to resume a stopped job without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from merchlens.plans.prepare import dedupe_merchants, enriched_sql, loaded_purchases_sql
from merchlens.sources.delivery import QUARANTINE_BAD_PURCHASES_SQL
from merchlens.sources.readers import MERCHANTS, NEW_PURCHASES, read_merchants, table_path
from merchlens.sources.schemas import PURCHASES_SCHEMA
from merchlens.streaming import feeds
from merchlens.workspace import fresh_folder

FEED_GLOB = f"{NEW_PURCHASES}.parquet"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery as a stream, whether it is one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, NEW_PURCHASES))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return feeds.read_feed(spark, path.toString())
    return feeds.read_feed(spark, data_dir, FEED_GLOB)


def _paths(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or fresh_folder(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def stream_enrich_new_purchases(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Enrich the arriving feed with the deduplicated registry into an appended table."""
    root = out_dir or fresh_folder(spark, "stream-enrich")
    registry_path = os.path.join(root, "registry")
    # The static side is written once, so micro-batches join a stored table.
    (dedupe_merchants(read_merchants(spark, table_path(data_dir, MERCHANTS)))
     .write.mode("overwrite").parquet(registry_path))
    registry = spark.read.parquet(registry_path)
    out, ckpt = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    feeds.run_until_caught_up(feeds.start_enrich(_feed(spark, data_dir), registry, out, ckpt))
    return spark.read.parquet(out)


def stream_quarantine_new_purchases(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Route the feed's clean rows and rejected rows (with reason) to two sinks; return the rejects."""
    root = out_dir or fresh_folder(spark, "stream-quarantine")
    clean, rejected = os.path.join(root, "clean"), os.path.join(root, "quarantine")
    feeds.run_until_caught_up(feeds.start_quarantine(
        _feed(spark, data_dir), clean, rejected, os.path.join(root, "checkpoint")))
    schema = StructType(PURCHASES_SCHEMA.fields + [StructField("reason", StringType(), True)])
    return feeds.read_epochs(spark, rejected, schema)


def stream_dedupe_new_purchases(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Pass each distinct feed row once, however far apart its copies arrive."""
    out, ckpt = _paths(spark, "stream-dedupe", out_dir)
    feeds.run_until_caught_up(feeds.start_dedupe(_feed(spark, data_dir), out, ckpt))
    return spark.read.parquet(out)


def stream_category_hourly_revenue(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Rows and revenue per hour window and raw category, updated when late rows arrive."""
    out, ckpt = _paths(spark, "stream-hourly", out_dir)
    feeds.run_until_caught_up(
        feeds.start_hourly_category_revenue(_feed(spark, data_dir), out, ckpt))
    return feeds.read_hourly_category_revenue(spark, out)


def stream_merchant_running_totals(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Rows, revenue and latest purchase time per merchant id, kept current."""
    out, ckpt = _paths(spark, "stream-totals", out_dir)
    feeds.run_until_caught_up(
        feeds.start_merchant_running_totals(_feed(spark, data_dir), out, ckpt))
    return feeds.read_merchant_running_totals(spark, out)


def stream_merchant_sessions(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Sessions of purchases per merchant, split by more than thirty minutes of quiet."""
    out, ckpt = _paths(spark, "stream-sessions", out_dir)
    feeds.run_until_caught_up(feeds.start_land_for_sessions(_feed(spark, data_dir), out, ckpt))
    return feeds.merchant_sessions(spark.read.parquet(out))


def stream_city_daily_revenue_watermarked(spark: SparkSession, data_dir: str,
                                          out_dir: str | None = None) -> DataFrame:
    """Daily revenue per purchase city, final once a day is two days behind the newest time."""
    out, ckpt = _paths(spark, "stream-daily", out_dir)
    feeds.run_until_caught_up(feeds.start_city_daily_revenue(_feed(spark, data_dir), out, ckpt))
    return spark.read.parquet(out)


# DuckDB statements of the final tables, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"

STREAM_ENRICH_NEW_PURCHASES_SQL = enriched_sql("new_purchases")

STREAM_QUARANTINE_NEW_PURCHASES_SQL = QUARANTINE_BAD_PURCHASES_SQL.replace(
    "FROM purchases)", "FROM new_purchases)")

STREAM_DEDUPE_NEW_PURCHASES_SQL = "SELECT DISTINCT * FROM new_purchases"

STREAM_CATEGORY_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', purchase_date) AS window_start, category, count(*) AS transactions,
       sum({_CENTS}) / 100.0 AS revenue
FROM ({loaded_purchases_sql("new_purchases")}) WHERE purchase_date IS NOT NULL
GROUP BY 1, 2"""

STREAM_MERCHANT_RUNNING_TOTALS_SQL = f"""
SELECT merchant_id, count(*) AS transactions, sum({_CENTS}) / 100.0 AS revenue,
       max(purchase_date) AS last_purchase
FROM ({loaded_purchases_sql("new_purchases")}) GROUP BY merchant_id"""

STREAM_MERCHANT_SESSIONS_SQL = f"""
WITH p AS (SELECT merchant_id, purchase_date AS ts, {_CENTS} AS c
           FROM ({loaded_purchases_sql("new_purchases")})
           WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY merchant_id ORDER BY ts)),
g AS (SELECT *, sum(s) OVER (PARTITION BY merchant_id ORDER BY ts, s DESC
                             ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT merchant_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS purchases,
       sum(c) / 100.0 AS revenue
FROM g GROUP BY merchant_id, sid"""
