"""The monthly run: a new delivery joins the history, and all results are published anew.

The output folder holds the history (see ``merchlens.sources.history``) and
versions, ``<out>/versions/<number>-<key>/``. A version is the twelve results as
headed CSV folders, the batches of the history that they were computed from, and
a summary of its months. The summary is written last, and a version without it
doesn't exist for readers. So whoever reads ``published_version`` sees history
and results of one run, the old one until the new one is whole.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.functions.calendar import month_index, month_sort_of_index, with_parsed_time
from merchlens.functions.money import cents, cents_to_money
from merchlens.plans.batch import run_report
from merchlens.plans.prepare import WALL_CLOCK_SQL
from merchlens.sources.delivery import BASE_BATCH, is_committed, subfolders
from merchlens.sources.history import history_batches, load_delivery, read_rows
from merchlens.sources.readers import files_digest, read_merchants_csv
from merchlens.sources.schemas import PURCHASE_COLUMNS

_MONTHS, _BATCHES, _RESULTS = "months", "batches", "results"


@dataclass(frozen=True)
class Version:
    """A published state of history and results."""

    path: str
    number: int
    key: str
    batches: tuple[str, ...]

    @property
    def results_dir(self) -> str:
        """Folder of the twelve results, ``<results_dir>/<result>/``."""
        return os.path.join(self.path, _RESULTS)

    def months(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(os.path.join(self.path, _MONTHS))


def published_version(spark: SparkSession, out_dir: str) -> Version | None:
    """The newest whole version, or None before the first."""
    whole = [(name, path) for name, path in subfolders(spark, os.path.join(out_dir, "versions")).items()
             if is_committed(spark, os.path.join(path, _MONTHS))]
    if not whole:
        return None
    name, path = max(whole)
    number, key = name.split("-", 1)
    batches = spark.read.parquet(os.path.join(path, _BATCHES)).collect()
    return Version(path, int(number), key, tuple(sorted(r["batch"] for r in batches)))


def published_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The purchases that the published results were computed from, with their batch."""
    version = published_version(spark, out_dir)
    if version is None:
        raise ValueError(f"{out_dir} holds no published version")
    return read_rows(spark, os.path.join(out_dir, "history"), version.batches)


def month_summary(history: DataFrame) -> DataFrame:
    """Rows held from the first batch, rows added since, and revenue per ``yyyy-MM`` month.

    Rows without a readable time form the month NULL.
    """
    held = F.col("batch") == BASE_BATCH
    return (with_parsed_time(history).groupBy(month_index("_ts").alias("_month"))
            .agg(F.count_if(held).alias("held_rows"), F.count_if(~held).alias("added_rows"),
                 cents_to_money(F.sum(cents("purchase_amount"))).alias("revenue"))
            .select(month_sort_of_index("_month").alias("month_sort"), "held_rows", "added_rows", "revenue"))


def publish_delivery(spark: SparkSession, purchases: DataFrame, delivery: DataFrame, delivery_id: str,
                     registry_csv: str, out_dir: str) -> DataFrame:
    """Load a delivery, publish the twelve results with the registry as delivered, and
    return the months of the new version.

    ``purchases`` starts a new history and is not read again later. Columns
    beyond the known ones stay in the history. ``registry_csv`` is a headed CSV
    folder. Running again with the same delivery and registry returns the
    published version as it is, and after a stop at any point the next run ends
    with the same history and results. Earlier deliveries stay; a new registry
    alone gives a new version too.
    """
    history_dir = os.path.join(out_dir, "history")
    load_delivery(spark, history_dir, delivery, delivery_id, purchases)
    batches = sorted(history_batches(spark, history_dir))
    inputs = "\u0000".join([files_digest(spark, registry_csv), *batches])
    key = hashlib.sha256(inputs.encode()).hexdigest()[:16]
    latest = published_version(spark, out_dir)
    if latest is None or latest.key != key:
        number = latest.number + 1 if latest else 1
        path = os.path.join(out_dir, "versions", f"{number:08d}-{key}")
        history = read_rows(spark, history_dir, batches)
        run_report(spark, history.select(*PURCHASE_COLUMNS), read_merchants_csv(spark, registry_csv),
                   os.path.join(path, _RESULTS))
        spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(path, _BATCHES))
        month_summary(history).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, _MONTHS))
        latest = Version(path, number, key, tuple(batches))
    return latest.months(spark)


# DuckDB statement of the months after a first delivery, over the raw tables.
_ALL = ", ".join(PURCHASE_COLUMNS)
_SAME = " AND ".join(f"p.{c} IS NOT DISTINCT FROM n.{c}" for c in PURCHASE_COLUMNS)

MONTH_SUMMARY_SQL = f"""
WITH h AS (SELECT true AS held, {_ALL} FROM purchases
           UNION ALL
           SELECT false, {_ALL} FROM new_purchases n
           WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE {_SAME})),
t AS (SELECT held, purchase_amount, {WALL_CLOCK_SQL.format(col='purchase_date')} AS ts FROM h)
SELECT strftime(ts, '%Y-%m') AS month_sort, count(*) FILTER (WHERE held) AS held_rows,
       count(*) FILTER (WHERE NOT held) AS added_rows,
       sum(CAST(round(purchase_amount * 100) AS BIGINT)) / 100.0 AS revenue
FROM t GROUP BY 1"""
