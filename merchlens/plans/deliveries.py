"""Analyses of a new delivery against the purchase history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.calendar import month_index, month_sort_of_index, with_parsed_time
from merchlens.functions.money import cents, cents_to_money, mean_money
from merchlens.operators.dedupe import count_copies
from merchlens.plans.prepare import loaded_purchases_sql
from merchlens.sources.delivery import combined_history
from merchlens.sources.schemas import PURCHASE_COLUMNS

# First day of the period the new delivery covers; rows dated earlier are late.
DELIVERY_START = "2018-03-01 00:00:00"


def _rows() -> Column:
    return F.count(F.lit(1))


def dedupe_purchases(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase row with the number of times it was delivered."""
    return count_copies(purchases.select(*PURCHASE_COLUMNS), "copies")


def late_rows_in_delivery(delivery: DataFrame, start: str = DELIVERY_START) -> DataFrame:
    """Rows dated before the delivery's period, counted per ``yyyy-MM`` month."""
    is_late = F.col("_ts") < F.lit(start).cast("timestamp_ntz")
    per_month = (with_parsed_time(delivery).groupBy(month_index("_ts").alias("_mi"))
                 .agg(F.count_if(is_late).alias("transactions"),
                      cents_to_money(F.sum(F.when(is_late, cents("purchase_amount"))))
                      .alias("revenue")))
    # Counting late rows inside the aggregate keeps the parse from being pushed into a filter.
    return (per_month.where(F.col("transactions") > 0)
            .select(month_sort_of_index("_mi").alias("month_sort"), "transactions", "revenue"))


def new_merchants_in_delivery(purchases: DataFrame, delivery: DataFrame) -> DataFrame:
    """Non-NULL merchant ids of the delivery found nowhere in the history."""
    per_id = (delivery.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
              .agg(_rows().alias("transactions"), F.sum(cents("purchase_amount")).alias("_c")))
    # Distinct first: map-side partial aggregation collapses a hot id's rows.
    known = purchases.where(F.col("merchant_id").isNotNull()).select("merchant_id").distinct()
    return (per_id.join(known, "merchant_id", "left_anti")
            .select("merchant_id", "transactions", cents_to_money("_c").alias("revenue")))


def monthly_trend_combined(purchases: DataFrame, delivery: DataFrame) -> DataFrame:
    """Monthly rows, revenue and mean ticket over the history with the delivery appended."""
    history = combined_history(purchases, delivery)
    mi = month_index("_ts").alias("_mi")
    agg = (with_parsed_time(history).groupBy(mi)
           .agg(_rows().alias("transactions"), F.sum(cents("purchase_amount")).alias("_c"),
                F.count("purchase_amount").alias("_n")))
    return agg.select(month_sort_of_index("_mi").alias("month_sort"), "transactions", cents_to_money("_c").alias("revenue"),
                      mean_money("_c", "_n").alias("avg_ticket"))


# DuckDB statements of the delivery analyses, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"
_ALL = ", ".join(PURCHASE_COLUMNS)
_SAME = " AND ".join(f"h.{c} IS NOT DISTINCT FROM n.{c}" for c in PURCHASE_COLUMNS)

COMBINED_HISTORY_SQL = f"""
SELECT {_ALL} FROM purchases
UNION ALL
SELECT {_ALL} FROM new_purchases n
WHERE NOT EXISTS (SELECT 1 FROM purchases h WHERE {_SAME})"""

DEDUPE_PURCHASES_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM purchases GROUP BY ALL"""

LATE_ROWS_IN_DELIVERY_SQL = f"""
SELECT month_sort, count(*) AS transactions, sum({_CENTS}) / 100.0 AS revenue
FROM ({loaded_purchases_sql("new_purchases")})
WHERE purchase_date < TIMESTAMP '2018-03-01 00:00:00' GROUP BY month_sort"""

NEW_MERCHANTS_IN_DELIVERY_SQL = f"""
SELECT merchant_id, count(*) AS transactions, sum({_CENTS}) / 100.0 AS revenue
FROM new_purchases n
WHERE merchant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.merchant_id = n.merchant_id)
GROUP BY merchant_id"""

MONTHLY_TREND_COMBINED_SQL = f"""
WITH h AS ({COMBINED_HISTORY_SQL}),
p AS ({loaded_purchases_sql("h")})
SELECT month_sort, count(*) AS transactions, sum({_CENTS}) / 100.0 AS revenue,
       round(sum({_CENTS}) / count(purchase_amount)) / 100.0 AS avg_ticket
FROM p GROUP BY month_sort"""

APPEND_NEW_PURCHASES_SQL = COMBINED_HISTORY_SQL
