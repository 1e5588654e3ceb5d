"""Time, place and category breakdowns of raw purchases: rollups, cubes, pivots.

Subtotals are computed by aggregating at the finest level first and rolling up
that small aggregate, so the grouping-set expansion multiplies aggregated rows,
never raw sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.calendar import (
    month_index,
    month_sort_of_index,
    parse_wall_clock,
    present,
    with_parsed_time,
)
from merchlens.functions.money import cents, cents_to_money, mean_money, percent
from merchlens.plans.prepare import ENRICHED_SQL, LOADED_PURCHASES_SQL, attach_registry


def _rows() -> Column:
    return F.count(F.lit(1))


def revenue_rollup_state_city_month(purchases: DataFrame) -> DataFrame:
    """Rows and revenue per (state, city, month) with subtotals per city, state and overall.

    ``level`` is 3 for the finest rows down to 0 for the grand total; keys
    rolled up at a level are NULL, so a NULL month at level 3 means NULL time.
    """
    fine = (with_parsed_time(purchases)
            .groupBy("state_id", "city_id", month_index("_ts").alias("_mi"))
            .agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c"))
            .select("state_id", "city_id", month_sort_of_index("_mi").alias("month_sort"),
                    "_t", "_c"))
    rolled = (fine.rollup("state_id", "city_id", "month_sort")
              .agg(F.grouping_id().alias("_gid"), F.sum("_t").alias("transactions"),
                   F.sum("_c").alias("_c")))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(level.alias("level"), "state_id", "city_id", "month_sort",
                         "transactions", cents_to_money("_c").alias("revenue"))


def state_category_cube(purchases: DataFrame) -> DataFrame:
    """Rows and revenue for every (state, category), each state, each category and overall."""
    fine = (purchases.groupBy("state_id", "category")
            .agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c")))
    cubed = (fine.cube("state_id", "category")
             .agg(F.grouping("state_id").alias("_gs"), F.grouping("category").alias("_gc"),
                  F.sum("_t").alias("transactions"), F.sum("_c").alias("_c")))
    return cubed.select("state_id", "category",
                        (F.col("_gs") == 1).alias("all_states"),
                        (F.col("_gc") == 1).alias("all_categories"),
                        "transactions", cents_to_money("_c").alias("revenue"))


# Raw category values that get their own column, with the column names.
PIVOT_CATEGORIES = [("A", "rev_a"), ("B", "rev_b"), ("C", "rev_c")]


def category_hour_pivot(purchases: DataFrame) -> DataFrame:
    """Revenue per hour with one column per category; NULL category in ``rev_unknown``.

    Conditional sums in one aggregate, which is what a pivot compiles to, and
    which can also hold the NULL category.
    """
    c = F.col("category")
    amount = cents("purchase_amount")
    sums = [F.sum(F.when(c == F.lit(v), amount)).alias(name) for v, name in PIVOT_CATEGORIES]
    sums.append(F.sum(F.when(c.isNull(), amount)).alias("rev_unknown"))
    agg = (purchases.groupBy(F.hour(parse_wall_clock("purchase_date")).alias("hour"))
           .agg(*sums))
    names = [n for _, n in PIVOT_CATEGORIES] + ["rev_unknown"]
    return agg.select("hour", *[cents_to_money(n).alias(n) for n in names])


def installment_mix_by_city(purchases: DataFrame) -> DataFrame:
    """Share of purchases with a known installment count paid in 2 to 12 installments."""
    n = F.col("installments")
    agg = (purchases.groupBy("city_id")
           .agg(_rows().alias("transactions"),
                F.count_if(n.isNotNull() & (n != 999)).alias("known"),
                F.count_if(n.between(2, 12)).alias("installment_rows")))
    return agg.withColumn("installment_pct", percent(F.col("installment_rows"), F.col("known")))


def cross_city_purchases(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """How often merchants of each city sell to purchases made in another city.

    Rows are counted per (merchant id, purchase city) before the merchant's
    city is attached from the registry.
    """
    per_id = (facts.where(F.col("city_id").isNotNull() & (F.col("city_id") != -1))
              .groupBy("merchant_id", "city_id").agg(_rows().alias("_t")))
    placed = attach_registry(per_id, registry, ["merchant_city_id"])
    known = F.col("merchant_city_id").isNotNull() & (F.col("merchant_city_id") != -1)
    agg = (placed.where(known).groupBy("merchant_city_id")
           .agg(F.sum("_t").alias("transactions"),
                F.sum(F.when(F.col("city_id") != F.col("merchant_city_id"), F.col("_t"))
                      .otherwise(F.lit(0))).alias("away_rows")))
    return agg.withColumn("away_pct", percent(F.col("away_rows"), F.col("transactions")))


def daily_revenue_moving_average(purchases: DataFrame) -> DataFrame:
    """Daily rows and revenue with the trailing seven-day mean, empty days included.

    The calendar spans the first to the last parsed day, so the window sees one
    row per day (bounded by the span in days, not by the data volume) and a
    seven-row frame is exactly seven days.
    """
    day = F.to_date(parse_wall_clock("purchase_date"))
    daily = (purchases.select(day.alias("day"), cents("purchase_amount").alias("_cents"))
             .groupBy("day").agg(_rows().alias("_t"), F.sum("_cents").alias("_c"), present("day"))
             .where(F.col("_present").isNotNull()).drop("_present"))
    span = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    full = (calendar.join(daily, "day", "left")
            .select("day", F.coalesce("_t", F.lit(0)).alias("transactions"),
                    F.coalesce("_c", F.lit(0)).alias("_c")))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return full.select("day", "transactions", cents_to_money("_c").alias("revenue"),
                       mean_money(F.sum("_c").over(w), F.count(F.lit(1)).over(w))
                       .alias("avg_7d"))


def weekday_hour_heatmap(purchases: DataFrame) -> DataFrame:
    """Rows and revenue per weekday (1 Monday to 7 Sunday) and hour of the wall-clock time."""
    ts = F.col("_ts")
    return (with_parsed_time(purchases)
            .select((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"),
                    cents("purchase_amount").alias("_cents"))
            .groupBy("weekday", "hour")
            .agg(_rows().alias("transactions"), cents_to_money(F.sum("_cents")).alias("revenue"),
                 present("weekday"))
            .where(F.col("_present").isNotNull()).drop("_present"))


# DuckDB statements of the breakdowns, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"

REVENUE_ROLLUP_STATE_CITY_MONTH_SQL = f"""
SELECT CAST(3 - (grouping(state_id) + grouping(city_id) + grouping(month_sort)) AS INTEGER) AS level,
       state_id, city_id, month_sort, count(*) AS transactions, sum({_CENTS}) / 100.0 AS revenue
FROM ({LOADED_PURCHASES_SQL}) GROUP BY ROLLUP (state_id, city_id, month_sort)"""

STATE_CATEGORY_CUBE_SQL = f"""
SELECT state_id, category, grouping(state_id) = 1 AS all_states,
       grouping(category) = 1 AS all_categories, count(*) AS transactions,
       sum({_CENTS}) / 100.0 AS revenue
FROM purchases GROUP BY CUBE (state_id, category)"""

CATEGORY_HOUR_PIVOT_SQL = f"""
SELECT hour,
       sum({_CENTS}) FILTER (WHERE category = 'A') / 100.0 AS rev_a,
       sum({_CENTS}) FILTER (WHERE category = 'B') / 100.0 AS rev_b,
       sum({_CENTS}) FILTER (WHERE category = 'C') / 100.0 AS rev_c,
       sum({_CENTS}) FILTER (WHERE category IS NULL) / 100.0 AS rev_unknown
FROM ({LOADED_PURCHASES_SQL}) GROUP BY hour"""

INSTALLMENT_MIX_BY_CITY_SQL = """
SELECT city_id, count(*) AS transactions,
       count(*) FILTER (WHERE installments IS NOT NULL AND installments <> 999) AS known,
       count(*) FILTER (WHERE installments BETWEEN 2 AND 12) AS installment_rows,
       CASE WHEN count(*) FILTER (WHERE installments IS NOT NULL AND installments <> 999) > 0
            THEN round(count(*) FILTER (WHERE installments BETWEEN 2 AND 12) * 10000.0
                       / count(*) FILTER (WHERE installments IS NOT NULL AND installments <> 999))
                 / 100.0 END AS installment_pct
FROM purchases GROUP BY city_id"""

CROSS_CITY_PURCHASES_SQL = f"""
SELECT merchant_city_id, count(*) AS transactions,
       count(*) FILTER (WHERE city_id <> merchant_city_id) AS away_rows,
       round(count(*) FILTER (WHERE city_id <> merchant_city_id) * 10000.0 / count(*)) / 100.0
         AS away_pct
FROM ({ENRICHED_SQL})
WHERE merchant_city_id IS NOT NULL AND merchant_city_id <> -1 AND city_id IS NOT NULL
  AND city_id <> -1
GROUP BY merchant_city_id"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT CAST(purchase_date AS DATE) AS day, count(*) AS t, sum({_CENTS}) AS c
           FROM ({LOADED_PURCHASES_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d),
f AS (SELECT cal.day, coalesce(d.t, 0) AS transactions, coalesce(d.c, 0) AS c
      FROM cal LEFT JOIN d ON cal.day = d.day)
SELECT day, transactions, c / 100.0 AS revenue,
       round(sum(c) OVER w / count(*) OVER w) / 100.0 AS avg_7d
FROM f WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT CAST(isodow(purchase_date) AS INTEGER) AS weekday, hour, count(*) AS transactions,
       sum({_CENTS}) / 100.0 AS revenue
FROM ({LOADED_PURCHASES_SQL}) WHERE purchase_date IS NOT NULL GROUP BY 1, 2"""
