"""The business analyses.

Each takes ``facts`` (purchases from ``prepared_facts``: parsed time, calendar
columns, filled category) and, when it needs merchant names or places,
``registry`` (``registry_attributes``: the deduplicated registry, one row per
merchant id). Their results equal the same grouping over the row-level
``enrich_transactions``, but the plans differ: sales are first aggregated per
merchant id and the analysis keys, the registry is attached to those
aggregates, and the aggregation is finished by name or merchant city. The
join then sees one row per id and key instead of one per sale, and the hot
merchants are absorbed by map-side partial aggregation before any shuffle.
Analyses that need no registry column never join it. Windows only see
aggregated rows. Money is summed exactly in cents (``merchlens.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.calendar import month_index, month_label_of_index
from merchlens.functions.money import cents, cents_to_money, mean_money, percent
from merchlens.operators.ranking import top_k_dense
from merchlens.operators.shares import share_of_all, share_within_group
from merchlens.plans.prepare import ENRICHED_SQL, attach_registry
from merchlens.sources.schemas import UNKNOWN_CATEGORY


def _rows() -> F.Column:
    return F.count(F.lit(1))


def per_merchant(facts: DataFrame, keys: list[str | F.Column], registry: DataFrame,
                 columns: list[str]) -> DataFrame:
    """Rows ``_t``, exact cents ``_c`` and non-NULL amounts ``_n`` per merchant id and keys,
    with the registry ``columns`` attached."""
    agg = (facts.groupBy("merchant_id", *keys)
           .agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c"),
                F.count("purchase_amount").alias("_n")))
    return attach_registry(agg, registry, columns)


def _merchant(by_id: bool) -> list[str]:
    """The columns that tell merchants apart: the name alone, or the id with its name."""
    return ["merchant_id", "merchant_name"] if by_id else ["merchant_name"]


def top_merchants_by_month_city(facts: DataFrame, registry: DataFrame, k: int = 5,
                                by_id: bool = False) -> DataFrame:
    """Top ``k`` merchants by purchase total per month and purchase city, ties kept.

    Merchants are told apart by name, so ids that share a name merge; with
    ``by_id`` each id is a merchant of its own, and the id is a column before
    the name. Ties share a dense rank, so more than ``k`` can appear.
    """
    per_id = per_merchant(facts, [month_index("purchase_date").alias("_month"), "city_id"],
                          registry, ["merchant_name"])
    agg = (per_id.groupBy("_month", "city_id", *_merchant(by_id))
           .agg(F.sum("_c").alias("_cents"), F.sum("_t").alias("no_of_sales")))
    top = top_k_dense(agg, ["_month", "city_id"], "_cents", k)
    return top.select(month_label_of_index("_month").alias("month"), "city_id", *_merchant(by_id),
                      cents_to_money("_cents").alias("purchase_total"), "no_of_sales")


def avg_ticket_by_merchant_state(facts: DataFrame, registry: DataFrame,
                                 by_id: bool = False) -> DataFrame:
    """Mean purchase amount per merchant name (or id) and purchase state, no minimum count."""
    per_id = per_merchant(facts, ["state_id"], registry, ["merchant_name"])
    return (per_id.groupBy(*_merchant(by_id), "state_id")
            .agg(F.sum("_c").alias("_cents"), F.sum("_n").alias("_n"))
            .select(*_merchant(by_id), "state_id",
                    mean_money("_cents", "_n").alias("average_amount")))


def hour_label(hour: str | F.Column) -> F.Column:
    """Hour as text ``HH00``: 8 gives ``0800``; NULL stays NULL."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit("00"))


def peak_hours_by_category(facts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours with the highest purchase total per category, ties kept."""
    agg = (facts.groupBy("category", "hour")
           .agg(F.sum(cents("purchase_amount")).alias("_cents")))
    top = top_k_dense(agg, ["category"], "_cents", k)
    return top.select("category", hour_label("hour").alias("hour"))


def merchant_popularity(facts: DataFrame, registry: DataFrame, by_id: bool = False) -> DataFrame:
    """Purchases per merchant name (or id) and the merchant's own city; no cut-off."""
    per_id = per_merchant(facts, [], registry, ["merchant_name", "merchant_city_id"])
    return (per_id.groupBy(*_merchant(by_id), "merchant_city_id")
            .agg(F.sum("_t").alias("total_transactions")))


def city_summary(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct merchant names and purchases per merchant city, -1 and NULL kept."""
    per_id = per_merchant(facts, [], registry, ["merchant_name", "merchant_city_id"])
    return (per_id.groupBy("merchant_city_id")
            .agg(F.count_distinct("merchant_name").alias("total_merchants"),
                 F.sum("_t").alias("total_transactions")))


def city_category_mix(facts: DataFrame, registry: DataFrame,
                      mask_null_city: bool = True) -> DataFrame:
    """Purchases per merchant city and category with the category's share of the city.

    Combinations without purchases have no row. The NULL city's share is NULL
    unless ``mask_null_city`` is off.
    """
    per_id = per_merchant(facts, ["category"], registry, ["merchant_city_id"])
    counts = (per_id.groupBy("merchant_city_id", "category")
              .agg(F.sum("_t").alias("tx_count")))
    return share_within_group(counts, ["merchant_city_id"], "tx_count", "pct_of_city",
                              mask_null_group=mask_null_city)


def recommended_cities(facts: DataFrame, registry: DataFrame, drop_unknown: bool = False,
                       limit: int | None = None) -> DataFrame:
    """Cities for a new merchant: the merchant-city summary.

    By default every city is returned. ``drop_unknown`` removes city -1 and
    NULL, and ``limit`` keeps the cities with the most purchases.
    """
    out = city_summary(facts, registry)
    if drop_unknown:
        out = out.where(F.col("merchant_city_id").isNotNull()
                        & (F.col("merchant_city_id") != -1))
    if limit is not None:
        out = out.orderBy(F.col("total_transactions").desc(),
                          F.col("merchant_city_id").asc_nulls_first()).limit(limit)
    return out


def _count_sum_mean(df: DataFrame, keys: list[str | F.Column],
                    out_keys: list[str | F.Column] | None = None) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(_rows().alias("transactions"),
                 F.sum(cents("purchase_amount")).alias("_cents"),
                 F.count("purchase_amount").alias("_n"))
            .select(*(out_keys or keys), "transactions",
                    cents_to_money("_cents").alias("total_revenue"),
                    mean_money("_cents", "_n").alias("avg_ticket")))


def category_revenue(facts: DataFrame, exclude: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Purchases, revenue and mean ticket per category, without ``exclude``."""
    return _count_sum_mean(facts.where(F.col("category") != F.lit(exclude)), ["category"])


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Purchases, revenue and mean ticket per month label; NULL time is one row."""
    return _count_sum_mean(facts, [month_index("purchase_date").alias("_month")],
                           [month_label_of_index("_month").alias("month")])


def hourly_distribution(facts: DataFrame) -> DataFrame:
    """Purchases and revenue per hour with the hour's share of all purchases (rows).

    The share's denominator is a window sum over the 25 aggregated hours.
    """
    agg = (facts.groupBy("hour")
           .agg(_rows().alias("transactions"), F.sum(cents("purchase_amount")).alias("_cents")))
    return share_of_all(agg, "transactions", "pct_of_total").select(
        "hour", "transactions", cents_to_money("_cents").alias("total_revenue"), "pct_of_total")


def category_share_by_state(facts: DataFrame) -> DataFrame:
    """Each category's share of purchases and of revenue in every purchase state.

    One aggregate per (state, category); the state totals are window sums over
    those aggregated rows.
    """
    agg = (facts.groupBy("state_id", "category")
           .agg(_rows().alias("transactions"), F.sum(cents("purchase_amount")).alias("_c")))
    by_state = Window.partitionBy("state_id")
    return agg.select(
        "state_id", "category", "transactions", cents_to_money("_c").alias("revenue"),
        percent(F.col("transactions"), F.sum("transactions").over(by_state)).alias("pct_of_rows"),
        percent(F.col("_c"), F.sum("_c").over(by_state)).alias("pct_of_revenue"))


# DuckDB statements of the analyses above, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"

TOP_MERCHANTS_BY_MONTH_CITY_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
g AS (SELECT month, city_id, merchant_name, sum({_CENTS}) AS c, count(*) AS no_of_sales
      FROM e GROUP BY month, city_id, merchant_name),
r AS (SELECT *, dense_rank() OVER (PARTITION BY month, city_id ORDER BY c DESC NULLS LAST) AS rk
      FROM g)
SELECT month, city_id, merchant_name, c / 100.0 AS purchase_total, no_of_sales
FROM r WHERE rk <= 5"""

AVG_TICKET_BY_MERCHANT_STATE_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT merchant_name, state_id,
       round(sum({_CENTS}) / count(purchase_amount)) / 100.0 AS average_amount
FROM e GROUP BY merchant_name, state_id"""

PEAK_HOURS_BY_CATEGORY_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
g AS (SELECT category, hour, sum({_CENTS}) AS c FROM e GROUP BY category, hour),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY c DESC NULLS LAST) AS rk FROM g)
SELECT category, lpad(CAST(hour AS VARCHAR), 2, '0') || '00' AS hour FROM r WHERE rk <= 3"""

MERCHANT_POPULARITY_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT merchant_name, merchant_city_id, count(*) AS total_transactions
FROM e GROUP BY merchant_name, merchant_city_id"""

CITY_SUMMARY_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT merchant_city_id, count(DISTINCT merchant_name) AS total_merchants,
       count(*) AS total_transactions
FROM e GROUP BY merchant_city_id"""

RECOMMENDED_CITIES_SQL = CITY_SUMMARY_SQL

CITY_CATEGORY_MIX_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
g AS (SELECT merchant_city_id, category, count(*) AS tx_count FROM e
      GROUP BY merchant_city_id, category),
t AS (SELECT merchant_city_id, count(*) AS city_total FROM e GROUP BY merchant_city_id)
SELECT g.merchant_city_id, g.category, g.tx_count,
       round(g.tx_count * 10000.0 / t.city_total) / 100.0 AS pct_of_city
FROM g LEFT JOIN t ON g.merchant_city_id = t.merchant_city_id"""

CATEGORY_REVENUE_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT category, count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_revenue,
       round(sum({_CENTS}) / count(purchase_amount)) / 100.0 AS avg_ticket
FROM e WHERE category <> 'Unknown category' GROUP BY category"""

MONTHLY_TREND_SQL = f"""
WITH e AS ({ENRICHED_SQL})
SELECT month, count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_revenue,
       round(sum({_CENTS}) / count(purchase_amount)) / 100.0 AS avg_ticket
FROM e GROUP BY month"""

HOURLY_DISTRIBUTION_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
g AS (SELECT hour, count(*) AS transactions, sum({_CENTS}) AS c FROM e GROUP BY hour)
SELECT hour, transactions, c / 100.0 AS total_revenue,
       round(transactions * 10000.0 / sum(transactions) OVER ()) / 100.0 AS pct_of_total
FROM g"""


CATEGORY_SHARE_BY_STATE_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
g AS (SELECT state_id, category, count(*) AS transactions, sum({_CENTS}) AS c
      FROM e GROUP BY state_id, category)
SELECT state_id, category, transactions, c / 100.0 AS revenue,
       round(transactions * 10000.0 / sum(transactions) OVER (PARTITION BY state_id)) / 100.0
         AS pct_of_rows,
       CASE WHEN sum(c) OVER (PARTITION BY state_id) <> 0
            THEN round(c * 10000.0 / sum(c) OVER (PARTITION BY state_id)) / 100.0 END
         AS pct_of_revenue
FROM g"""
