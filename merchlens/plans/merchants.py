"""Merchant-level analyses: registry checks, scorecards, revenue by merchant id.

Purchases are aggregated per merchant id (and month where needed) before they
meet the registry, so every join sees one row per id instead of one per sale,
and hot merchants are absorbed by map-side partial aggregation.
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
from merchlens.functions.risk import INSTALLMENTS_ERROR_CODE, profit_factor_exact
from merchlens.operators.ranking import global_row_number, top_k_dense
from merchlens.operators.setops import key_difference, unmatched_rows
from merchlens.plans.installments import PROFIT_SQL
from merchlens.plans.prepare import DEDUPED_MERCHANTS_SQL, ENRICHED_SQL, LOADED_PURCHASES_SQL
from merchlens.plans.prepare import attach_registry
from merchlens.plans.prepare import dedupe_merchants as _dedupe


def _rows() -> Column:
    return F.count(F.lit(1))


def _money(c: str) -> Column:
    return cents_to_money(F.col(c))


def orphan_merchant_ids(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Purchase merchant ids with no registry record (NULL is one), with their trade."""
    per_id = (purchases.groupBy("merchant_id")
              .agg(_rows().alias("transactions"), F.sum(cents("purchase_amount")).alias("_c")))
    return (unmatched_rows(per_id, merchants, "merchant_id")
            .select("merchant_id", "transactions", _money("_c").alias("total_amount")))


def unregistered_merchant_ids(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct purchase merchant ids absent from the registry; NULL is one of them."""
    return key_difference(purchases, merchants, "merchant_id")


def idle_merchants(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Registry ids never seen in a purchase, with their number of records."""
    per_id = merchants.groupBy("merchant_id").agg(_rows().alias("records"))
    return unmatched_rows(per_id, purchases, "merchant_id").select("merchant_id", "records")


def merchant_name_conflicts(merchants: DataFrame) -> DataFrame:
    """Exact names held by two or more merchant ids after deduplication."""
    return (_dedupe(merchants).where(F.col("merchant_name").isNotNull())
            .groupBy("merchant_name").agg(_rows().alias("ids"))
            .where(F.col("ids") >= 2))


def per_merchant_installments(purchases: DataFrame) -> DataFrame:
    """Per (merchant_id, installments): rows, exact cents, non-NULL amounts, time span.

    The first aggregation of every per-merchant trade and profit figure.
    """
    return (with_parsed_time(purchases).groupBy("merchant_id", "installments")
            .agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c"),
                 F.count("purchase_amount").alias("_n"),
                 F.min("_ts").alias("_first"), F.max("_ts").alias("_last")))


def with_profit(per_n: DataFrame) -> DataFrame:
    """Per-count rows with the exact expected profit ``_profit`` of their cents ``_c``.

    The exact model is evaluated once for each usual installment count and the
    factors are joined; only rows with other counts evaluate it themselves. The
    profit is NULL for a NULL count and the error code.
    """
    usual = (per_n.sparkSession.range(-1, 49).select(F.col("id").cast("int").alias("installments"))
             .withColumn("_factor", profit_factor_exact("installments")))
    n = F.col("installments")
    valid = n.isNotNull() & (n != F.lit(INSTALLMENTS_ERROR_CODE))
    factor = F.coalesce("_factor", profit_factor_exact(n))
    return (per_n.join(F.broadcast(usual), "installments", "left")
            .withColumn("_profit", F.when(valid, F.col("_c").cast("decimal(20,0)") * factor / F.lit(100)))
            .drop("_factor"))


def _per_merchant_trade(purchases: DataFrame) -> DataFrame:
    """One row per merchant id with trade, ticket, installment use, profit and span."""
    per_n = with_profit(per_merchant_installments(purchases))
    return (per_n.groupBy("merchant_id")
            .agg(F.sum("_t").alias("transactions"), F.sum("_c").alias("_c"),
                 F.sum("_n").alias("_n"),
                 F.sum(F.when(F.col("installments").between(2, 12), F.col("_t"))
                       .otherwise(F.lit(0))).alias("installment_rows"),
                 F.sum("_profit").alias("_profit"),
                 F.min("_first").alias("first_purchase"),
                 F.max("_last").alias("last_purchase")))


def merchant_scorecard(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """One line per deduplicated registry merchant, including those without trade."""
    trade = _per_merchant_trade(purchases.where(F.col("merchant_id").isNotNull()))
    kept = _dedupe(merchants).select("merchant_id", "merchant_name",
                                     F.col("most_recent_sales_range").alias("sales_range"))
    j = kept.join(trade, "merchant_id", "left")
    return j.select(
        "merchant_id", "merchant_name", "sales_range",
        F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
        _money("_c").alias("revenue"),
        mean_money("_c", "_n").alias("avg_ticket"),
        F.coalesce(F.col("installment_rows"), F.lit(0)).alias("installment_rows"),
        F.round("_profit", 2).cast("double").alias("expected_profit"),
        "first_purchase", "last_purchase",
    )


def _monthly(purchases: DataFrame) -> DataFrame:
    """Per (merchant_id, month): rows and exact cents; NULL id or time left out.

    Grouped on the integer ``_mi`` month index; ``month_sort`` is formatted
    from it after aggregation.
    """
    return (with_parsed_time(purchases.where(F.col("merchant_id").isNotNull()))
            .select("merchant_id", month_index("_ts").alias("_mi"),
                    cents("purchase_amount").alias("_cents"))
            .groupBy("merchant_id", "_mi")
            .agg(_rows().alias("transactions"), F.sum("_cents").alias("_c"), present("_mi"))
            .where(F.col("_present").isNotNull()).drop("_present")
            .withColumn("month_sort", month_sort_of_index("_mi")))


def merchant_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue of each merchant id in each month."""
    return _monthly(purchases).select("merchant_id", "month_sort", "transactions",
                                      _money("_c").alias("revenue"))


def merchant_revenue_growth(purchases: DataFrame) -> DataFrame:
    """Month-over-month revenue change per merchant id, against the previous calendar month.

    The window runs over aggregated months of one merchant, never over its sales.
    """
    m = _monthly(purchases)
    w = Window.partitionBy("merchant_id").orderBy("_mi")
    prev_c = F.when(F.lag("_mi").over(w) == F.col("_mi") - 1, F.lag("_c").over(w))
    m = m.withColumn("_pc", prev_c)
    return m.select("merchant_id", "month_sort", _money("_c").alias("revenue"),
                    _money("_pc").alias("prev_revenue"),
                    percent(F.col("_c") - F.col("_pc"), F.col("_pc")).alias("growth_pct"))


def merchant_running_revenue(purchases: DataFrame) -> DataFrame:
    """Cumulative purchases and revenue of each merchant id through each month it trades."""
    w = (Window.partitionBy("merchant_id").orderBy("_mi")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _monthly(purchases).select(
        "merchant_id", "month_sort",
        F.sum("transactions").over(w).alias("cum_transactions"),
        cents_to_money(F.sum("_c").over(w)).alias("cum_revenue"))


def merchant_revenue_deciles(purchases: DataFrame) -> DataFrame:
    """Revenue decile of every trading merchant id, 1 for the top tenth.

    Ids are ordered by exact revenue, highest first, then by id; the position
    comes from ``global_row_number``, which never gathers all ids in one task.
    """
    per_id = (purchases.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
              .agg(F.coalesce(F.sum(cents("purchase_amount")), F.lit(0)).alias("_c")))
    numbered = global_row_number(per_id, [F.col("_c").desc(), F.col("merchant_id").asc()], "_r")
    total = numbered.count()
    return numbered.select("merchant_id", _money("_c").alias("revenue"),
                           (F.floor(F.lit(10) * (F.col("_r") - 1) / F.lit(total)) + 1)
                           .cast("int").alias("decile"))


def top_merchants_by_state_category(facts: DataFrame, registry: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` merchant ids by revenue per purchase state and category, ties kept.

    Revenue is aggregated per id before the registry names are attached.
    """
    agg = (facts.where(F.col("merchant_id").isNotNull())
           .groupBy("state_id", "category", "merchant_id")
           .agg(F.sum(cents("purchase_amount")).alias("_c")))
    top = top_k_dense(agg, ["state_id", "category"], "_c", k)
    named = attach_registry(top, registry, ["merchant_name"])
    return named.select("state_id", "category", "merchant_id", "merchant_name",
                        _money("_c").alias("revenue"))


def expected_profit_by_merchant(facts: DataFrame) -> DataFrame:
    """Revenue, expected profit and margin per merchant id over sales with a valid
    installment count (neither NULL nor the error code)."""
    n = F.col("installments")
    valid = facts.where(F.col("merchant_id").isNotNull() & n.isNotNull()
                           & (n != F.lit(INSTALLMENTS_ERROR_CODE)))
    per_n = with_profit(per_merchant_installments(valid))
    agg = (per_n.groupBy("merchant_id")
           .agg(F.sum("_t").alias("transactions"), F.sum("_c").alias("_c"),
                F.sum("_profit").alias("_p")))
    revenue = F.col("_c").cast("decimal(20,0)") / F.lit(100)
    return agg.select(
        "merchant_id", "transactions", _money("_c").alias("revenue"),
        F.round("_p", 2).cast("double").alias("expected_profit"),
        F.round(F.try_divide(F.col("_p") * F.lit(100), F.when(F.col("_c") != 0, revenue)), 2)
        .cast("double").alias("margin_pct"))


def refunds_by_merchant(purchases: DataFrame) -> DataFrame:
    """Refund rows and total against gross positive sales, per merchant id with a refund."""
    a = F.col("purchase_amount")
    agg = (purchases.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
           .agg(F.count_if(a < 0).alias("refund_rows"),
                F.sum(F.when(a < 0, cents(a))).alias("_r"),
                F.coalesce(F.sum(F.when(a > 0, cents(a))), F.lit(0)).alias("_g")))
    return (agg.where(F.col("refund_rows") > 0)
            .select("merchant_id", "refund_rows", _money("_r").alias("refund_total"),
                    _money("_g").alias("gross_sales"),
                    percent(-F.col("_r"), F.col("_g")).alias("refund_pct")))


def dormant_merchants(purchases: DataFrame, merchants: DataFrame,
                      cutoff: str = "2018-01-01 00:00:00") -> DataFrame:
    """Deduplicated registry merchants with no parsed purchase time at or after ``cutoff``."""
    last = (purchases.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id")
            .agg(F.max(parse_wall_clock("purchase_date")).alias("last_purchase")))
    kept = _dedupe(merchants).select("merchant_id", "merchant_name")
    j = kept.join(last, "merchant_id", "left")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    return (j.where(F.col("last_purchase").isNull() | (F.col("last_purchase") < limit))
            .select("merchant_id", "merchant_name", "last_purchase"))


def merchant_group_revenue(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Trade per merchant group over purchases matched to a registry record."""
    per_id = (purchases.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
              .agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c")))
    groups = _dedupe(merchants).select("merchant_id", "merchant_group_id")
    return (per_id.join(groups, "merchant_id", "inner").groupBy("merchant_group_id")
            .agg(_rows().alias("merchants"), F.sum("_t").alias("transactions"),
                 cents_to_money(F.sum("_c")).alias("revenue")))


def category_code_mismatch(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchant ids whose purchases carry a category code other than their record's."""
    per_code = (purchases.where(F.col("merchant_id").isNotNull())
                .groupBy("merchant_id", "merchant_category_id").agg(_rows().alias("_t")))
    codes = _dedupe(merchants).select("merchant_id",
                                      F.col("merchant_category_id").alias("registry_code"))
    j = per_code.join(codes, "merchant_id", "inner")
    return (j.groupBy("merchant_id", "registry_code")
            .agg(F.sum("_t").alias("transactions"),
                 F.sum(F.when(~F.col("merchant_category_id").eqNullSafe(F.col("registry_code")),
                              F.col("_t")).otherwise(F.lit(0))).alias("mismatched"))
            .where(F.col("mismatched") > 0))


def sales_range_vs_revenue(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchants, trading merchants and revenue per registry sales band."""
    per_id = (purchases.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
              .agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c")))
    kept = _dedupe(merchants).select("merchant_id",
                                     F.col("most_recent_sales_range").alias("sales_range"))
    j = kept.join(per_id, "merchant_id", "left")
    agg = (j.groupBy("sales_range")
           .agg(_rows().alias("merchants"), F.count_if(F.col("_t") > 0).alias("trading"),
                F.sum(F.coalesce(F.col("_c"), F.lit(0))).alias("_rc")))
    return agg.select("sales_range", "merchants", "trading", _money("_rc").alias("revenue"),
                      mean_money("_rc", "merchants").alias("revenue_per_merchant"))


def city_merchant_concentration(purchases: DataFrame) -> DataFrame:
    """Distinct merchants, rows, top merchant share and HHI per purchase city."""
    per = (purchases.where(F.col("merchant_id").isNotNull())
           .groupBy("city_id", "merchant_id").agg(_rows().alias("_t")))
    agg = per.groupBy("city_id").agg(_rows().alias("merchants"),
                                     F.sum("_t").alias("transactions"),
                                     F.max("_t").alias("_top"),
                                     F.sum(F.col("_t").cast("double") ** 2).alias("_sq"))
    t = F.col("transactions").cast("double")
    return agg.select("city_id", "merchants", "transactions",
                      (F.col("_top") / t).alias("top_share"),
                      (F.col("_sq") / (t * t)).alias("hhi"))


def merchant_cohorts(purchases: DataFrame) -> DataFrame:
    """Active merchants and revenue per first-trading-month cohort and later month."""
    m = _monthly(purchases)
    w = Window.partitionBy("merchant_id")
    with_cohort = m.withColumn("_cohort", F.min("_mi").over(w))
    return (with_cohort.groupBy("_cohort", "_mi")
            .agg(_rows().alias("active"), cents_to_money(F.sum("_c")).alias("revenue"))
            .select(month_sort_of_index("_cohort").alias("cohort"),
                    month_sort_of_index("_mi").alias("month"), "active", "revenue"))


# DuckDB statements of the merchant analyses, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"

ORPHAN_MERCHANT_IDS_SQL = f"""
SELECT merchant_id, count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_amount
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id IS NOT DISTINCT FROM p.merchant_id)
GROUP BY merchant_id"""

IDLE_MERCHANTS_SQL = """
SELECT merchant_id, count(*) AS records FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.merchant_id IS NOT DISTINCT FROM m.merchant_id)
GROUP BY merchant_id"""

MERCHANT_NAME_CONFLICTS_SQL = f"""
SELECT merchant_name, count(*) AS ids FROM ({DEDUPED_MERCHANTS_SQL})
WHERE merchant_name IS NOT NULL GROUP BY merchant_name HAVING count(*) >= 2"""

MERCHANT_SCORECARD_SQL = f"""
WITH p AS ({LOADED_PURCHASES_SQL}),
t AS (SELECT merchant_id, count(*) AS transactions, sum({_CENTS}) AS c,
             count(purchase_amount) AS n,
             count(*) FILTER (WHERE installments BETWEEN 2 AND 12) AS installment_rows,
             sum(CASE WHEN installments <> 999 THEN {PROFIT_SQL} END) AS profit,
             min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
      FROM p WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT d.merchant_id, d.merchant_name, d.most_recent_sales_range AS sales_range,
       coalesce(t.transactions, 0) AS transactions, t.c / 100.0 AS revenue,
       round(t.c / t.n) / 100.0 AS avg_ticket,
       coalesce(t.installment_rows, 0) AS installment_rows,
       CAST(round(t.profit, 2) AS DOUBLE) AS expected_profit, t.first_purchase, t.last_purchase
FROM ({DEDUPED_MERCHANTS_SQL}) d LEFT JOIN t ON d.merchant_id = t.merchant_id"""

_MONTHLY_SQL = f"""
SELECT merchant_id, month_sort, count(*) AS transactions, sum({_CENTS}) AS c
FROM ({LOADED_PURCHASES_SQL})
WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY merchant_id, month_sort"""

MERCHANT_MONTHLY_REVENUE_SQL = f"""
SELECT merchant_id, month_sort, transactions, c / 100.0 AS revenue FROM ({_MONTHLY_SQL})"""

MERCHANT_REVENUE_GROWTH_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT a.merchant_id, a.month_sort, a.c / 100.0 AS revenue, b.c / 100.0 AS prev_revenue,
       CASE WHEN b.c <> 0 THEN round((a.c - b.c) * 10000.0 / b.c) / 100.0 END AS growth_pct
FROM m a LEFT JOIN m b ON a.merchant_id = b.merchant_id
 AND strftime(CAST(a.month_sort || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = b.month_sort"""

MERCHANT_RUNNING_REVENUE_SQL = f"""
SELECT merchant_id, month_sort,
       sum(transactions) OVER w AS cum_transactions, sum(c) OVER w / 100.0 AS cum_revenue
FROM ({_MONTHLY_SQL})
WINDOW w AS (PARTITION BY merchant_id ORDER BY month_sort
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

MERCHANT_REVENUE_DECILES_SQL = f"""
WITH r AS (SELECT merchant_id, coalesce(sum({_CENTS}), 0) AS c FROM purchases
           WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT merchant_id, c / 100.0 AS revenue,
       CAST(floor(10 * (row_number() OVER (ORDER BY c DESC, merchant_id) - 1)
                  / count(*) OVER ()) + 1 AS INTEGER) AS decile
FROM r"""

TOP_MERCHANTS_BY_STATE_CATEGORY_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
g AS (SELECT state_id, category, merchant_id, merchant_name, sum({_CENTS}) AS c
      FROM e WHERE merchant_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY state_id, category ORDER BY c DESC NULLS LAST)
        AS rk FROM g)
SELECT state_id, category, merchant_id, merchant_name, c / 100.0 AS revenue FROM r WHERE rk <= 3"""

EXPECTED_PROFIT_BY_MERCHANT_SQL = f"""
WITH s AS (SELECT merchant_id, purchase_amount, {PROFIT_SQL} AS profit
           FROM purchases WHERE installments <> 999 AND merchant_id IS NOT NULL)
SELECT merchant_id, count(*) AS transactions, sum({_CENTS}) / 100.0 AS revenue,
       CAST(round(sum(profit), 2) AS DOUBLE) AS expected_profit,
       CAST(round(CASE WHEN sum({_CENTS}) <> 0
                       THEN 100 * sum(profit) / (sum({_CENTS}) / 100.0) END, 2) AS DOUBLE)
         AS margin_pct
FROM s GROUP BY merchant_id"""

REFUNDS_BY_MERCHANT_SQL = f"""
WITH g AS (SELECT merchant_id, count(*) FILTER (WHERE purchase_amount < 0) AS refund_rows,
             sum({_CENTS}) FILTER (WHERE purchase_amount < 0) AS r,
             coalesce(sum({_CENTS}) FILTER (WHERE purchase_amount > 0), 0) AS g
           FROM purchases WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT merchant_id, refund_rows, r / 100.0 AS refund_total, g / 100.0 AS gross_sales,
       CASE WHEN g <> 0 THEN round(-r * 10000.0 / g) / 100.0 END AS refund_pct
FROM g WHERE refund_rows > 0"""

DORMANT_MERCHANTS_SQL = f"""
WITH l AS (SELECT merchant_id, max(purchase_date) AS last_purchase
           FROM ({LOADED_PURCHASES_SQL}) WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT d.merchant_id, d.merchant_name, l.last_purchase
FROM ({DEDUPED_MERCHANTS_SQL}) d LEFT JOIN l ON d.merchant_id = l.merchant_id
WHERE l.last_purchase IS NULL OR l.last_purchase < TIMESTAMP '2018-01-01 00:00:00'"""

MERCHANT_GROUP_REVENUE_SQL = f"""
SELECT d.merchant_group_id, count(DISTINCT p.merchant_id) AS merchants, count(*) AS transactions,
       sum(CAST(round(p.purchase_amount * 100) AS BIGINT)) / 100.0 AS revenue
FROM purchases p JOIN ({DEDUPED_MERCHANTS_SQL}) d ON p.merchant_id = d.merchant_id
GROUP BY d.merchant_group_id"""

CATEGORY_CODE_MISMATCH_SQL = f"""
SELECT p.merchant_id, d.merchant_category_id AS registry_code, count(*) AS transactions,
       count(*) FILTER (WHERE p.merchant_category_id IS DISTINCT FROM d.merchant_category_id)
         AS mismatched
FROM purchases p JOIN ({DEDUPED_MERCHANTS_SQL}) d ON p.merchant_id = d.merchant_id
GROUP BY p.merchant_id, d.merchant_category_id HAVING mismatched > 0"""

SALES_RANGE_VS_REVENUE_SQL = f"""
WITH t AS (SELECT merchant_id, count(*) AS n, sum({_CENTS}) AS c FROM purchases
           WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT d.most_recent_sales_range AS sales_range, count(*) AS merchants,
       count(*) FILTER (WHERE t.n > 0) AS trading,
       sum(coalesce(t.c, 0)) / 100.0 AS revenue,
       round(sum(coalesce(t.c, 0)) / count(*)) / 100.0 AS revenue_per_merchant
FROM ({DEDUPED_MERCHANTS_SQL}) d LEFT JOIN t ON d.merchant_id = t.merchant_id
GROUP BY d.most_recent_sales_range"""

CITY_MERCHANT_CONCENTRATION_SQL = """
WITH c AS (SELECT city_id, merchant_id, count(*) AS t FROM purchases
           WHERE merchant_id IS NOT NULL GROUP BY city_id, merchant_id)
SELECT city_id, count(*) AS merchants, sum(t) AS transactions,
       max(t) / sum(t) AS top_share, sum(t * t) / (sum(t) * sum(t)) AS hhi
FROM c GROUP BY city_id"""

MERCHANT_COHORTS_SQL = f"""
WITH m AS ({_MONTHLY_SQL}),
f AS (SELECT merchant_id, min(month_sort) AS cohort FROM m GROUP BY merchant_id)
SELECT f.cohort, m.month_sort AS month, count(*) AS active, sum(m.c) / 100.0 AS revenue
FROM m JOIN f ON m.merchant_id = f.merchant_id GROUP BY f.cohort, m.month_sort"""

UNREGISTERED_MERCHANT_IDS_SQL = """
SELECT merchant_id FROM purchases EXCEPT SELECT merchant_id FROM merchants"""
