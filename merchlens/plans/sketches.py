"""Cheap estimates, samples and exact percentiles of raw purchases.

The estimates use mergeable sketches that Spark aggregates partially on every
partition (HyperLogLog for distinct counts, Greenwald-Khanna quantiles,
Misra-Gries counters for heavy hitters), so each is a single pass with a
small, fixed-size state per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.operators.ranking import running_total_by_group
from merchlens.sources.schemas import PURCHASE_COLUMNS

# HyperLogLog size (2^14 registers): about 0.8% relative standard error, and
# exact while a group holds few distinct values.
HLL_LG_K = 14

# Percentiles reported per category.
PERCENTILES = [50, 90, 99]


def _rows() -> Column:
    return F.count(F.lit(1))


def approx_distinct_merchants_by_city(purchases: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact rows and estimated distinct merchant ids per purchase city."""
    return (purchases.groupBy("city_id")
            .agg(_rows().alias("transactions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("merchant_id", lg_k))
                 .alias("merchants_est")))


def approx_amount_quantiles_by_category(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 of amounts per raw category (rank error <= n / accuracy)."""
    a = F.col("purchase_amount")
    q = F.percentile_approx(a, [p / 100 for p in PERCENTILES], accuracy)
    agg = (purchases.where(a.isNotNull()).groupBy("category")
           .agg(F.count(a).alias("amounts"), q.alias("_q")))
    return agg.select("category", "amounts",
                      *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)])


def amount_percentiles_by_category(purchases: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of amounts per raw category.

    pP is the smallest amount with at least P% of the category's amounts at or
    below it. Rows are first counted per (category, amount); the running count
    over those distinct amounts is computed by ``running_total_by_group``, so
    no task holds a whole category.
    """
    a = F.col("purchase_amount")
    per_value = (purchases.where(a.isNotNull()).groupBy("category", "purchase_amount")
                 .agg(_rows().alias("_k")))
    cum = running_total_by_group(per_value, "category", "purchase_amount", "_k", "_cum")
    totals = per_value.groupBy("category").agg(F.sum("_k").alias("_n"))
    picks = [F.min(F.when(F.col("_cum") * F.lit(100) >= F.lit(p) * F.col("_n"),
                          F.col("purchase_amount"))).alias(f"p{p}") for p in PERCENTILES]
    joined = cum.join(totals.withColumnRenamed("category", "_tcat"),
                      cum["category"].eqNullSafe(F.col("_tcat")))
    return joined.groupBy("category").agg(F.max("_n").alias("amounts"), *picks)


def approx_heavy_hitter_merchants(purchases: DataFrame, share: float = 0.02,
                                  error: float = 0.001, tracked: int = 10_000) -> DataFrame:
    """Merchant ids holding at least ``share`` of all rows, with estimated row counts.

    One pass with a frequent-items sketch of ``tracked`` counters. Its counts are
    off by a few parts in ``tracked`` of the rows at most, so ids are returned
    from ``share - error`` on, and no id above ``share`` is missed.
    """
    least = share - error
    found = purchases.agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"approx_top_k(merchant_id, {int(1 / least) + 1}, {tracked}) "
               "FILTER (WHERE merchant_id IS NOT NULL)").alias("top"))
    return (found.select("rows", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.lit(least) * F.col("rows"))
            .select(F.col("top.item").alias("merchant_id"), F.col("top.count").alias("est_transactions")))


def sample_purchases_by_category(purchases: DataFrame, fraction: float = 0.01,
                                 seed: int = 17) -> DataFrame:
    """Each row independently with probability ``fraction``, in every category alike."""
    return purchases.select(*PURCHASE_COLUMNS).sample(withReplacement=False, fraction=fraction,
                                                      seed=seed)


# DuckDB statement of the exact percentiles, over the raw purchases.
AMOUNT_PERCENTILES_BY_CATEGORY_SQL = """
WITH v AS (SELECT category, purchase_amount AS a, count(*) AS k FROM purchases
           WHERE purchase_amount IS NOT NULL GROUP BY category, purchase_amount),
c AS (SELECT category, a,
             sum(k) OVER (PARTITION BY category ORDER BY a ROWS UNBOUNDED PRECEDING) AS cum,
             sum(k) OVER (PARTITION BY category) AS n
      FROM v)
SELECT category, max(n) AS amounts,
       min(a) FILTER (WHERE cum * 100 >= 50 * n) AS p50,
       min(a) FILTER (WHERE cum * 100 >= 90 * n) AS p90,
       min(a) FILTER (WHERE cum * 100 >= 99 * n) AS p99
FROM c GROUP BY category"""
