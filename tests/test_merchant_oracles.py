"""Merchant-level analyses and breakdowns agree with DuckDB."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest

from merchlens.plans import jobs, merchants, trends
from tests.oracle import assert_same_rows

CASES = [
    ("orphan_merchant_ids", jobs.orphan_merchant_ids, merchants.ORPHAN_MERCHANT_IDS_SQL),
    ("idle_merchants", jobs.idle_merchants, merchants.IDLE_MERCHANTS_SQL),
    ("merchant_name_conflicts", jobs.merchant_name_conflicts,
     merchants.MERCHANT_NAME_CONFLICTS_SQL),
    ("merchant_scorecard", jobs.merchant_scorecard, merchants.MERCHANT_SCORECARD_SQL),
    ("merchant_monthly_revenue", jobs.merchant_monthly_revenue,
     merchants.MERCHANT_MONTHLY_REVENUE_SQL),
    ("merchant_revenue_growth", jobs.merchant_revenue_growth,
     merchants.MERCHANT_REVENUE_GROWTH_SQL),
    ("merchant_running_revenue", jobs.merchant_running_revenue,
     merchants.MERCHANT_RUNNING_REVENUE_SQL),
    ("merchant_revenue_deciles", jobs.merchant_revenue_deciles,
     merchants.MERCHANT_REVENUE_DECILES_SQL),
    ("top_merchants_by_state_category", jobs.top_merchants_by_state_category,
     merchants.TOP_MERCHANTS_BY_STATE_CATEGORY_SQL),
    ("expected_profit_by_merchant", jobs.expected_profit_by_merchant,
     merchants.EXPECTED_PROFIT_BY_MERCHANT_SQL),
    ("refunds_by_merchant", jobs.refunds_by_merchant, merchants.REFUNDS_BY_MERCHANT_SQL),
    ("dormant_merchants", jobs.dormant_merchants, merchants.DORMANT_MERCHANTS_SQL),
    ("merchant_group_revenue", jobs.merchant_group_revenue, merchants.MERCHANT_GROUP_REVENUE_SQL),
    ("category_code_mismatch", jobs.category_code_mismatch, merchants.CATEGORY_CODE_MISMATCH_SQL),
    ("sales_range_vs_revenue", jobs.sales_range_vs_revenue, merchants.SALES_RANGE_VS_REVENUE_SQL),
    ("city_merchant_concentration", jobs.city_merchant_concentration,
     merchants.CITY_MERCHANT_CONCENTRATION_SQL),
    ("merchant_cohorts", jobs.merchant_cohorts, merchants.MERCHANT_COHORTS_SQL),
    ("revenue_rollup_state_city_month", jobs.revenue_rollup_state_city_month,
     trends.REVENUE_ROLLUP_STATE_CITY_MONTH_SQL),
    ("state_category_cube", jobs.state_category_cube, trends.STATE_CATEGORY_CUBE_SQL),
    ("category_hour_pivot", jobs.category_hour_pivot, trends.CATEGORY_HOUR_PIVOT_SQL),
    ("installment_mix_by_city", jobs.installment_mix_by_city, trends.INSTALLMENT_MIX_BY_CITY_SQL),
    ("cross_city_purchases", jobs.cross_city_purchases, trends.CROSS_CITY_PURCHASES_SQL),
    ("daily_revenue_moving_average", jobs.daily_revenue_moving_average,
     trends.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    ("weekday_hour_heatmap", jobs.weekday_hour_heatmap, trends.WEEKDAY_HOUR_HEATMAP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_profit_of_usual_and_unusual_installment_counts(spark):
    # Made-up rows: 48 and fewer are looked up, 60 is worked out, 999 and NULL are not sales on credit.
    rows = [(n, 10_000_000) for n in (-3, 0, 1, 2, 12, 48, 60, 999, None)]
    per_n = spark.createDataFrame(rows, "installments int, _c long")
    for n, cents, profit in merchants.with_profit(per_n).select("installments", "_c", "_profit").collect():
        if n in (999, None):
            assert profit is None
            continue
        q = 1 - (1 - Fraction("0.229")) ** n
        factor = Fraction(1, 4) if n <= 1 else Fraction(1, 4) - q * (1 - Fraction(n // 2, n))
        assert abs(Fraction(profit) - factor * cents / 100) < Fraction(1, 10**6)
