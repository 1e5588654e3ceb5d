"""The twelve business analyses and the preparation agree with DuckDB."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from merchlens.plans import analyses, installments, jobs, prepare
from merchlens.sources import read_purchases
from merchlens.sources.checks import MissingColumnsError
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("top_merchants_by_month_city", jobs.top_merchants_by_month_city,
     analyses.TOP_MERCHANTS_BY_MONTH_CITY_SQL),
    ("avg_ticket_by_merchant_state", jobs.avg_ticket_by_merchant_state,
     analyses.AVG_TICKET_BY_MERCHANT_STATE_SQL),
    ("peak_hours_by_category", jobs.peak_hours_by_category, analyses.PEAK_HOURS_BY_CATEGORY_SQL),
    ("merchant_popularity", jobs.merchant_popularity, analyses.MERCHANT_POPULARITY_SQL),
    ("city_summary", jobs.city_summary, analyses.CITY_SUMMARY_SQL),
    ("city_category_mix", jobs.city_category_mix, analyses.CITY_CATEGORY_MIX_SQL),
    ("recommended_cities", jobs.recommended_cities, analyses.RECOMMENDED_CITIES_SQL),
    ("category_revenue", jobs.category_revenue, analyses.CATEGORY_REVENUE_SQL),
    ("monthly_trend", jobs.monthly_trend, analyses.MONTHLY_TREND_SQL),
    ("hourly_distribution", jobs.hourly_distribution, analyses.HOURLY_DISTRIBUTION_SQL),
    ("installment_summary", jobs.installment_summary, installments.INSTALLMENT_SUMMARY_SQL),
    ("installment_detail", jobs.installment_detail, installments.INSTALLMENT_DETAIL_SQL),
    ("expected_profit_per_sale", jobs.expected_profit_per_sale,
     installments.EXPECTED_PROFIT_PER_SALE_SQL),
    ("load_purchases", jobs.load_purchases, prepare.LOADED_PURCHASES_SQL),
    ("dedupe_merchants", jobs.dedupe_merchants, prepare.DEDUPED_MERCHANTS_SQL),
    ("enrich_transactions", jobs.enrich_transactions, prepare.ENRICHED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


BY_ID = [
    (analyses.top_merchants_by_month_city, """
        SELECT month, city_id, merchant_id, merchant_name, cents / 100.0 AS purchase_total, no_of_sales
        FROM (SELECT *, dense_rank() OVER (PARTITION BY month, city_id ORDER BY cents DESC NULLS LAST) AS place
              FROM (SELECT month, city_id, merchant_id, merchant_name, count(*) AS no_of_sales,
                           sum(CAST(round(purchase_amount * 100) AS BIGINT)) AS cents
                    FROM enriched GROUP BY ALL))
        WHERE place <= 5"""),
    (analyses.avg_ticket_by_merchant_state, """
        SELECT merchant_id, merchant_name, state_id,
               round(sum(CAST(round(purchase_amount * 100) AS BIGINT)) / count(purchase_amount)) / 100.0
                 AS average_amount
        FROM enriched GROUP BY merchant_id, merchant_name, state_id"""),
    (analyses.merchant_popularity, """
        SELECT merchant_id, merchant_name, merchant_city_id, count(*) AS total_transactions
        FROM enriched GROUP BY ALL"""),
]


@pytest.mark.parametrize("analysis,sql", BY_ID, ids=[c[0].__name__ for c in BY_ID])
def test_merchants_told_apart_by_id(spark, data_root, analysis, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    got = analysis(jobs.facts(spark, data_dir), jobs.registry(spark, data_dir), by_id=True)
    assert_same_rows(got, data_dir, f"WITH enriched AS ({prepare.ENRICHED_SQL}) {sql}")


def test_extra_purchase_columns_are_carried(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "purchases")
    jobs.purchases(spark, data_dir).withColumn("channel", F.length("merchant_id")).write.parquet(path)
    assert "channel" not in read_purchases(spark, path).columns
    wide = prepare.enrich_transactions(read_purchases(spark, path, extra=["channel"]),
                                       jobs.merchants(spark, data_dir), extra=["channel"])
    assert wide.columns == [*prepare.ENRICHED_COLUMNS, "channel"]
    assert wide.where(~F.col("channel").eqNullSafe(F.length("merchant_id"))).isEmpty()
    assert wide.count() == jobs.purchases(spark, data_dir).count()
    with pytest.raises(MissingColumnsError, match="shop"):
        read_purchases(spark, path, extra=["shop"])


def test_category_share_by_state(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        assert_same_rows(jobs.category_share_by_state(spark, data_dir), data_dir,
                         analyses.CATEGORY_SHARE_BY_STATE_SQL)


def _half_away(x: Fraction, places: int = 2) -> float:
    scaled = x * 10 ** places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return float((whole if scaled >= 0 else -whole) / Fraction(10 ** places))


def test_sensitivity_is_exact(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {(r["installments"], r["default_rate"], r["gross_margin"]): r
           for r in jobs.installment_profit_sensitivity(spark, data_dir).collect()}
    _, per_n = duck_rows(data_dir, """
        SELECT installments, count(*), sum(CAST(round(purchase_amount * 100) AS BIGINT)),
               count(purchase_amount)
        FROM purchases WHERE installments <> 999 GROUP BY installments""")
    assert len(got) == len(per_n) * len(installments.SENSITIVITY_DEFAULT_RATES) * \
        len(installments.SENSITIVITY_GROSS_MARGINS)
    for n, rows, cents, amounts in per_n:
        for d in installments.SENSITIVITY_DEFAULT_RATES:
            for g in installments.SENSITIVITY_GROSS_MARGINS:
                r = got[(n, d, g)]
                fd, fg = Fraction(str(d)), Fraction(str(g))
                q = 1 - (1 - fd) ** n
                factor = fg if n <= 1 else fg - q * (1 - Fraction(n // 2, n))
                assert r["transactions"] == rows
                assert r["cumulative_default_pct"] == _half_away(100 * q)
                if amounts:
                    assert r["avg_expected_profit"] == _half_away(Fraction(cents, 100 * amounts) * factor)
                if cents:
                    assert r["effective_margin_pct"] == _half_away(100 * factor)
                else:
                    assert r["effective_margin_pct"] is None


def test_sensitivity_at_model_rates_equals_detail(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    grid = jobs.installment_profit_sensitivity(spark, data_dir).where(
        "default_rate = 0.229 AND gross_margin = 0.25").drop("default_rate", "gross_margin")
    detail = jobs.installment_detail(spark, data_dir)
    assert grid.exceptAll(detail).count() == 0 and detail.exceptAll(grid).count() == 0
