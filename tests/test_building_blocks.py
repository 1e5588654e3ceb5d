"""Jobs that run single building blocks over the whole tables agree with DuckDB."""

from __future__ import annotations

import os

import pytest

from merchlens.plans import batch, installments, jobs, merchants, prepare, profile
from tests.oracle import assert_same_rows

CASES = [
    ("merchant_names", jobs.merchant_names, prepare.MERCHANT_NAMES_SQL),
    ("sales_band_ranks", jobs.sales_band_ranks, prepare.SALES_BAND_RANKS_SQL),
    ("registry", jobs.registry, prepare.REGISTRY_ATTRIBUTES_SQL),
    ("facts", jobs.facts, prepare.PREPARED_FACTS_SQL),
    ("category_counts_filled", jobs.category_counts_filled, profile.CATEGORY_COUNTS_FILLED_SQL),
    ("valid_installment_purchases", jobs.valid_installment_purchases,
     installments.VALID_INSTALLMENT_PURCHASES_SQL),
    ("suspect_purchases", jobs.suspect_purchases, profile.SUSPECT_PURCHASES_SQL),
    ("labelled_top_merchants", jobs.labelled_top_merchants, batch.LABELLED_TOP_MERCHANTS_SQL),
    ("sorted_city_summary", jobs.sorted_city_summary, batch.SORTED_CITY_SUMMARY_SQL),
    ("merchants_per_purchase_city", jobs.merchants_per_purchase_city,
     profile.MERCHANTS_PER_PURCHASE_CITY_SQL),
    ("distinct_categories", jobs.distinct_categories, profile.DISTINCT_CATEGORIES_SQL),
    ("sales_per_purchase_band", jobs.sales_per_purchase_band, profile.SALES_PER_PURCHASE_BAND_SQL),
    ("amount_extent", jobs.amount_extent, profile.AMOUNT_EXTENT_SQL),
    ("unregistered_merchant_ids", jobs.unregistered_merchant_ids,
     merchants.UNREGISTERED_MERCHANT_IDS_SQL),
    ("purchases", jobs.purchases, prepare.RAW_PURCHASES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_sorted_city_summary_is_in_report_order(spark, data_root):
    rows = jobs.sorted_city_summary(spark, os.path.join(data_root, "odd")).collect()
    counts = [r["total_transactions"] for r in rows]
    assert counts == sorted(counts, reverse=True)
