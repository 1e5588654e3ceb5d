"""Profiles of the raw tables agree with DuckDB."""

from __future__ import annotations

import os

import pytest

from merchlens.plans import jobs, profile
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("profile_row_counts", jobs.profile_row_counts, profile.PROFILE_ROW_COUNTS_SQL),
    ("profile_columns", jobs.profile_columns, profile.PROFILE_COLUMNS_SQL),
    ("profile_cardinality", jobs.profile_cardinality, profile.PROFILE_CARDINALITY_SQL),
    ("profile_category_counts", jobs.profile_category_counts, profile.PROFILE_CATEGORY_COUNTS_SQL),
    ("profile_orphan_keys", jobs.profile_orphan_keys, profile.PROFILE_ORPHAN_KEYS_SQL),
    ("profile_duplicate_keys", jobs.profile_duplicate_keys, profile.PROFILE_DUPLICATE_KEYS_SQL),
    ("profile_date_range", jobs.profile_date_range, profile.PROFILE_DATE_RANGE_SQL),
    ("profile_months", jobs.profile_months, profile.PROFILE_MONTHS_SQL),
    ("profile_hour_counts", jobs.profile_hour_counts, profile.PROFILE_HOUR_COUNTS_SQL),
    ("profile_amount_stats", jobs.profile_amount_stats, profile.PROFILE_AMOUNT_STATS_SQL),
    ("profile_suspect_values", jobs.profile_suspect_values, profile.PROFILE_SUSPECT_VALUES_SQL),
    ("profile_installments", jobs.profile_installments, profile.PROFILE_INSTALLMENTS_SQL),
    ("profile_installment_flag", jobs.profile_installment_flag,
     profile.PROFILE_INSTALLMENT_FLAG_SQL),
    ("profile_top_cities", jobs.profile_top_cities, profile.PROFILE_TOP_CITIES_SQL),
    ("profile_city_category", jobs.profile_city_category, profile.PROFILE_CITY_CATEGORY_SQL),
    ("profile_monthly_totals", jobs.profile_monthly_totals, profile.PROFILE_MONTHLY_TOTALS_SQL),
    ("profile_states", jobs.profile_states, profile.PROFILE_STATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_preview_rows_come_from_purchases(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    preview = jobs.preview_purchases(spark, data_dir)
    rows = preview.collect()
    assert len(rows) == 20
    raw = jobs.purchases(spark, data_dir)
    missing = preview.exceptAll(raw)
    assert missing.count() == 0


def test_raw_table_profile_covers_both_tables(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = {(r["table"], r["metric"]): r["value"]
           for r in jobs.profile_raw_tables(spark, data_dir).collect()}
    counts = {r["table"]: r["rows"] for r in jobs.profile_row_counts(spark, data_dir).collect()}
    assert out[("purchases", "rows")] == counts["purchases"]
    assert out[("merchants", "rows")] == counts["merchants"]
    orphans = jobs.profile_orphan_keys(spark, data_dir).first()
    assert out[("keys", "purchase_only_ids")] == orphans["purchase_only_ids"]
    assert out[("keys", "registry_only_ids")] == orphans["registry_only_ids"]
    _, rows = duck_rows(data_dir, """
        SELECT count(*) FILTER (WHERE merchant_id IS NULL),
               count(*) FILTER (WHERE purchase_amount < 0),
               count(*) FILTER (WHERE purchase_amount = 0),
               count(*) FILTER (WHERE installments = 999),
               count(*) FILTER (WHERE category IS NULL),
               min(purchase_amount), max(purchase_amount)
        FROM purchases""")
    expected = dict(zip(["null_merchant_id", "negative_amounts", "zero_amounts",
                         "installments_error_code", "null_category", "amount_min", "amount_max"],
                        rows[0]))
    for metric, value in expected.items():
        assert out[("purchases", metric)] == value, metric
    _, names = duck_rows(data_dir, "SELECT count(*) FILTER (WHERE merchant_name IS NULL), "
                                   "count(DISTINCT merchant_id) FROM merchants")
    assert out[("merchants", "null_merchant_name")] == names[0][0]
    assert out[("merchants", "distinct_ids")] == names[0][1]
