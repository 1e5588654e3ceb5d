"""Estimates stay within their stated bounds; exact percentiles match DuckDB."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from merchlens.plans import jobs, sketches
from tests.oracle import assert_same_rows, duck_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_percentiles(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(jobs.amount_percentiles_by_category(spark, data_dir), data_dir,
                     sketches.AMOUNT_PERCENTILES_BY_CATEGORY_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimate_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    est = {r["city_id"]: (r["transactions"], r["merchants_est"])
           for r in jobs.approx_distinct_merchants_by_city(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, "SELECT city_id, count(*), count(DISTINCT merchant_id) "
                                   "FROM purchases GROUP BY city_id")
    assert len(est) == len(exact)
    for city, rows, distinct in exact:
        got_rows, got = est[city]
        assert got_rows == rows
        if distinct <= 20:
            assert got == distinct
        else:
            assert abs(got - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantile_ranks(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["category"]: r for r in jobs.approx_amount_quantiles_by_category(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, "SELECT category, list(purchase_amount ORDER BY purchase_amount) "
                                  "FROM purchases WHERE purchase_amount IS NOT NULL GROUP BY category")
    assert len(got) == len(rows)
    for category, values in rows:
        n = len(values)
        r = got[category]
        assert r["amounts"] == n
        for p in sketches.PERCENTILES:
            v = r[f"p{p}"]
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"p{p} of {category} does not occur"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["merchant_id"]: r["est_transactions"]
           for r in jobs.approx_heavy_hitter_merchants(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, "SELECT merchant_id, count(*), sum(count(*)) OVER () "
                                  "FROM purchases GROUP BY merchant_id")
    n = rows[0][2]
    exact = {m: c for m, c, _ in rows if m is not None}
    for m, c in exact.items():
        if c >= 0.02 * n:
            assert m in got
    for m, e in got.items():
        assert exact[m] >= 0.008 * n
        assert abs(exact[m] - e) <= 0.002 * n


def test_sample_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    sample = jobs.sample_purchases_by_category(spark, data_dir)
    raw = jobs.purchases(spark, data_dir)
    assert sample.exceptAll(raw).count() == 0
    got = {r["category"]: r["count"] for r in sample.groupBy("category").count().collect()}
    for r in raw.groupBy("category").count().collect():
        n, f = r["count"], 0.01
        k = got.get(r["category"], 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert set(sample.columns) == set(raw.columns)
    assert 0 < sample.where(F.col("category").isNull()).count() < 200
