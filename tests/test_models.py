"""Model queries: a k-means fixed point, held-out band accuracy, least-squares trends."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchlens.plans import jobs, models
from merchlens.plans.prepare import dedupe_merchants
from merchlens.sources.schemas import MERCHANTS_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_are_a_fixed_point(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out = {r["merchant_id"]: (r["cluster"], r["distance"])
           for r in jobs.merchant_clusters(spark, data_dir).collect()}
    kept = dedupe_merchants(jobs.merchants(spark, data_dir)).select(
        "merchant_id", *models.CLUSTER_FEATURES).collect()
    rows = [r for r in kept if all(r[c] is not None and np.isfinite(r[c])
                                   for c in models.CLUSTER_FEATURES)]
    assert set(out) == {r["merchant_id"] for r in rows}
    x = np.array([[r[c] for c in models.CLUSTER_FEATURES] for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    labels = np.array([out[r["merchant_id"]][0] for r in rows])
    assert sorted(set(labels)) == list(range(8))
    centers = np.array([z[labels == j].mean(axis=0) for j in range(8)])
    d = np.sqrt(((z[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(z)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, [out[r["merchant_id"]][1] for r in rows], atol=1e-6)


def test_band_model_beats_the_majority_band(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    pred = jobs.predict_sales_range(spark, data_dir)
    held = pred.where("held_out AND valid_band").select("sales_range", "predicted_range").collect()
    assert len(held) > 100
    accuracy = np.mean([r[0] == r[1] for r in held])
    bands = [r[0] for r in held]
    majority = max(bands.count(b) for b in set(bands)) / len(bands)
    assert accuracy > majority
    filled = pred.where("NOT valid_band").select("filled_range").distinct().collect()
    assert {r[0] for r in filled} <= set(models.VALID_BANDS)
    assert pred.count() == dedupe_merchants(jobs.merchants(spark, data_dir)).count()


def _monthly(spark, rows):
    return spark.createDataFrame(rows, "category string, _mi int, _y double")


def test_one_huge_purchase_barely_moves_the_trend(spark):
    # Made-up months with revenue 100, 110, 120, ...; one of them gets a purchase of a million.
    plain = [("A", m, 100.0 + 10 * m) for m in range(14)]
    lifted = [(c, m, y + (1e6 if m == 2 else 0)) for c, m, y in plain]
    for rows in (plain, lifted):
        line = models.robust_trend(_monthly(spark, rows)).first()
        assert abs(line["slope"] - 10) < 1 and abs(line["intercept"] - 100) < 10


def test_forecast_is_no_worse_than_the_median_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    monthly = models.monthly_revenue(jobs.purchases(spark, data_dir)).collect()
    last = max(r["_mi"] for r in monthly) - 2
    seen = [(r["category"], r["_mi"], r["_y"]) for r in monthly if r["_mi"] <= last]
    lines = {r["category"]: r for r in models.robust_trend(_monthly(spark, seen)).collect()}
    ours, plain = [], []
    for r in monthly:
        if r["_mi"] > last:
            line = lines[r["category"]]
            ours.append(abs(line["intercept"] + line["slope"] * r["_mi"] - r["_y"]) / max(r["_y"], 1))
            plain.append(abs(np.median([y for c, _, y in seen if c == r["category"]]) - r["_y"])
                         / max(r["_y"], 1))
    # The typical error: single purchases of millions decide the sum, and no forecast knows them.
    assert np.median(ours) <= np.median(plain)


def test_forecast_has_three_months_per_category(spark, data_root):
    out = jobs.forecast_category_revenue(spark, os.path.join(data_root, "odd"))
    assert {r["count"] for r in out.groupBy("category").count().collect()} == {3}


def registry_of(spark, points):
    """A registry of made-up merchants with these values of the first cluster feature."""
    rows = [(f"m{i:04d}", float(x)) for i, x in enumerate(points)]
    fixed = {"avg_sales_lag3": 1.0, "avg_sales_lag6": 1.0, "avg_sales_lag12": 1.0, "numerical_2": 0.0}
    df = spark.createDataFrame(rows, "merchant_id string, numerical_1 double")
    return df.select(*[F.col(f.name) if f.name in df.columns
                       else F.lit(fixed.get(f.name)).cast(f.dataType).alias(f.name) for f in MERCHANTS_SCHEMA])


def test_many_equal_merchants_still_fill_all_clusters(spark):
    found = models.merchant_clusters(registry_of(spark, [0] * 300 + [1, 2, 3, 4, 5, 6, 7])).collect()
    assert len({r.cluster for r in found}) == 8 and max(r.distance for r in found) < 1e-9


def test_too_few_different_merchants_are_an_error(spark):
    with pytest.raises(ValueError, match="fewer than 8"):
        models.merchant_clusters(registry_of(spark, [0] * 50 + [1] * 50))


@pytest.mark.parametrize("options", [{}, {"border": 5000}])
def test_few_turns_over_all_merchants_settle_the_clusters(spark, options):
    # Made-up merchants all along a line: the borders between clusters creep for many turns.
    at = np.arange(50_000) ** 1.5
    found = models.merchant_clusters(registry_of(spark, at), max_iter=12, **options).toPandas()
    x, own = at[found.merchant_id.str[1:].astype(int)], found.cluster.to_numpy()
    away = np.abs(x[:, None] - np.array([x[own == c].mean() for c in range(8)]))
    assert np.all(away[np.arange(len(x)), own] <= away.min(axis=1) + 1e-6 * at[-1] / len(at))
