"""Plan shape of the analyses: one scan, no products, no Python, lazy construction."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from merchlens.plans import analyses, installments, jobs, merchants, profile, trends

BUILDERS = {
    "top_merchants_by_month_city": lambda f, r, p, m: analyses.top_merchants_by_month_city(f, r),
    "avg_ticket_by_merchant_state": lambda f, r, p, m: analyses.avg_ticket_by_merchant_state(f, r),
    "peak_hours_by_category": lambda f, r, p, m: analyses.peak_hours_by_category(f),
    "merchant_popularity": lambda f, r, p, m: analyses.merchant_popularity(f, r),
    "city_summary": lambda f, r, p, m: analyses.city_summary(f, r),
    "city_category_mix": lambda f, r, p, m: analyses.city_category_mix(f, r),
    "category_revenue": lambda f, r, p, m: analyses.category_revenue(f),
    "monthly_trend": lambda f, r, p, m: analyses.monthly_trend(f),
    "hourly_distribution": lambda f, r, p, m: analyses.hourly_distribution(f),
    "installment_summary": lambda f, r, p, m: installments.installment_summary(f),
    "installment_detail": lambda f, r, p, m: installments.installment_detail(f),
    "merchant_scorecard": lambda f, r, p, m: merchants.merchant_scorecard(p, m),
    "revenue_rollup_state_city_month": lambda f, r, p, m: trends.revenue_rollup_state_city_month(p),
    "state_category_cube": lambda f, r, p, m: trends.state_category_cube(p),
    "profile_columns": lambda f, r, p, m: profile.profile_columns(p, m),
    "profile_amount_stats": lambda f, r, p, m: profile.profile_amount_stats(p),
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    return (jobs.facts(spark, data_dir), jobs.registry(spark, data_dir),
            jobs.purchases(spark, data_dir), jobs.merchants(spark, data_dir))


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_plan_shape(spark, inputs, name):
    tracker = spark.sparkContext.statusTracker()
    group = f"plan-check-{name}"
    spark.sparkContext.setJobGroup(group, "building only")
    try:
        df = BUILDERS[name](*inputs)
        assert tracker.getJobIdsForGroup(group) == [], "building the plan started a job"
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "InPandas" not in plan
    purchase_scans = [line for line in plan.splitlines()
                      if line.startswith("Location:") and "purchases.parquet" in line]
    assert len(purchase_scans) <= 1, f"{len(purchase_scans)} scans of purchases"


def test_filters_reach_the_scan(spark, inputs):
    plan = _plan(installments.installment_summary(inputs[0]))
    assert "PushedFilters: [IsNotNull(installments), Not(EqualTo(installments,999))]" in plan
    assert "ReadSchema: struct<purchase_amount:double,installments:int>" in plan


def test_top_k_is_trimmed_before_the_shuffle(spark, inputs):
    for name in ("top_merchants_by_month_city", "peak_hours_by_category"):
        plan = _plan(BUILDERS[name](*inputs))
        assert plan.count("WindowGroupLimit") >= 2, name


def test_sales_are_aggregated_before_the_registry_join(spark, inputs):
    plan = _plan(BUILDERS["top_merchants_by_month_city"](*inputs))
    tree = plan.split("\n\n")[0]
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    below = "\n".join(tree.splitlines()[join_line:])
    assert "HashAggregate" in below, "the join should see per-merchant aggregates"
