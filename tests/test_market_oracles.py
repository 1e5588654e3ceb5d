"""Market, activity and quality analyses agree with DuckDB."""

from __future__ import annotations

import os

import pytest

from merchlens.plans import activity, findings, jobs, market, quality
from merchlens.sources import read_purchases
from tests.oracle import assert_same_rows

CASES = {
    jobs.city_category_association: market.CITY_CATEGORY_ASSOCIATION_SQL,
    jobs.market_entry_report: market.MARKET_ENTRY_REPORT_SQL,
    jobs.top_merchant_members: market.TOP_MERCHANT_MEMBERS_SQL,
    jobs.market_leader_tenure: market.MARKET_LEADER_TENURE_SQL,
    jobs.opening_hours_by_city: activity.OPENING_HOURS_BY_CITY_SQL,
    jobs.merchant_repeat_rate: activity.MERCHANT_REPEAT_RATE_SQL,
    jobs.locate_unknown_merchants: activity.LOCATE_UNKNOWN_MERCHANTS_SQL,
    jobs.previous_merchant_purchase: activity.PREVIOUS_MERCHANT_PURCHASE_SQL,
    jobs.installment_cash_flow: activity.INSTALLMENT_CASH_FLOW_SQL,
    jobs.explain_revenue_change: activity.EXPLAIN_REVENUE_CHANGE_SQL,
    jobs.outlier_purchases: quality.OUTLIER_PURCHASES_SQL,
    jobs.delivery_drift_check: quality.DELIVERY_DRIFT_SQL,
    jobs.repair_purchases: quality.REPAIR_PURCHASES_SQL,
    jobs.report_findings: findings.REPORT_FINDINGS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda j: j.__name__)
def test_matches_duckdb(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, CASES[job])


def test_repaired_purchases_need_no_repair(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    first = jobs.repair_purchases(spark, data_dir, scratch)
    counts = {r.column: r.repairs for r in spark.read.parquet(os.path.join(scratch, "repairs")).collect()}
    assert set(counts) == set(quality.REPAIRED_COLUMNS) and min(counts.values()) > 0
    written = read_purchases(spark, os.path.join(scratch, "purchases.parquet"))
    again = quality.repair_purchases(written, jobs.merchants(spark, data_dir))
    assert again.where("repaired != ''").isEmpty()
    assert again.drop("repaired").exceptAll(first.drop("repaired")).isEmpty()


def test_report_reads_section_by_section(spark, data_root, scratch):
    jobs.report_findings(spark, os.path.join(data_root, "sf0.001"), scratch)
    lines = [r.value for r in spark.read.text(os.path.join(scratch, "report")).collect()]
    assert [x[3:].split(".")[0] for x in lines if x.startswith("## ")] == list(findings.SECTIONS)
    assert sum(x.startswith("1. ") for x in lines) == len(findings.SECTIONS)
