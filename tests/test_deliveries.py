"""Delivery loading, quarantine, batch run and CSV exports."""

from __future__ import annotations

import os

import pytest

from merchlens.plans import analyses, batch, deliveries, jobs
from merchlens.sources import delivery, table_path
from merchlens.sources.readers import files_digest
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("dedupe_purchases", jobs.dedupe_purchases, deliveries.DEDUPE_PURCHASES_SQL),
    ("late_rows_in_delivery", jobs.late_rows_in_delivery, deliveries.LATE_ROWS_IN_DELIVERY_SQL),
    ("new_merchants_in_delivery", jobs.new_merchants_in_delivery,
     deliveries.NEW_MERCHANTS_IN_DELIVERY_SQL),
    ("monthly_trend_combined", jobs.monthly_trend_combined,
     deliveries.MONTHLY_TREND_COMBINED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_copies_sum_to_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    total = jobs.dedupe_purchases(spark, data_dir).agg({"copies": "sum"}).first()[0]
    assert total == jobs.purchases(spark, data_dir).count()


def test_append_is_idempotent_and_resumable(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    history_dir = os.path.join(scratch, "history")
    first = jobs.append_new_purchases(spark, data_dir, history_dir)
    assert_same_rows(first, data_dir, deliveries.COMBINED_HISTORY_SQL)
    again = jobs.append_new_purchases(spark, data_dir, history_dir)
    assert_same_rows(again, data_dir, deliveries.COMBINED_HISTORY_SQL)

    # A load that stopped while writing its batch leaves no _SUCCESS marker.
    resumed_dir = os.path.join(scratch, "resumed")
    batch = files_digest(spark, table_path(data_dir, "new_purchases"))
    part = os.path.join(resumed_dir, f"batch={batch}")
    jobs.new_purchases(spark, data_dir).limit(7).write.parquet(part)
    os.remove(os.path.join(part, "_SUCCESS"))
    assert batch not in delivery.committed_batches(spark, resumed_dir)
    resumed = jobs.append_new_purchases(spark, data_dir, resumed_dir)
    assert_same_rows(resumed, data_dir, deliveries.COMBINED_HISTORY_SQL)


def test_two_deliveries_both_stay(spark, data_root, scratch):
    # Two made-up deliveries in a row, the second stored in a partition folder.
    data_dir, history = os.path.join(scratch, "data"), os.path.join(scratch, "history")
    source = os.path.join(data_root, "sf0.001")
    jobs.purchases(spark, source).limit(50).write.parquet(os.path.join(data_dir, "purchases.parquet"))
    new = jobs.new_purchases(spark, source).distinct().orderBy(*jobs.new_purchases(spark, source).columns)
    delivered = os.path.join(data_dir, "new_purchases.parquet")
    new.limit(30).write.parquet(delivered)
    one = jobs.append_new_purchases(spark, data_dir, history).count()
    digest = files_digest(spark, delivered)
    new.offset(30).limit(20).write.parquet(os.path.join(delivered, "part=2"))
    assert files_digest(spark, delivered) != digest
    two = jobs.append_new_purchases(spark, data_dir, history)
    assert two.count() == one + 20
    assert jobs.append_new_purchases(spark, data_dir, history).count() == two.count()


def test_quarantine_splits_every_row_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    rejected = jobs.quarantine_bad_purchases(spark, data_dir, scratch)
    raw = jobs.purchases(spark, data_dir)
    clean = spark.read.parquet(os.path.join(scratch, "clean"))
    both = clean.unionByName(rejected.drop("reason"))
    assert both.exceptAll(raw).count() == 0 and raw.exceptAll(both).count() == 0
    reasons = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert reasons <= set(delivery.QUARANTINE_REASONS)
    report = {r["reason"]: r["rows"] for r in spark.read.parquet(
        os.path.join(scratch, "report")).collect()}
    assert sum(report.values()) == rejected.count()
    _, expected = duck_rows(data_dir, """
        SELECT count(*) FROM purchases
        WHERE merchant_id IS NULL OR purchase_amount IS NULL OR installments IS NULL
           OR installments = 999 OR NOT regexp_full_match(trim(coalesce(purchase_date, ''),
              ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
           OR coalesce(try_strptime(trim(purchase_date, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S'),
                       try_strptime(trim(purchase_date, ' ' || chr(9)), '%Y-%m-%d')) IS NULL""")
    assert rejected.count() == expected[0][0]


def test_peak_hours_survive_csv(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    back = jobs.export_peak_hours_csv(spark, data_dir, scratch)
    direct = analyses.peak_hours_by_category(jobs.facts(spark, data_dir))
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    assert dict(back.dtypes)["hour"] == "string"
