"""The purchase history under loads, stops and reruns, and the published versions."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from merchlens.plans import batch
from merchlens.plans.batch import REPORT_RESULTS, run_report
from merchlens.sources import history
from merchlens.sources.schemas import PURCHASE_COLUMNS, PURCHASES_SCHEMA

ROW = ("m1", "2018-01-05 10:00:00", 5.0, 1, 2, "A", 1, 7, 8)


def rows(spark, *found):
    return spark.createDataFrame(list(found), PURCHASES_SCHEMA)


def changed(**values):
    return tuple(values.get(c, v) for c, v in zip(PURCHASE_COLUMNS, ROW, strict=True))


EMPTY = (None,) * 9


def test_loads_add_only_new_rows(spark, scratch):
    base = rows(spark, ROW, ROW, EMPTY, changed(category=""))
    first = rows(spark, ROW, EMPTY, changed(category=None), changed(category=None), changed(city_id=9))
    second = rows(spark, changed(city_id=9), changed(merchant_id="it's \\ m2"))
    log = history.load_backlog(spark, scratch, base, [("it's 1", first), ("2", second), ("3", rows(spark))],
                               buckets=4)
    assert {tuple(r) for r in log.collect()} == {("it's 1", 5, 3, 2, 7), ("2", 2, 1, 1, 8), ("3", 0, 0, 0, 8)}
    held = Counter(tuple(r)[:9] for r in history.read_rows(spark, scratch).collect())
    assert held == Counter([ROW, ROW, EMPTY, changed(category=""), changed(category=None),
                            changed(category=None), changed(city_id=9), changed(merchant_id="it's \\ m2")])
    again = history.load_backlog(spark, scratch, base, [("it's 1", first), ("2", second)])
    assert {tuple(r) for r in again.collect()} == {("it's 1", 5, 3, 2, 7), ("2", 2, 1, 1, 8)}


@pytest.mark.parametrize("lost", ["log/batch=1", "buckets=4/batch=1/_SUCCESS", "log/batch=base/_SUCCESS"])
def test_a_stopped_load_ends_the_same(spark, scratch, lost):
    base, new = rows(spark, ROW, EMPTY), rows(spark, ROW, changed(state_id=3), changed(state_id=3))
    history.load_delivery(spark, scratch, new, "1", base, buckets=4)
    path = os.path.join(scratch, lost)  # as if the run had stopped before writing it
    shutil.rmtree(path) if os.path.isdir(path) else os.remove(path)
    log = history.load_delivery(spark, scratch, new, "1", base)
    assert [tuple(r) for r in log.collect()] == [("1", 3, 2, 1, 4)]
    assert history.read_rows(spark, scratch).count() == 4


def test_the_stored_history_is_not_shuffled(spark, scratch):
    base = rows(spark, *(changed(city_id=i) for i in range(50)))
    history.load_delivery(spark, scratch, rows(spark, ROW), "1", base, buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with history.stored_rows(spark, scratch, ["base", "1"]) as held:
            hashes = rows(spark, ROW).select(history._row_hash())
            plan = held.join(hashes, "_row_hash", "left_semi")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    stored, delivered = plan.split("Exchange")
    assert "FileScan parquet" in stored and "FileScan parquet" not in delivered


def test_the_stored_history_is_not_sorted(spark, scratch):
    history.load_delivery(spark, scratch, rows(spark, changed(city_id=5)), "1", rows(spark, ROW, EMPTY), buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with history.stored_rows(spark, scratch, ["base", "1"]) as held:
            new = history.missing_rows(rows(spark, ROW, changed(city_id=6)), held)
            plan = new._jdf.queryExecution().executedPlan().toString()
            assert [r["city_id"] for r in new.collect()] == [6]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin [_row_hash" in plan


def test_a_batch_is_shuffled_once_and_hot_rows_are_counted_first(spark, scratch):
    base = rows(spark, *[ROW] * 500, *(changed(city_id=i) for i in range(10, 60)))
    assert len(history._frequent(base)) == 1
    history.load_delivery(spark, scratch, rows(spark, ROW), "1", base, buckets=4)
    stored = spark.read.parquet(history.history_batches(spark, scratch)["base"])
    assert stored.count() == 51 and history.read_rows(spark, scratch).count() == 550


def result_rows(spark, folder):
    return {name: Counter(tuple(r) for r in spark.read.option("header", True).csv(
        os.path.join(folder, name)).collect()) for name, _ in REPORT_RESULTS}
