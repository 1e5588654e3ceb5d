"""Distributed operators agree with plain Python over small built tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from merchlens.operators import global_row_number, keep_best_per_key, sessionize
from merchlens.operators.ranking import running_total_by_group


def test_running_total_across_partitions(spark):
    rng = random.Random(5)
    rows = [(g, i, rng.randint(0, 9)) for g in (None, "a", "b", "c") for i in range(400)
            if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(7)
    got = {(r["g"], r["o"]): r["t"]
           for r in running_total_by_group(df, "g", "o", "v", "t").collect()}
    expected, totals = {}, {}
    for g, o, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        totals[g] = totals.get(g, 0) + v
        expected[(g, o)] = totals[g]
    assert got == expected


def test_global_row_number_is_a_permutation(spark):
    rng = random.Random(9)
    rows = [(f"id{i:04d}", rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = {r["k"]: r["n"] for r in
           global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "n").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(ordered)}


def test_keep_best_per_key_tie_breaks(spark):
    # Made-up records: equal preference, the smaller second column wins, NULL last.
    rows = [("k1", 1, "b"), ("k1", 1, "a"), ("k1", 2, "0"), ("k2", None, "z"), ("k2", 3, None),
            ("k3", 1, None), ("k3", 1, "x")]
    df = spark.createDataFrame(rows, "k string, p int, s string")
    got = {r["k"]: (r["p"], r["s"]) for r in keep_best_per_key(df, "k", [F.col("p")]).collect()}
    assert got == {"k1": (1, "a"), "k2": (3, None), "k3": (1, "x")}


def test_sessions_cross_bucket_edges(spark):
    # Made-up times: a session that runs across several ten-minute buckets and an hour gap.
    import datetime as dt
    base = dt.datetime(2018, 3, 1, 9, 55, 0)
    minutes = [0, 20, 45, 70, 99, 200, 229, 231, 300]
    rows = [("m", base + dt.timedelta(minutes=m)) for m in minutes] + [("n", base)]
    df = spark.createDataFrame(rows, "merchant_id string, ts timestamp_ntz")
    starts = sorted({r["session_start"] for r in
                     sessionize(df, "merchant_id", "ts", 30 * 60).where("merchant_id = 'm'").collect()})
    assert starts == [base, base + dt.timedelta(minutes=200), base + dt.timedelta(minutes=300)]


def test_equal_times_share_a_session(spark):
    # Made-up times: many sales in the same second, where a session starts.
    import datetime as dt
    first = dt.datetime(2018, 3, 1, 9, 0, 0)
    second = first + dt.timedelta(minutes=31)
    rows = [("m", t, i) for i in range(40) for t in (first, second)]
    df = spark.createDataFrame(rows, "merchant_id string, ts timestamp_ntz, i int").repartition(7, "i")
    got = sessionize(df, "merchant_id", "ts", 30 * 60, bucket_seconds=7200)
    assert {(r["ts"], r["session_start"]) for r in got.collect()} == {(first, first), (second, second)}
