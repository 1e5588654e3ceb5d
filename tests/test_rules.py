"""Hand-sized tables that pin the null, tie, rounding and time rules."""

from __future__ import annotations

import datetime as dt

import pytest

from merchlens.plans import analyses, installments, prepare, profile
from merchlens.sources.schemas import MERCHANTS_SCHEMA, PURCHASES_SCHEMA

# Made-up registry: m1 and m2 repeat, m2 and m4 share a name, m3 has none, m5 never trades.
MERCHANTS = [
    ("m1", "Alder", 10, 1, "C"),
    ("m1", "Alder Prime", 10, 1, "A"),
    ("m2", "Birch", -1, -1, "E"),
    ("m2", "Birch Two", -1, -1, None),
    ("m3", None, 10, 1, "B"),
    ("m4", "Birch", -1, -1, "D"),
    ("m5", "Idle", 20, 2, "A"),
]

# Made-up purchases: an unmatched id (m9), a NULL id, the 999 code, a NULL count.
PURCHASES = [
    ("m1", "2017-01-05 08:15:00", 100.00, 1, 1, "A", 0),
    ("m1", "2017-01-20 13:00:00", 300.00, 1, 1, "A", 1),
    ("m2", "2017-01-07 13:30:00", 150.00, 1, 1, "B", 2),
    ("m4", "2017-01-08 00:00:00", 250.00, 1, 1, None, 3),
    ("m3", "2017-01-31 23:59:59", 50.00, 1, -1, "A", 999),
    ("m9", "2017-02-01 00:00:00", 80.00, 2, 2, "B", None),
    (None, "2017-02-02 17:00:00", -20.00, 2, 2, "C", 1),
    ("m1", "2017-04-10 09:00:00", 0.00, 2, 2, "A", 12),
]


def _merchants(spark, rows=MERCHANTS):
    full = []
    for mid, name, city, state, band in rows:
        rec = {f.name: None for f in MERCHANTS_SCHEMA.fields}
        rec.update(merchant_id=mid, merchant_name=name, city_id=city, state_id=state,
                   most_recent_sales_range=band, merchant_group_id=1,
                   merchant_category_id=1, subsector_id=1)
        full.append(tuple(rec[f.name] for f in MERCHANTS_SCHEMA.fields))
    return spark.createDataFrame(full, MERCHANTS_SCHEMA)


def _purchases(spark, rows=PURCHASES):
    return spark.createDataFrame([r + (7, 8) for r in rows], PURCHASES_SCHEMA)


@pytest.fixture()
def tables(spark):
    p, m = _purchases(spark), _merchants(spark)
    return prepare.prepared_facts(p), prepare.registry_attributes(m), p, m


def test_dedupe_prefers_best_band_then_name(spark):
    kept = {r["merchant_id"]: r["merchant_name"]
            for r in prepare.dedupe_merchants(_merchants(spark)).collect()}
    assert kept == {"m1": "Alder Prime", "m2": "Birch", "m3": None, "m4": "Birch", "m5": "Idle"}


def test_dedupe_is_idempotent(spark):
    once = prepare.dedupe_merchants(_merchants(spark))
    twice = prepare.dedupe_merchants(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_enrichment_names_by_id_when_missing(spark):
    e = prepare.enrich_transactions(_purchases(spark), _merchants(spark)).collect()
    assert len(e) == 8
    names = {(r["merchant_id"], r["merchant_name"]) for r in e}
    assert ("m3", "m3") in names and ("m9", "m9") in names and (None, None) in names
    assert {r["category"] for r in e} == {"A", "B", "C", "Unknown category"}


def test_top_merchants_keep_ties(tables):
    facts, registry, _, _ = tables
    out = analyses.top_merchants_by_month_city(facts, registry, k=1)
    jan = {(r["merchant_name"], r["purchase_total"], r["no_of_sales"])
           for r in out.collect() if r["month"] == "Jan 2017" and r["city_id"] == 1}
    assert jan == {("Alder Prime", 400.0, 2), ("Birch", 400.0, 2)}


def test_peak_hours(tables):
    facts, _, _, _ = tables
    got = {}
    for r in analyses.peak_hours_by_category(facts).collect():
        got.setdefault(r["category"], set()).add(r["hour"])
    assert got == {"A": {"0800", "1300", "2300"}, "B": {"0000", "1300"}, "C": {"1700"},
                   "Unknown category": {"0000"}}


def test_city_summary_and_mix(tables):
    facts, registry, _, _ = tables
    summary = {tuple(r) for r in analyses.city_summary(facts, registry).collect()}
    assert summary == {(10, 2, 4), (None, 1, 2), (-1, 1, 2)}
    mix = {tuple(r) for r in analyses.city_category_mix(facts, registry).collect()}
    assert mix == {(None, "B", 1, None), (None, "C", 1, None), (-1, "B", 1, 50.0),
                   (-1, "Unknown category", 1, 50.0), (10, "A", 4, 100.0)}


def test_installment_summary_and_detail(tables):
    facts, _, _, _ = tables
    summary = {tuple(r) for r in installments.installment_summary(facts).collect()}
    assert summary == {("installment", 3, 400.0, 133.33, -20.70, -6.90),
                       ("single", 3, 380.0, 126.67, 95.0, 31.67)}
    detail = {r["installments"]: r for r in installments.installment_detail(facts).collect()}
    assert sorted(detail) == [0, 1, 2, 3, 12]
    assert detail[12]["effective_margin_pct"] is None
    assert detail[2]["cumulative_default_pct"] == 40.56


def test_profiles(tables):
    _, _, p, m = tables
    card = profile.profile_cardinality(p, m).first()
    assert (card["merchant_ids"], card["cities"], card["states"], card["categories"]) == (6, 2, 3, 4)
    orphans = profile.profile_orphan_keys(p, m).first()
    assert (orphans["purchase_only_ids"], orphans["registry_only_ids"]) == (2, 1)
    dup = profile.profile_duplicate_keys(m).first()
    assert tuple(dup) == (7, 5, 2)
    flags = {r["installment_flag"]: r["transactions"]
             for r in profile.profile_installment_flag(p).collect()}
    assert flags == {"yes": 4, "no": 4}


def test_time_rules(spark):
    # Made-up times: a malformed one, a daylight-saving gap in New York, padding.
    rows = [("x", t, 1.0, 1, 1, "A", 0) for t in
            ["2017-03-12 02:30:00", "2017-02-30 10:00:00", " 2017-05-01\t", "n/a", None,
             "2017-01-07T10:00:00", "2017-01-07 10:00:00\n", "\t 2017-01-07 10:00:00 ",
             "2017-1-07 10:00:00", "2017-01-07 24:00:00", ""]]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [(r["purchase_date"], r["hour"], r["month"]) for r in
               prepare.load_purchases(_purchases(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.datetime(2017, 3, 12, 2, 30), 2, "Mar 2017"), (None, None, None),
                   (dt.datetime(2017, 5, 1, 0, 0), 0, "May 2017"), (None, None, None),
                   (None, None, None), (None, None, None), (None, None, None),
                   (dt.datetime(2017, 1, 7, 10, 0), 10, "Jan 2017"), (None, None, None),
                   (None, None, None), (None, None, None)]


def test_half_cent_means_round_away_from_zero(spark):
    # Made-up amounts whose exact means sit on half cents.
    rows = [("a", "2017-01-01 00:00:00", v, 1, s, "A", 0) for v, s in
            [(1.00, 1), (1.01, 1), (-1.00, 2), (-1.01, 2), (0.29, 3), (0.28, 3), (None, 3)]]
    facts = prepare.prepared_facts(_purchases(spark, rows))
    registry = prepare.registry_attributes(_merchants(spark))
    got = {r["state_id"]: r["average_amount"]
           for r in analyses.avg_ticket_by_merchant_state(facts, registry).collect()}
    assert got == {1: 1.01, 2: -1.01, 3: 0.29}
