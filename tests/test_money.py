"""Money helpers round exactly: compared with fractions over many random groups."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from merchlens.functions.money import cents, cents_to_money, mean_money, percent


def _half_away(x: Fraction, places: int = 2) -> float:
    scaled = x * 10 ** places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return float((whole if scaled >= 0 else -whole) / Fraction(10 ** places))


def test_means_and_shares_round_exactly(spark):
    rng = random.Random(2024)
    rows = []
    for g in range(3000):
        size = rng.choice([1, 2, 3, 4, 8, 16, 40])
        for _ in range(size):
            c = rng.choice([rng.randint(-500, 500), rng.randint(-10**9, 10**9), 5, -5, 0])
            rows.append((g, c / 100 if rng.random() > 0.03 else None))
    df = spark.createDataFrame(rows, "g int, amount double")
    agg = (df.groupBy("g").agg(F.sum(cents("amount")).alias("c"), F.count("amount").alias("n"),
                               F.count(F.lit(1)).alias("rows"))
           .select("g", cents_to_money("c").alias("total"), mean_money("c", "n").alias("mean"),
                   percent(F.col("n"), F.col("rows")).alias("pct")))
    got = {r["g"]: r for r in agg.collect()}
    groups = {}
    for g, a in rows:
        groups.setdefault(g, []).append(a)
    for g, amounts in groups.items():
        known = [Fraction(round(a * 100)) for a in amounts if a is not None]
        r = got[g]
        if known:
            assert r["total"] == float(sum(known) / 100)
            assert r["mean"] == _half_away(sum(known) / 100 / len(known))
        else:
            assert r["total"] is None and r["mean"] is None
        assert r["pct"] == _half_away(Fraction(100 * len(known), len(amounts)))
