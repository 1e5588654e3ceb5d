"""Medians and previous values of groups against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from merchlens.functions.money import rounded_quotient
from merchlens.operators import lower_median_by_group, previous_by_group


def groups_of(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


def test_medians_and_previous_values_of_a_hot_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", None, "b"]), rng.choice([None, *range(-60, 60)])) for _ in range(3000)]
    rows += [("none", None), ("one", 5)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    medians = {g: sorted(x for x in v if x is not None) for g, v in groups_of(rows).items()}
    want = {g: v[math.ceil(len(v) / 2) - 1] for g, v in medians.items() if v}
    assert {r.g: r.median for r in lower_median_by_group(df, "g", "v").collect()} == want
    known = df.where("v IS NOT NULL AND g IS NOT NULL")
    pairs = {(g, x): before for g, v in medians.items() if g is not None
             for x, before in zip(sorted(set(v)), [None, *sorted(set(v))], strict=False)}
    assert {(r.g, r.v): r.previous for r in previous_by_group(known, "g", "v").collect()} == pairs


def test_quotients_round_half_away_from_zero(spark):
    rows = [(5, 2), (-5, 2), (4, 3), (-4, 3), (10**18, 7), (0, 3), (1, 0)]
    df = spark.createDataFrame(rows, "a long, b long").select(rounded_quotient("a", "b").alias("q"))
    assert [r.q for r in df.collect()] == [3, -3, 1, -1, (2 * 10**18 + 7) // 14, 0, None]
