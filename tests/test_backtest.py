"""The forecast backtest against the same trend in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import median

import pytest

from merchlens.plans import jobs, models
from merchlens.plans.deliveries import COMBINED_HISTORY_SQL
from merchlens.plans.prepare import loaded_purchases_sql
from tests.oracle import duck_rows


def monthly_cents(folder: str, table: str) -> dict:
    sums = defaultdict(int)
    _, rows = duck_rows(folder, f"""SELECT category, year * 12 + month_num - 1, sum(CAST(round(purchase_amount * 100) AS BIGINT))
        FROM ({loaded_purchases_sql(table)}) WHERE category IS NOT NULL AND year IS NOT NULL GROUP BY ALL""")
    for category, month, cents in rows:
        sums[category, month] = int(cents or 0)
    return sums


def money(cents: float) -> float:
    return float((Decimal(cents) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backtest_matches_plain_python(spark, data_root, name):
    folder = os.path.join(data_root, name)
    learned, later = monthly_cents(folder, "purchases"), monthly_cents(folder, f"({COMBINED_HISTORY_SQL})")
    months = range(2017 * 12, 2018 * 12 + 2)
    want = {}
    for category in {c for c, m in learned if m in months}:
        line = [(m, learned.get((category, m), 0)) for m in months]
        slope = median((y - x) / (n - m) for (m, x), (n, y) in combinations(line, 2))
        start, usual = median(y - slope * m for m, y in line), median(y for _, y in line)
        for i, label in enumerate(("2018-03", "2018-04")):
            month = months[-1] + 1 + i
            forecast, actual = start + slope * month, later.get((category, month), 0)
            want[category, label] = [money(x) for x in (
                forecast, usual, actual, abs(forecast - actual), abs(usual - actual))]
    found = {(r.category, r.month_sort): list(r)[2:] for r in jobs.forecast_backtest(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key][1:3] == values[1:3]
        assert found[key] == pytest.approx(values, abs=0.011)


def test_the_delivery_changes_no_forecast(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    old, new = jobs.purchases(spark, folder), jobs.new_purchases(spark, folder)
    columns = ["category", "month_sort", "forecast", "baseline"]
    runs = [models.forecast_backtest(old, x).select(*columns).collect() for x in (new, new.limit(0))]
    assert sorted(runs[0]) == sorted(runs[1])
