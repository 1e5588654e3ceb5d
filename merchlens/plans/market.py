"""Where, when and against whom a new merchant would trade.

As in the business analyses, sales are aggregated per merchant id before the
registry is attached, and only aggregated rows are ranked or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.functions.calendar import month_index, month_label_of_index, month_sort_of_index
from merchlens.functions.money import cents, cents_to_money, percent
from merchlens.functions.risk import INSTALLMENTS_ERROR_CODE
from merchlens.operators.ranking import lower_median_by_group, top_k_dense
from merchlens.plans.analyses import per_merchant
from merchlens.plans.installments import PROFIT_SQL
from merchlens.plans.merchants import with_profit
from merchlens.plans.prepare import ENRICHED_SQL, attach_registry
from merchlens.sources.schemas import UNKNOWN_CATEGORY

_PLACE = ["merchant_city_id", "category"]


def _rows() -> Column:
    return F.count(F.lit(1))


def _known_city() -> Column:
    return F.col("merchant_city_id").isNotNull() & (F.col("merchant_city_id") != -1)


def city_category_association(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """How many sales each known merchant city has per known category, against what
    independence of the two would give, and how strongly they depend on each other.

    Every pair of a city and a category has a row, also where they never meet.
    ``cramers_v`` is the same on every row: 0 for no association, 1 for a full
    one, NULL with a single city or category. All sums run over the table of
    pairs, which has as many rows as the result.
    """
    known = facts.where(F.col("category") != UNKNOWN_CATEGORY)
    counts = (per_merchant(known, ["category"], registry, ["merchant_city_id"]).where(_known_city())
              .groupBy(*_PLACE).agg(F.sum("_t").alias("transactions")))
    categories = counts.agg(F.collect_set("category")).scalar()
    pairs = (counts.select("merchant_city_id").distinct().withColumn("all", categories)
             .select("merchant_city_id", F.explode("all").alias("category")))
    table = pairs.join(counts, _PLACE, "left").fillna(0, ["transactions"])
    city, category, every = (Window.partitionBy(*x) for x in (["merchant_city_id"], ["category"], []))
    n = F.sum("transactions").over(every)
    table = table.select(
        *_PLACE, "transactions", n.alias("_n"),
        (F.sum("transactions").over(city).cast("double") * F.sum("transactions").over(category) / n)
        .alias("expected"), F.least(_rows().over(city), _rows().over(category)).alias("_m"))
    squares = F.sum((F.col("transactions") - F.col("expected")) ** 2 / F.col("expected")).over(every)
    return table.select(*_PLACE, "transactions", "expected",
                        (F.col("transactions") / F.col("expected")).alias("lift"),
                        F.sqrt(F.try_divide(squares, F.col("_n") * (F.col("_m") - 1))).alias("cramers_v"))


def market_entry_report(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per known merchant city and category: competitors, trade, the revenue of the
    median competitor, expected profit, and the busiest month and hour.

    Sales are counted once per merchant, category, installment count, month and
    hour. All figures are read from that aggregate, at their own level.
    ``median_merchant_revenue`` is the smallest revenue that at least half of the
    merchants don't exceed. Ties of months and hours go to the earliest.
    """
    known = facts.where(F.col("category") != UNKNOWN_CATEGORY)
    fine = known.groupBy("merchant_id", "category", "installments", month_index("purchase_date").alias("_month"),
                         "hour").agg(_rows().alias("_t"), F.sum(cents("purchase_amount")).alias("_c"))
    placed = attach_registry(fine, registry, ["merchant_city_id"]).where(_known_city())

    own = placed.groupBy(*_PLACE, "merchant_id").agg(
        F.sum("_t").alias("_t"), F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"))
    place = F.struct(*_PLACE).alias("place")
    trade = own.groupBy(*_PLACE).agg(_rows().alias("merchants"), F.sum("_t").alias("transactions"),
                                     F.sum("_c").alias("_c"))
    typical = lower_median_by_group(own.select(place, "_c"), "place", "_c", "_median").select("place.*", "_median")
    sold = F.col("installments") != INSTALLMENTS_ERROR_CODE
    profit = (with_profit(placed.where(sold).groupBy(*_PLACE, "installments").agg(F.sum("_c").alias("_c")))
              .groupBy(*_PLACE).agg(F.sum("_profit").alias("_profit")))

    def busiest(part: str) -> DataFrame:
        counts = (placed.where(F.col(part).isNotNull()).groupBy(*_PLACE, part).agg(F.sum("_t").alias("_t")))
        return counts.groupBy(*_PLACE).agg(F.max_by(part, F.struct("_t", -F.col(part))).alias(f"busiest{part}"))

    found = trade.join(typical, _PLACE, "left")
    for more in (profit, busiest("_month"), busiest("hour")):
        found = found.join(more, _PLACE, "left")
    return found.select(
        *_PLACE, "merchants", "transactions", cents_to_money("_c").alias("revenue"),
        cents_to_money("_median").alias("median_merchant_revenue"),
        F.round("_profit", 2).cast("double").alias("expected_profit"),
        month_sort_of_index("busiest_month").alias("busiest_month"), F.col("busiesthour").alias("busiest_hour"))


def _ranked(facts: DataFrame, registry: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Trade per merchant id, and the top ``k`` names, per month and purchase city."""
    per_id = per_merchant(facts, [month_index("purchase_date").alias("_month"), "city_id"],
                          registry, ["merchant_name"])
    names = per_id.groupBy("_month", "city_id", "merchant_name").agg(F.sum("_c").alias("_total"))
    return per_id, top_k_dense(names, ["_month", "city_id"], "_total", k)


def top_merchant_members(facts: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """The merchant ids behind each of the top ``k`` names per month and purchase city.

    Names rank as in ``top_merchants_by_month_city``; ids that share a name are
    one merchant there. A missing name is one name, and a missing id one id.
    """
    per_id, top = _ranked(facts, registry, k)
    keys = ["_month", "city_id", "merchant_name"]
    top = top.select(*(F.col(c).alias(f"top{c}") for c in keys), "_total")
    same = [per_id[c].eqNullSafe(top[f"top{c}"]) for c in keys]
    return per_id.join(top, same[0] & same[1] & same[2]).select(
        month_label_of_index("_month").alias("month"), "city_id", "merchant_name", "merchant_id",
        F.col("_t").alias("transactions"), cents_to_money("_c").alias("revenue"),
        percent("_c", "_total").alias("share_pct"))


def market_leader_tenure(facts: DataFrame, registry: DataFrame, k: int = 5) -> DataFrame:
    """How long each merchant name holds a place among its purchase city's top ``k``.

    ``months_led`` counts months in which no other name of the city took more;
    ``longest_run`` is the longest row of calendar months on the list.
    """
    _, top = _ranked(facts, registry, k)
    listed = top.where(F.col("_month").isNotNull())
    lead = F.max("_total").over(Window.partitionBy("_month", "city_id"))
    # Months in a row keep their distance to their position among the listed months.
    position = F.row_number().over(Window.partitionBy("city_id", "merchant_name").orderBy("_month"))
    placed = listed.select("city_id", "merchant_name", "_month", F.col("_total").eqNullSafe(lead).alias("_led"),
                           (F.col("_month") - position).alias("_run"))
    runs = placed.groupBy("city_id", "merchant_name", "_run").agg(
        _rows().alias("_n"), F.count_if("_led").alias("_led"), F.min("_month").alias("_first"),
        F.max("_month").alias("_last"))
    return runs.groupBy("city_id", "merchant_name").agg(
        F.sum("_n").alias("months_listed"), F.sum("_led").alias("months_led"), F.max("_n").alias("longest_run"),
        month_sort_of_index(F.min("_first")).alias("first_month"),
        month_sort_of_index(F.max("_last")).alias("last_month"))


# DuckDB statements of the queries above, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"
_KNOWN = f"""(SELECT * FROM ({ENRICHED_SQL})
  WHERE merchant_city_id IS NOT NULL AND merchant_city_id <> -1 AND category <> 'Unknown category')"""

CITY_CATEGORY_ASSOCIATION_SQL = f"""
WITH e AS {_KNOWN},
r AS (SELECT merchant_city_id, count(*) AS r FROM e GROUP BY 1),
c AS (SELECT category, count(*) AS c FROM e GROUP BY 1),
t AS (SELECT merchant_city_id, category, count(*) AS t FROM e GROUP BY 1, 2),
g AS (SELECT r.merchant_city_id, c.category, coalesce(t, 0) AS t, r * c / (SELECT count(*) FROM e) AS x
      FROM r CROSS JOIN c LEFT JOIN t ON t.merchant_city_id = r.merchant_city_id AND t.category = c.category),
v AS (SELECT sqrt(sum((t - x) ** 2 / x) / ((SELECT count(*) FROM e) * nullif(
        least((SELECT count(*) FROM r), (SELECT count(*) FROM c)) - 1, 0))) AS v FROM g)
SELECT merchant_city_id, category, t AS transactions, x AS expected, t / x AS lift, v AS cramers_v FROM g, v"""

MARKET_ENTRY_REPORT_SQL = f"""
WITH e AS (SELECT *, {_CENTS} AS c FROM {_KNOWN}),
own AS (SELECT merchant_city_id, category, merchant_id, coalesce(sum(c), 0) AS c FROM e GROUP BY ALL),
med AS (SELECT merchant_city_id, category, quantile_disc(c, 0.5) AS m FROM own GROUP BY ALL),
pro AS (SELECT merchant_city_id, category, sum({PROFIT_SQL}) AS p FROM e
        WHERE installments <> 999 AND purchase_amount IS NOT NULL GROUP BY ALL),
mon AS (SELECT merchant_city_id, category, month_sort, row_number() OVER (
          PARTITION BY merchant_city_id, category ORDER BY count(*) DESC, month_sort) AS rk
        FROM e WHERE month_sort IS NOT NULL GROUP BY merchant_city_id, category, month_sort),
hrs AS (SELECT merchant_city_id, category, hour, row_number() OVER (
          PARTITION BY merchant_city_id, category ORDER BY count(*) DESC, hour) AS rk
        FROM e WHERE hour IS NOT NULL GROUP BY merchant_city_id, category, hour)
SELECT merchant_city_id, category, count(DISTINCT merchant_id) AS merchants, count(*) AS transactions,
       coalesce(sum(c), 0) / 100.0 AS revenue, any_value(m) / 100.0 AS median_merchant_revenue,
       round(any_value(p), 2) AS expected_profit, any_value(mon.month_sort) AS busiest_month,
       any_value(hrs.hour) AS busiest_hour
FROM e LEFT JOIN med USING (merchant_city_id, category) LEFT JOIN pro USING (merchant_city_id, category)
LEFT JOIN (SELECT * FROM mon WHERE rk = 1) mon USING (merchant_city_id, category)
LEFT JOIN (SELECT * FROM hrs WHERE rk = 1) hrs USING (merchant_city_id, category)
GROUP BY merchant_city_id, category"""

_RANKED = f"""e AS (SELECT *, {_CENTS} AS c FROM ({ENRICHED_SQL})),
n AS (SELECT month, month_sort, city_id, merchant_name, sum(c) AS total, count(*) AS t FROM e GROUP BY ALL),
r AS (SELECT * FROM n QUALIFY dense_rank() OVER (
        PARTITION BY month_sort, city_id ORDER BY total DESC NULLS LAST) <= 5)"""

TOP_MERCHANT_MEMBERS_SQL = f"""
WITH {_RANKED}
SELECT r.month, r.city_id, r.merchant_name, e.merchant_id, count(*) AS transactions, sum(c) / 100.0 AS revenue,
       round(sum(c) * 10000.0 / nullif(any_value(total), 0)) / 100.0 AS share_pct
FROM r JOIN e ON e.month IS NOT DISTINCT FROM r.month AND e.city_id IS NOT DISTINCT FROM r.city_id
  AND e.merchant_name IS NOT DISTINCT FROM r.merchant_name
GROUP BY r.month, r.city_id, r.merchant_name, e.merchant_id"""

MARKET_LEADER_TENURE_SQL = f"""
WITH {_RANKED},
l AS (SELECT *, rank() OVER (PARTITION BY month_sort, city_id ORDER BY total DESC NULLS LAST) = 1 AS led,
             CAST(left(month_sort, 4) AS INT) * 12 + CAST(right(month_sort, 2) AS INT) AS m
      FROM r WHERE month_sort IS NOT NULL),
g AS (SELECT *, m - row_number() OVER (PARTITION BY city_id, merchant_name ORDER BY m) AS run FROM l),
s AS (SELECT *, count(*) OVER (PARTITION BY city_id, merchant_name, run) AS len FROM g)
SELECT city_id, merchant_name, count(*) AS months_listed, count(*) FILTER (WHERE led) AS months_led,
       max(len) AS longest_run, min(month_sort) AS first_month, max(month_sort) AS last_month
FROM s GROUP BY city_id, merchant_name"""
