"""What single purchases tell about merchants and places over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.calendar import (
    month_index,
    month_sort_of_index,
    wall_clock_seconds,
    with_parsed_time,
)
from merchlens.functions.money import cents, cents_to_money, percent, rounded_quotient
from merchlens.functions.risk import MONTHLY_DEFAULT_RATE
from merchlens.operators.ranking import previous_by_group
from merchlens.plans.analyses import per_merchant
from merchlens.plans.prepare import (
    DEDUPED_MERCHANTS_SQL,
    ENRICHED_SQL,
    dedupe_merchants,
    loaded_purchases_sql,
)
from merchlens.sources.schemas import PURCHASE_COLUMNS


def _rows() -> Column:
    return F.count(F.lit(1))


def merchant_repeat_rate(purchases: DataFrame) -> DataFrame:
    """Share of each merchant id's purchases that share an hour, or a day, with another one.

    Rows delivered twice count once; rows without merchant id or time are left out.
    """
    distinct = purchases.select(*PURCHASE_COLUMNS).distinct()
    hours = (with_parsed_time(distinct).groupBy("merchant_id", F.date_trunc("hour", "_ts").alias("_hour"))
             .agg(_rows().alias("_n")).where(F.col("merchant_id").isNotNull() & F.col("_hour").isNotNull()))
    several = F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
    days = hours.groupBy("merchant_id", F.to_date("_hour").alias("_day")).agg(
        F.sum("_n").alias("_n"), several.alias("_hourly"))
    return days.groupBy("merchant_id").agg(
        F.sum("_n").alias("purchases"), F.sum("_hourly").alias("_hourly"), several.alias("_daily")).select(
        "merchant_id", "purchases", percent("_hourly", "purchases").alias("repeat_hour_pct"),
        percent("_daily", "purchases").alias("repeat_day_pct"))


def locate_unknown_merchants(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Where registry merchants of unknown city (-1) probably are: the city with most of their
    purchases (ties to the smallest), and its share of those with a known city."""
    unknown = dedupe_merchants(merchants).where(F.col("city_id") == -1).select("merchant_id")
    per_city = (purchases.where(F.col("city_id") != -1).groupBy("merchant_id", "city_id")
                .agg(_rows().alias("_n")))
    likely = per_city.groupBy("merchant_id").agg(
        F.max_by("city_id", F.struct("_n", -F.col("city_id"))).alias("likely_city_id"),
        F.sum("_n").alias("_all"), F.max("_n").alias("_most"))
    return unknown.join(likely, "merchant_id", "left").select(
        "merchant_id", "likely_city_id", F.coalesce("_all", F.lit(0)).alias("located_purchases"),
        (F.col("_most") / F.col("_all")).alias("city_share"))


def previous_merchant_purchase(purchases: DataFrame, delivery: DataFrame) -> DataFrame:
    """Every delivered purchase with its merchant's last earlier one, and the seconds between.

    Earlier means strictly before, anywhere in history or delivery. Times are
    reduced to distinct ones per merchant and looked up in order by
    ``previous_by_group``, so a merchant with a large part of all rows is spread
    over many tasks. Rows without merchant id or readable time are left out.
    """
    def timed(rows: DataFrame) -> DataFrame:
        return with_parsed_time(rows).select("merchant_id", F.col("_ts").alias("_time"), "purchase_amount").where(
            F.col("merchant_id").isNotNull() & F.col("_time").isNotNull())

    new = timed(delivery)
    times = timed(purchases).unionByName(new).select("merchant_id", "_time")
    before = previous_by_group(times, "merchant_id", "_time", "previous_purchase")
    return new.join(before, ["merchant_id", "_time"]).select(
        "merchant_id", F.col("_time").alias("purchase_date"), "purchase_amount", "previous_purchase",
        (wall_clock_seconds("_time") - wall_clock_seconds("previous_purchase")).alias("silent_seconds"))


def installment_cash_flow(purchases: DataFrame, default_rate: float = MONTHLY_DEFAULT_RATE,
                          longest: int = 12) -> DataFrame:
    """Money due to each merchant id per month from its installment plans, and after defaults.

    A plan of n parts pays one a month, the first at once. A defaulter still pays
    the first half of them, rounded down; later parts count with the probability
    that nobody defaults. Purchases are summed per merchant, month and number of
    parts before the parts are laid out. Rows without merchant id, amount, time or
    a count of at most ``longest`` are left out.
    """
    n = F.greatest("installments", F.lit(1))
    plans = (with_parsed_time(purchases.where(
        F.col("merchant_id").isNotNull() & F.col("purchase_amount").isNotNull() & (F.col("installments") <= longest)))
        .groupBy("merchant_id", month_index("_ts").alias("_month"), n.alias("_n"))
        .agg(F.sum(cents("purchase_amount")).alias("_c")).where(F.col("_month").isNotNull()))
    parts = plans.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_k"))
    part = F.col("_c") / F.lit(100.0) / F.col("_n")
    sure = (F.col("_n") == 1) | (F.col("_k") <= F.floor(F.col("_n") / 2))
    paid = F.when(sure, 1.0).otherwise(F.pow(F.lit(1 - default_rate), F.col("_n")))
    return (parts.groupBy("merchant_id", (F.col("_month") + F.col("_k") - 1).alias("_due"))
            .agg(F.sum(part).alias("due"), F.sum(part * paid).alias("expected"))
            .select("merchant_id", month_sort_of_index("_due").alias("due_month"), "due", "expected"))


def explain_revenue_change(purchases: DataFrame) -> DataFrame:
    """Each purchase city's revenue against the month before, split by what changed it.

    The difference is the revenue of merchants that are new to the city, less
    that of merchants lost, and for the others what more purchases at the old
    average ticket explain (volume) and the rest (ticket). Every month of a
    merchant counts once as itself and once as the month before the next, so
    one grouping brings both together without a join.
    """
    own = (with_parsed_time(purchases.where(F.col("purchase_amount").isNotNull()))
           .groupBy("city_id", "merchant_id", month_index("_ts").alias("_month"))
           .agg(_rows().alias("n"), F.sum(cents("purchase_amount")).alias("r"))
           .where(F.col("_month").isNotNull()))
    zero = F.lit(0).cast("long")
    both = F.explode(F.array(
        F.struct(F.col("_month").alias("m"), F.col("n").alias("n1"), F.col("r").alias("r1"),
                 zero.alias("n0"), zero.alias("r0")),
        F.struct((F.col("_month") + 1).alias("m"), zero.alias("n1"), zero.alias("r1"),
                 F.col("n").alias("n0"), F.col("r").alias("r0"))))
    sums = [F.sum(c).alias(c) for c in ("n0", "r0", "n1", "r1")]
    merchants = own.select("city_id", "merchant_id", both.alias("x")).select(
        "city_id", "merchant_id", "x.*").groupBy("city_id", "merchant_id", "m").agg(*sums)
    stayed = (F.col("n0") > 0) & (F.col("n1") > 0)
    cities = merchants.groupBy("city_id", "m").agg(
        F.sum("r0").alias("before"), F.sum("r1").alias("now"),
        F.sum(F.when(F.col("n0") == 0, F.col("r1")).otherwise(0)).alias("new"),
        F.sum(F.when(F.col("n1") == 0, -F.col("r0")).otherwise(0)).alias("lost"),
        *[F.sum(F.when(stayed, F.col(c)).otherwise(0)).cast("decimal(19,0)").alias(c)
          for c in ("n0", "r0", "n1", "r1")])
    span = own.agg(F.min("_month").alias("first"), F.max("_month").alias("last"))
    inside = ((F.col("m") > span.select("first").scalar()) & (F.col("m") <= span.select("last").scalar()))
    volume = rounded_quotient((F.col("n1") - F.col("n0")) * F.col("r0"), "n0")
    ticket = rounded_quotient(F.col("r1") * F.col("n0") - F.col("n1") * F.col("r0"), "n0")
    money = {"previous_revenue": F.col("before"), "revenue": F.col("now"), "from_new": F.col("new"),
             "from_lost": F.col("lost"), "from_volume": F.coalesce(volume, zero), "from_ticket": F.coalesce(ticket, zero)}
    return cities.where(inside).select("city_id", month_sort_of_index("m").alias("month_sort"),
                                       *[cents_to_money(c).alias(name) for name, c in money.items()])


def opening_hours_by_city(facts: DataFrame, registry: DataFrame, share: int = 80) -> DataFrame:
    """The shortest part of the day that holds ``share`` percent of each merchant city's purchases.

    A part is 1 to 24 whole hours in a row and may pass midnight. Ties go to the
    part with most purchases, then to the earliest. Purchases at exactly
    midnight carry a date without a time and are left out, as are those of
    merchants without a known city.
    """
    clock = F.when(wall_clock_seconds("purchase_date") % 86400 != 0, F.col("hour")).alias("_hour")
    hours = (per_merchant(facts, [clock], registry, ["merchant_city_id"])
             .where(F.col("_hour").isNotNull() & (F.col("merchant_city_id") != -1))
             .groupBy("merchant_city_id").agg(
                 F.sum("_t").alias("transactions"),
                 *[F.sum(F.when(F.col("_hour") == h, F.col("_t")).otherwise(0)).alias(f"_{h}") for h in range(24)]))
    day = F.array(*[f"_{h}" for h in range(24)])
    upto = F.transform(F.sequence(F.lit(0), F.lit(47)), lambda i: F.aggregate(
        F.slice(F.concat(day, day), 1, i + 1), F.lit(0).cast("long"), lambda a, x: a + x))
    spans = (hours.select("merchant_city_id", "transactions", upto.alias("_upto"),
                          F.explode(F.sequence(F.lit(1), F.lit(24))).alias("hours_open"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("opens_at")))
    end = F.element_at("_upto", F.col("opens_at") + F.col("hours_open"))
    covered = end - F.when(F.col("opens_at") > 0, F.try_element_at("_upto", F.col("opens_at"))).otherwise(0)
    enough = spans.withColumn("_in", covered).where(F.col("_in") * 100 >= F.col("transactions") * share)
    best = enough.groupBy("merchant_city_id", "transactions").agg(
        F.min(F.struct("hours_open", (-F.col("_in")).alias("_out"), "opens_at")).alias("best"))
    return best.select("merchant_city_id", "best.opens_at", "best.hours_open", "transactions",
                       (F.lit(-100.0) * F.col("best._out") / F.col("transactions")).alias("covered_pct"))


# DuckDB statements of the queries above, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"
_TIMED = loaded_purchases_sql("purchases")

MERCHANT_REPEAT_RATE_SQL = f"""
WITH p AS ({loaded_purchases_sql("(SELECT DISTINCT * FROM purchases)")}),
c AS (SELECT merchant_id, count(*) OVER (PARTITION BY merchant_id, date_trunc('hour', purchase_date)) AS h,
             count(*) OVER (PARTITION BY merchant_id, CAST(purchase_date AS DATE)) AS d
      FROM p WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL)
SELECT merchant_id, count(*) AS purchases,
       round(count(*) FILTER (WHERE h > 1) * 10000.0 / count(*)) / 100.0 AS repeat_hour_pct,
       round(count(*) FILTER (WHERE d > 1) * 10000.0 / count(*)) / 100.0 AS repeat_day_pct
FROM c GROUP BY merchant_id"""

LOCATE_UNKNOWN_MERCHANTS_SQL = f"""
WITH n AS (SELECT merchant_id, city_id, count(*) AS n FROM purchases WHERE city_id <> -1 GROUP BY ALL),
b AS (SELECT *, sum(n) OVER (PARTITION BY merchant_id) AS t FROM n
      QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, city_id) = 1)
SELECT m.merchant_id, b.city_id AS likely_city_id, coalesce(t, 0) AS located_purchases, n / t AS city_share
FROM ({DEDUPED_MERCHANTS_SQL}) m LEFT JOIN b ON m.merchant_id = b.merchant_id WHERE m.city_id = -1"""

PREVIOUS_MERCHANT_PURCHASE_SQL = f"""
WITH d AS (SELECT merchant_id, purchase_date AS t, purchase_amount FROM ({loaded_purchases_sql("new_purchases")})
           WHERE merchant_id IS NOT NULL AND purchase_date IS NOT NULL),
h AS (SELECT merchant_id, purchase_date AS before FROM ({_TIMED})
      WHERE purchase_date IS NOT NULL UNION SELECT merchant_id, t FROM d)
SELECT d.merchant_id, d.t AS purchase_date, purchase_amount, before AS previous_purchase,
       date_diff('second', before, t) AS silent_seconds
FROM d ASOF LEFT JOIN h ON d.merchant_id = h.merchant_id AND d.t > h.before"""

INSTALLMENT_CASH_FLOW_SQL = f"""
WITH p AS (SELECT merchant_id, purchase_amount AS a, greatest(installments, 1) AS n, purchase_date AS t
           FROM ({_TIMED}) WHERE merchant_id IS NOT NULL AND purchase_amount IS NOT NULL
             AND purchase_date IS NOT NULL AND installments <= 12),
k AS (SELECT *, unnest(range(1, n + 1)) AS k FROM p)
SELECT merchant_id, strftime(date_trunc('month', t) + to_months(CAST(k - 1 AS INTEGER)), '%Y-%m') AS due_month,
       sum(a / n) AS due, sum(a / n * CASE WHEN n = 1 OR k <= n // 2 THEN 1 ELSE pow(0.771, n) END) AS expected
FROM k GROUP BY ALL"""

EXPLAIN_REVENUE_CHANGE_SQL = f"""
WITH g AS (SELECT city_id, merchant_id, year * 12 + month_num - 1 AS m, count(*) AS n, sum({_CENTS}) AS r
           FROM ({_TIMED}) WHERE purchase_amount IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.city_id, b.city_id) AS city_id, coalesce(a.m, b.m + 1) AS m, a.n AS n1, a.r AS r1,
             b.n AS n0, b.r AS r0
      FROM g a FULL JOIN g b ON a.city_id = b.city_id AND a.m = b.m + 1
        AND coalesce(a.merchant_id, '') = coalesce(b.merchant_id, '')),
s AS (SELECT city_id, m, coalesce(sum(r0), 0) AS before, coalesce(sum(r1), 0) AS now,
             coalesce(sum(r1) FILTER (WHERE n0 IS NULL), 0) AS new,
             coalesce(-sum(r0) FILTER (WHERE n1 IS NULL), 0) AS lost,
             sum(n0) FILTER (WHERE n1 > 0 AND n0 > 0) AS n0, sum(r0) FILTER (WHERE n1 > 0 AND n0 > 0) AS r0,
             sum(n1) FILTER (WHERE n1 > 0 AND n0 > 0) AS n1, sum(r1) FILTER (WHERE n1 > 0 AND n0 > 0) AS r1
      FROM j GROUP BY ALL)
SELECT city_id, lpad(CAST(m // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST(m % 12 + 1 AS VARCHAR), 2, '0')
         AS month_sort, before / 100.0 AS previous_revenue, now / 100.0 AS revenue, new / 100.0 AS from_new,
       lost / 100.0 AS from_lost, coalesce(round((n1 - n0) * r0 / n0), 0) / 100.0 AS from_volume,
       coalesce(round((r1 * n0 - n1 * r0) / n0), 0) / 100.0 AS from_ticket
FROM s WHERE m > (SELECT min(m) FROM g) AND m <= (SELECT max(m) FROM g)"""

OPENING_HOURS_BY_CITY_SQL = f"""
WITH e AS (SELECT merchant_city_id AS c, hour AS h FROM ({ENRICHED_SQL})
           WHERE merchant_city_id <> -1 AND purchase_date IS NOT NULL
             AND purchase_date <> date_trunc('day', purchase_date)),
n AS (SELECT c, count(*) AS n FROM e GROUP BY c),
s AS (SELECT n.c, n.n, o.o, l.l, (SELECT count(*) FROM e WHERE e.c = n.c AND (e.h - o.o + 24) % 24 < l.l) AS k
      FROM n, range(24) o(o), range(1, 25) l(l))
SELECT c AS merchant_city_id, CAST(o AS INTEGER) AS opens_at, CAST(l AS INTEGER) AS hours_open, n AS transactions,
       100.0 * k / n AS covered_pct
FROM s WHERE k * 100 >= 80 * n QUALIFY row_number() OVER (PARTITION BY c ORDER BY l, k DESC, o) = 1"""
