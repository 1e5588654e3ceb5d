"""Checks of amounts and of deliveries against what is usual."""

from __future__ import annotations

import os
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.calendar import parse_wall_clock
from merchlens.functions.money import cents, cents_to_money
from merchlens.operators.ranking import lower_median_by_group, running_total_by_group
from merchlens.plans.prepare import WALL_CLOCK_SQL
from merchlens.sources.schemas import PURCHASE_COLUMNS, PURCHASES_SCHEMA


def outlier_purchases(purchases: DataFrame, factor: int = 100) -> DataFrame:
    """Purchases whose amount, without its sign, is over ``factor`` times the median of their category.

    Category is the raw text, NULL being one; one whose median isn't positive
    lists nothing. ``category_median`` and ``merchant_median`` (NULL without a
    merchant id) tell an expensive merchant from an error. The few outliers are
    found first, and only their merchants' medians are worked out.

    Categories are few, so their medians go to every task and no purchase moves
    to meet them. Amounts are counted per merchant before they meet the outliers'
    merchants, so one that makes most of the sales fills no task.
    """
    rows = purchases.select(*PURCHASE_COLUMNS, cents("purchase_amount").alias("_c"))
    usual = lower_median_by_group(rows, "category", "_c", "_category").withColumnRenamed("category", "_of")
    found = rows.join(F.broadcast(usual), rows["category"].eqNullSafe(usual["_of"])).where(
        (F.col("_category") > 0) & (F.abs("_c") > F.lit(factor) * F.col("_category")))
    named = found.where(F.col("merchant_id").isNotNull()).select("merchant_id").distinct()
    amounts = rows.groupBy("merchant_id", "_c").agg(F.count(F.lit(1)).alias("_rows"))
    own = lower_median_by_group(amounts.join(named, "merchant_id", "left_semi"), "merchant_id", "_c", "_merchant",
                                count="_rows")
    return found.join(own, "merchant_id", "left").select(
        *PURCHASE_COLUMNS, cents_to_money("_category").alias("category_median"),
        cents_to_money("_merchant").alias("merchant_median"))


#: What a delivery is compared by: every column but the time, and the hour of the time.
DRIFT_FEATURES = [c for c in PURCHASE_COLUMNS if c != "purchase_date"] + ["hour"]


def _feature(name: str) -> Column:
    return F.hour(parse_wall_clock("purchase_date")) if name == "hour" else F.col(name)


def delivery_drift(history: DataFrame, delivery: DataFrame,
                   features: list[str] = DRIFT_FEATURES) -> DataFrame:
    """How a delivery differs from the history, column by column.

    Per feature: the percentage of NULLs in both, the percentage of delivered
    rows with a value that the history never has, and a distance from 0 (same
    distribution) to 1. For amounts this is the largest difference between the
    shares of rows up to any amount, for other features half the sum of all
    differences between the shares of a value. A divisor of 0 gives NULL.

    Each feature reads its own column alone and is reduced to counts per value
    before the two sides meet. Running counts over amounts come from
    ``running_total_by_group``, never from one task.
    """
    def totals(rows: DataFrame) -> tuple[int, dict[str, int]]:
        counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_feature(f)).alias(f) for f in features])
        found = counts.first().asDict()
        return found.pop("_rows"), found

    (held, held_values), (new, new_values) = totals(history), totals(delivery)

    def percentage(part: Column | int, whole: int) -> Column:
        part = part if isinstance(part, Column) else F.lit(part)
        return F.lit(100.0) * part / F.lit(whole) if whole else F.lit(None).cast("double")

    def compared(name: str) -> DataFrame:
        value = _feature(name).alias("value")
        sides = (history.select(value, F.lit(1).alias("h"), F.lit(0).alias("d"))
                 .unionByName(delivery.select(value, F.lit(0).alias("h"), F.lit(1).alias("d"))))
        counts = (sides.where(F.col("value").isNotNull()).groupBy("value")
                  .agg(F.sum("h").alias("h"), F.sum("d").alias("d")))
        # Shares are compared over their common denominator, in whole numbers.
        n, m = max(held_values[name], 1), max(new_values[name], 1)
        apart = (F.col("h").cast("decimal(19,0)") * F.lit(m) - F.col("d").cast("decimal(19,0)") * F.lit(n)).cast(
            "decimal(38,0)")
        counts = counts.select("value", "h", "d", apart.alias("apart"))
        if name == "purchase_amount":
            counts = running_total_by_group(counts.withColumn("all", F.lit(0)), "all", "value", "apart", "ahead")
            distance = F.max(F.abs("ahead")).cast("double")
        else:
            distance = F.sum(F.abs("apart")).cast("double") / 2
        distance = distance / (float(n) * m) if held_values[name] and new_values[name] else F.lit(None).cast("double")
        unseen = F.coalesce(F.sum(F.when(F.col("h") == 0, F.col("d"))), F.lit(0))
        return counts.agg(
            F.lit(name).alias("feature"), percentage(held - held_values[name], held).alias("history_null_pct"),
            percentage(new - new_values[name], new).alias("delivery_null_pct"),
            percentage(unseen, new).alias("unseen_pct"), distance.alias("distance"))

    return reduce(DataFrame.unionByName, map(compared, features))


#: Columns that can be repaired, in table order.
REPAIRED_COLUMNS = ["merchant_id", "purchase_date", "state_id", "category"]

_DAY_FIRST = r"^\s*([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\s*\z"


def _id_repairs(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Ids without a registry record, with the plain form of them that has one."""
    known = merchants.select("merchant_id").distinct()
    plain = F.translate(F.regexp_replace("merchant_id", r"^\s+|\s+\z", ""), string.ascii_uppercase,
                        string.ascii_lowercase)
    return (purchases.select("merchant_id").distinct().join(known, "merchant_id", "left_anti")
            .select(F.col("merchant_id").alias("_from"), plain.alias("merchant_id"))
            .join(known, "merchant_id").select("_from", F.col("merchant_id").alias("_id")))


def repair_purchases(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every purchase with the faults mended that have one plausible cause.

    An id without a registry record takes its form without white space around it
    and with small letters, if that has one. A time that doesn't parse but reads
    ``dd/MM/yyyy HH:mm`` is that time. Categories a, b and c become capitals. An
    unknown state (-1) of a known city becomes the state that most purchases of
    the city carry, ties going to the smallest. ``repaired`` names the mended
    columns. Repairs of ids and states are worked out on distinct values and
    joined as small tables.
    """
    states = (purchases.where((F.col("city_id") != -1) & (F.col("state_id") != -1))
              .groupBy("city_id", "state_id").agg(F.count(F.lit(1)).alias("_n"))
              .groupBy("city_id").agg(F.max_by("state_id", F.struct("_n", -F.col("state_id"))).alias("_state")))
    ids = _id_repairs(purchases, merchants)
    rows = (purchases.select(*PURCHASE_COLUMNS, parse_wall_clock("purchase_date").alias("_time"))
            .join(ids, F.col("merchant_id") == F.col("_from"), "left").join(states, "city_id", "left"))
    text = F.regexp_replace("purchase_date", _DAY_FIRST, "$3-$2-$1 $4:00")
    other = F.when(F.col("purchase_date").rlike(_DAY_FIRST), text.try_cast("timestamp_ntz"))
    mended = {
        "merchant_id": F.col("_id"),
        "purchase_date": F.when(F.col("_time").isNull(), other),
        "state_id": F.when((F.col("state_id") == -1) & (F.col("city_id") != -1), F.col("_state")),
        "category": F.when(F.col("category").isin("a", "b", "c"), F.upper("category")),
    }
    names = F.array(*[F.when(mended[c].isNotNull(), c) for c in REPAIRED_COLUMNS])
    as_was = {"purchase_date": F.col("_time")}
    return rows.select(*[F.coalesce(mended[c], as_was.get(c, F.col(c))).alias(c) if c in mended else F.col(c)
                         for c in PURCHASE_COLUMNS], F.array_join(names, ",").alias("repaired"))


def write_repaired(purchases: DataFrame, merchants: DataFrame, out_dir: str) -> DataFrame:
    """Write the repaired purchases and the number of repairs per column; return the purchases.

    ``<out>/purchases.parquet`` has the raw layout, with times as text, so that
    every analysis reads it as it reads an export. ``<out>/repairs`` has one row
    per column. ``<out>/repaired.parquet`` is what is returned.
    """
    spark, path = purchases.sparkSession, os.path.join(out_dir, "repaired.parquet")
    repair_purchases(purchases, merchants).write.mode("overwrite").parquet(path)
    repaired = spark.read.parquet(path)
    (repaired.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PURCHASES_SCHEMA])
     .write.mode("overwrite").parquet(os.path.join(out_dir, "purchases.parquet")))
    has = F.split("repaired", ",")
    counts = repaired.agg(*[F.count_if(F.array_contains(has, c)).alias(c) for c in REPAIRED_COLUMNS])
    (counts.unpivot([], REPAIRED_COLUMNS, "column", "repairs")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "repairs")))
    return repaired


# DuckDB statements of the queries above, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"
_MEDIAN = f"quantile_disc({_CENTS}, 0.5)"

OUTLIER_PURCHASES_SQL = f"""
WITH c AS (SELECT category, {_MEDIAN} AS m FROM purchases GROUP BY category),
o AS (SELECT merchant_id, {_MEDIAN} AS m FROM purchases WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT p.*, c.m / 100.0 AS category_median, o.m / 100.0 AS merchant_median
FROM purchases p JOIN c ON p.category IS NOT DISTINCT FROM c.category
LEFT JOIN o ON p.merchant_id = o.merchant_id
WHERE c.m > 0 AND abs({_CENTS}) > 100 * c.m"""


def _drift_sql(name: str) -> str:
    value = f"hour({WALL_CLOCK_SQL.format(col='purchase_date')})" if name == "hour" else name
    distance = ("max(abs(ahead))" if name == "purchase_amount"
                else "sum(abs(h / hn::DOUBLE - d / dn::DOUBLE)) / 2")
    return f"""
SELECT '{name}' AS feature, 100.0 * (SELECT count(*) - count({value}) FROM purchases)
         / (SELECT count(*) FROM purchases) AS history_null_pct,
       100.0 * (SELECT count(*) - count({value}) FROM new_purchases)
         / (SELECT count(*) FROM new_purchases) AS delivery_null_pct,
       100.0 * coalesce(sum(d) FILTER (WHERE h = 0), 0) / (SELECT count(*) FROM new_purchases) AS unseen_pct,
       {distance} AS distance
FROM (SELECT *, sum(h / hn::DOUBLE - d / dn::DOUBLE) OVER (ORDER BY v) AS ahead
      FROM (SELECT *, sum(h) OVER () AS hn, sum(d) OVER () AS dn
            FROM (SELECT v, count(*) FILTER (WHERE s = 0) AS h, count(*) FILTER (WHERE s = 1) AS d
                  FROM (SELECT {value} AS v, 0 AS s FROM purchases
                        UNION ALL SELECT {value}, 1 FROM new_purchases)
                  WHERE v IS NOT NULL GROUP BY v)))"""


DELIVERY_DRIFT_SQL = "\nUNION ALL".join(map(_drift_sql, DRIFT_FEATURES))


_TIME = WALL_CLOCK_SQL.format(col="purchase_date")
_STRIPPED = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_PLAIN = f"translate({_STRIPPED.format('p.merchant_id')}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

REPAIR_PURCHASES_SQL = f"""
WITH s AS (SELECT city_id, state_id FROM purchases WHERE city_id <> -1 AND state_id <> -1 GROUP BY city_id, state_id
           QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, state_id) = 1),
m AS (SELECT DISTINCT merchant_id FROM merchants),
r AS (SELECT p.*, {_TIME} AS t, CASE WHEN e.merchant_id IS NULL THEN m.merchant_id END AS new_id,
             try_strptime({_STRIPPED.format("purchase_date")}, '%d/%m/%Y %H:%M') AS other,
             CASE WHEN p.state_id = -1 THEN s.state_id END AS new_state,
             CASE WHEN category IN ('a', 'b', 'c') THEN upper(category) END AS new_category
      FROM purchases p LEFT JOIN m e ON p.merchant_id = e.merchant_id LEFT JOIN m ON m.merchant_id = {_PLAIN}
      LEFT JOIN s ON s.city_id = p.city_id)
SELECT coalesce(new_id, merchant_id) AS merchant_id, coalesce(t, other) AS purchase_date, purchase_amount, city_id,
       coalesce(new_state, state_id) AS state_id, coalesce(new_category, category) AS category, installments,
       merchant_category_id, subsector_id,
       concat_ws(',', CASE WHEN new_id IS NOT NULL THEN 'merchant_id' END,
                 CASE WHEN t IS NULL AND other IS NOT NULL THEN 'purchase_date' END,
                 CASE WHEN new_state IS NOT NULL THEN 'state_id' END,
                 CASE WHEN new_category IS NOT NULL THEN 'category' END) AS repaired
FROM r"""
