"""Profiling and data-quality queries over the raw tables.

These run before any cleaning: repeated rows, NULLs, error codes and unmatched
ids are all counted as they are. Each statistic is one aggregate, so a profile
is one scan of its table; nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.calendar import (
    month_index,
    month_label_of_index,
    month_sort_of_index,
    parse_wall_clock,
    with_parsed_time,
)
from merchlens.functions.money import cents_to_money, sum_cents
from merchlens.operators.aggregates import (
    conditional_counts,
    distinct_values,
    global_metrics,
    group_count_distinct,
    group_metrics,
    ratio_of_means,
)
from merchlens.operators.ranking import sorted_limit
from merchlens.plans.prepare import LOADED_PURCHASES_SQL
from merchlens.sources.schemas import MERCHANTS_SCHEMA, PURCHASES_SCHEMA


def _rows() -> Column:
    return F.count(F.lit(1))


def _distinct_with_null(c: str) -> Column:
    """Distinct values with NULL counted as one value when present."""
    return F.count_distinct(F.struct(F.col(c)))


def _exact_total(c: str = "purchase_amount") -> Column:
    return cents_to_money(sum_cents(c))


def _exact_mean(c: str = "purchase_amount") -> Column:
    return F.try_divide(sum_cents(c).cast("double"), F.count(c).cast("double")) / F.lit(100.0)


def profile_row_counts(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Row count of each raw table."""
    return (purchases.agg(_rows().alias("rows")).select(F.lit("purchases").alias("table"), "rows")
            .unionByName(merchants.agg(_rows().alias("rows"))
                         .select(F.lit("merchants").alias("table"), "rows")))


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in fields])
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', `{f.name}`" for f in fields)
    return agg.selectExpr(
        f"stack({len(fields)}, {stack}) AS (`column`, data_type, null_count)"
    ).select(F.lit(table).alias("table"), "column", "data_type", "null_count")


def profile_columns(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Type and NULL count of every column of both raw tables, one scan each."""
    return _null_counts(purchases, "purchases").unionByName(_null_counts(merchants, "merchants"))


def _distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row (metric, n): distinct values of ``column``, NULL counted as one value."""
    return (df.select(F.col(column).alias("_v")).distinct()
            .agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n"))


def profile_cardinality(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct ids, cities, states and categories of purchases; distinct registry ids.

    NULL counts as one value. Each count is its own distinct aggregation over a
    single column (the scan reads only that column, and map-side partial
    aggregation keeps the shuffle to distinct values); five one-row results
    are then folded into one row. Several distinct counts in one aggregate
    would instead expand every input row once per count.
    """
    counts = [_distinct_count(purchases, "merchant_id", "merchant_ids"),
              _distinct_count(purchases, "city_id", "cities"),
              _distinct_count(purchases, "state_id", "states"),
              _distinct_count(purchases, "category", "categories"),
              _distinct_count(merchants, "merchant_id", "registry_ids")]
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    names = ["merchant_ids", "cities", "states", "categories", "registry_ids"]
    return rows.agg(*[F.max(F.when(F.col("metric") == F.lit(n), F.col("n"))).alias(n)
                      for n in names])


def profile_category_counts(purchases: DataFrame) -> DataFrame:
    """Rows per raw category value, NULL included."""
    return purchases.groupBy("category").agg(_rows().alias("transactions"))


def id_presence(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per distinct merchant_id of either table (NULL one value).

    ``in_purchases`` and ``in_registry`` say where it occurs. Built as a union
    and a grouping, which is null-safe and needs a single shuffle of distinct
    ids, partially aggregated on the map side.
    """
    both = (purchases.select("merchant_id", F.lit(1).alias("_p"), F.lit(0).alias("_m"))
            .unionByName(merchants.select("merchant_id", F.lit(0).alias("_p"), F.lit(1).alias("_m"))))
    return (both.groupBy("merchant_id")
            .agg((F.max("_p") == 1).alias("in_purchases"), (F.max("_m") == 1).alias("in_registry")))


def profile_orphan_keys(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct purchase ids absent from the registry, and registry ids never purchased."""
    ids = id_presence(purchases, merchants)
    return ids.agg(
        F.count_if(F.col("in_purchases") & ~F.col("in_registry")).alias("purchase_only_ids"),
        F.count_if(F.col("in_registry") & ~F.col("in_purchases")).alias("registry_only_ids"),
    )


def profile_duplicate_keys(merchants: DataFrame) -> DataFrame:
    """Registry rows, distinct ids, and the surplus rows beyond one per id."""
    return (merchants.agg(_rows().alias("total_rows"),
                          _distinct_with_null("merchant_id").alias("distinct_ids"))
            .withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_ids")))


def profile_date_range(purchases: DataFrame) -> DataFrame:
    """Smallest and largest raw purchase_date text, compared as text."""
    return purchases.agg(F.min("purchase_date").alias("earliest"),
                         F.max("purchase_date").alias("latest"))


def profile_months(purchases: DataFrame) -> DataFrame:
    """Distinct month labels (``MMM yyyy``) with their ``yyyy-MM`` form."""
    mi = month_index("_ts").alias("_mi")
    return (with_parsed_time(purchases).select(mi).distinct()
            .select(month_label_of_index("_mi").alias("month"),
                    month_sort_of_index("_mi").alias("month_sort")))


def profile_hour_counts(purchases: DataFrame) -> DataFrame:
    """Rows per parsed hour of day, NULL hour one row."""
    return (purchases.groupBy(F.hour(parse_wall_clock("purchase_date")).alias("hour"))
            .agg(_rows().alias("transactions")))


def profile_amount_stats(purchases: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of non-NULL amounts."""
    a = F.col("purchase_amount")
    return purchases.agg(F.count(a).alias("amounts"), _exact_mean().alias("mean"),
                         F.stddev_samp(a).alias("stddev"), F.min(a).alias("min_amount"),
                         F.max(a).alias("max_amount"))


def profile_suspect_values(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Negative and zero amounts of purchases and NULL names of the registry, one pass."""
    a = F.col("purchase_amount")
    tagged = (purchases.select((a < 0).alias("_neg"), (a == 0).alias("_zero"),
                               F.lit(False).alias("_noname"))
              .unionByName(merchants.select(F.lit(False).alias("_neg"), F.lit(False).alias("_zero"),
                                            F.col("merchant_name").isNull().alias("_noname"))))
    return conditional_counts(tagged, {"negative_amounts": F.col("_neg"),
                                       "zero_amounts": F.col("_zero"),
                                       "null_names": F.col("_noname")})


def _count_total_mean(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    return group_metrics(df, keys, "purchase_amount",
                         ("transactions", "total_amount", "avg_amount"))


def profile_installments(purchases: DataFrame) -> DataFrame:
    """Rows, amount total and mean per raw installments value, 999 and NULL included."""
    return _count_total_mean(purchases, ["installments"])


def profile_installment_flag(purchases: DataFrame) -> DataFrame:
    """The same for ``yes`` (installments above 1, 999 too) against ``no`` (the rest)."""
    flag = F.when(F.col("installments") > 1, F.lit("yes")).otherwise(F.lit("no"))
    return _count_total_mean(purchases, [flag.alias("installment_flag")])


def profile_top_cities(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` purchase cities with the most rows, with their amount total."""
    agg = purchases.groupBy("city_id").agg(_rows().alias("transactions"),
                                           _exact_total().alias("total_amount"))
    return sorted_limit(agg, [F.col("transactions").desc(), F.col("city_id")], n)


def profile_city_category(purchases: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` commonest (purchase city, raw category) pairs."""
    agg = purchases.groupBy("city_id", "category").agg(_rows().alias("transactions"))
    return sorted_limit(agg, [F.col("transactions").desc(), F.col("city_id"),
                              F.col("category").asc_nulls_first()], n)


def profile_monthly_totals(purchases: DataFrame) -> DataFrame:
    """Rows and amount total per ``yyyy-MM`` month of the parsed time."""
    mi = month_index("_ts").alias("_mi")
    return (with_parsed_time(purchases).groupBy(mi).agg(_rows().alias("transactions"),
                                      _exact_total().alias("total_amount"))
            .select(month_sort_of_index("_mi").alias("month_sort"), "transactions",
                    "total_amount"))


def profile_states(purchases: DataFrame) -> DataFrame:
    """Rows, distinct non-NULL merchant ids and mean amount per purchase state."""
    return purchases.groupBy("state_id").agg(_rows().alias("transactions"),
                                             F.count_distinct("merchant_id").alias("merchants"),
                                             _exact_mean().alias("avg_amount"))


def suspect_purchases(purchases: DataFrame) -> DataFrame:
    """Raw purchase rows whose amount is negative or zero, unchanged."""
    a = F.col("purchase_amount")
    return purchases.where((a < 0) | (a == 0))


def merchants_per_purchase_city(purchases: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL merchant ids per purchase city."""
    return group_count_distinct(purchases, ["city_id"], "merchant_id", "merchants")


def distinct_categories(purchases: DataFrame) -> DataFrame:
    """Distinct raw category values, NULL included."""
    return distinct_values(purchases, "category")


def sales_per_purchase_band(merchants: DataFrame) -> DataFrame:
    """Mean sales over mean purchase counts of the last three months, per purchase-count band."""
    return (merchants.where(F.abs("avg_purchases_lag3") < F.lit(float("inf")))
            .groupBy("most_recent_purchases_range")
            .agg(ratio_of_means("avg_sales_lag3", "avg_purchases_lag3").alias("sales_per_purchase")))


def amount_extent(purchases: DataFrame) -> DataFrame:
    """Count of non-NULL amounts, with the smallest and largest."""
    return global_metrics(purchases, "purchase_amount")


def preview_purchases(purchases: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` raw purchase rows, unchanged."""
    return purchases.limit(n)


def profile_raw_tables(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """The exploration run as one long table of (table, metric, value).

    Covers row counts, NULLs per column, keys, orphans, dates, hours, amounts
    and installments. Each table is scanned once for its scalar statistics;
    the key checks add one shuffle of distinct ids.
    """
    a = F.col("purchase_amount")
    ts = F.col("_ts")
    p_stats = {
        "rows": _rows().cast("double"),
        "null_merchant_id": F.count_if(F.col("merchant_id").isNull()).cast("double"),
        "null_purchase_date": F.count_if(F.col("purchase_date").isNull()).cast("double"),
        "unparsed_purchase_date": F.count_if(ts.isNull()).cast("double"),
        "midnight_purchase_date": F.count_if(
            (F.hour(ts) == 0) & (F.minute(ts) == 0) & (F.second(ts) == 0)).cast("double"),
        "null_purchase_amount": F.count_if(a.isNull()).cast("double"),
        "null_category": F.count_if(F.col("category").isNull()).cast("double"),
        "null_installments": F.count_if(F.col("installments").isNull()).cast("double"),
        "installments_error_code": F.count_if(F.col("installments") == 999).cast("double"),
        "installments_negative": F.count_if(F.col("installments") < 0).cast("double"),
        "negative_amounts": F.count_if(a < 0).cast("double"),
        "zero_amounts": F.count_if(a == 0).cast("double"),
        "amount_mean": F.avg(a),
        "amount_stddev": F.stddev_samp(a),
        "amount_min": F.min(a),
        "amount_max": F.max(a),
        "earliest_time_epoch": F.unix_timestamp(F.min(ts).cast("timestamp")).cast("double"),
        "latest_time_epoch": F.unix_timestamp(F.max(ts).cast("timestamp")).cast("double"),
        # At most 24 hours, so a set is bounded and avoids expanding every row for a distinct count.
        "distinct_hours": F.size(F.collect_set(F.hour(ts))).cast("double"),
    }
    m_stats = {
        "rows": _rows().cast("double"),
        "distinct_ids": _distinct_with_null("merchant_id").cast("double"),
        "null_merchant_name": F.count_if(F.col("merchant_name").isNull()).cast("double"),
        "null_sales_range": F.count_if(F.col("most_recent_sales_range").isNull()).cast("double"),
        "infinite_purchases_lag3": F.count_if(
            F.col("avg_purchases_lag3") == float("inf")).cast("double"),
    }

    def long_form(df: DataFrame, table: str, stats: dict[str, Column]) -> DataFrame:
        agg = df.agg(*[v.alias(k) for k, v in stats.items()])
        stack = ", ".join(f"'{k}', `{k}`" for k in stats)
        return agg.selectExpr(f"stack({len(stats)}, {stack}) AS (metric, value)").select(
            F.lit(table).alias("table"), "metric", "value")

    orphans = profile_orphan_keys(purchases, merchants).selectExpr(
        "stack(2, 'purchase_only_ids', CAST(purchase_only_ids AS DOUBLE), "
        "'registry_only_ids', CAST(registry_only_ids AS DOUBLE)) AS (metric, value)"
    ).select(F.lit("keys").alias("table"), "metric", "value")
    return (long_form(with_parsed_time(purchases), "purchases", p_stats)
            .unionByName(long_form(merchants, "merchants", m_stats))
            .unionByName(orphans))


# DuckDB statements of the profiles above, over the raw tables.

_CENTS = "CAST(round(purchase_amount * 100) AS BIGINT)"

PROFILE_ROW_COUNTS_SQL = """
SELECT 'purchases' AS "table", count(*) AS "rows" FROM purchases
UNION ALL SELECT 'merchants', count(*) FROM merchants"""

PROFILE_CARDINALITY_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM purchases)) AS merchant_ids,
       (SELECT count(*) FROM (SELECT DISTINCT city_id FROM purchases)) AS cities,
       (SELECT count(*) FROM (SELECT DISTINCT state_id FROM purchases)) AS states,
       (SELECT count(*) FROM (SELECT DISTINCT category FROM purchases)) AS categories,
       (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM merchants)) AS registry_ids"""

PROFILE_CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS transactions FROM purchases GROUP BY category"""

PROFILE_ORPHAN_KEYS_SQL = """
SELECT (SELECT count(*) FROM (SELECT merchant_id FROM purchases EXCEPT SELECT merchant_id FROM merchants))
         AS purchase_only_ids,
       (SELECT count(*) FROM (SELECT merchant_id FROM merchants EXCEPT SELECT merchant_id FROM purchases))
         AS registry_only_ids"""

PROFILE_DUPLICATE_KEYS_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM merchants))
         AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT merchant_id FROM merchants)) AS surplus_rows
FROM merchants"""

PROFILE_DATE_RANGE_SQL = """
SELECT min(purchase_date) AS earliest, max(purchase_date) AS latest FROM purchases"""

PROFILE_MONTHS_SQL = f"""
SELECT DISTINCT month, month_sort FROM ({LOADED_PURCHASES_SQL})"""

PROFILE_HOUR_COUNTS_SQL = f"""
SELECT hour, count(*) AS transactions FROM ({LOADED_PURCHASES_SQL}) GROUP BY hour"""

PROFILE_AMOUNT_STATS_SQL = """
SELECT count(purchase_amount) AS amounts, avg(purchase_amount) AS mean,
       stddev_samp(purchase_amount) AS stddev, min(purchase_amount) AS min_amount,
       max(purchase_amount) AS max_amount
FROM purchases"""

PROFILE_SUSPECT_VALUES_SQL = """
SELECT count(*) FILTER (WHERE purchase_amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE purchase_amount = 0) AS zero_amounts,
       (SELECT count(*) FROM merchants WHERE merchant_name IS NULL) AS null_names
FROM purchases"""

PROFILE_INSTALLMENTS_SQL = f"""
SELECT installments, count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_amount,
       avg(purchase_amount) AS avg_amount
FROM purchases GROUP BY installments"""

PROFILE_INSTALLMENT_FLAG_SQL = f"""
SELECT CASE WHEN installments > 1 THEN 'yes' ELSE 'no' END AS installment_flag,
       count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_amount,
       avg(purchase_amount) AS avg_amount
FROM purchases GROUP BY 1"""

PROFILE_MONTHLY_TOTALS_SQL = f"""
SELECT month_sort, count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_amount
FROM ({LOADED_PURCHASES_SQL}) GROUP BY month_sort"""

PROFILE_STATES_SQL = """
SELECT state_id, count(*) AS transactions, count(DISTINCT merchant_id) AS merchants,
       avg(purchase_amount) AS avg_amount
FROM purchases GROUP BY state_id"""


def _null_count_sql(table: str, schema) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", "
        f"'{f.dataType.simpleString()}' AS data_type, "
        f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count FROM {table}"
        for f in schema.fields)


PROFILE_COLUMNS_SQL = (_null_count_sql("purchases", PURCHASES_SCHEMA) + "\nUNION ALL "
                       + _null_count_sql("merchants", MERCHANTS_SCHEMA))

PROFILE_TOP_CITIES_SQL = f"""
SELECT city_id, count(*) AS transactions, sum({_CENTS}) / 100.0 AS total_amount
FROM purchases GROUP BY city_id ORDER BY transactions DESC, city_id LIMIT 20"""

PROFILE_CITY_CATEGORY_SQL = """
SELECT city_id, category, count(*) AS transactions
FROM purchases GROUP BY city_id, category
ORDER BY transactions DESC, city_id, category NULLS FIRST LIMIT 30"""

SUSPECT_PURCHASES_SQL = """
SELECT * FROM purchases WHERE purchase_amount < 0 OR purchase_amount = 0"""

MERCHANTS_PER_PURCHASE_CITY_SQL = """
SELECT city_id, count(DISTINCT merchant_id) AS merchants FROM purchases GROUP BY city_id"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM purchases"""

SALES_PER_PURCHASE_BAND_SQL = """
SELECT most_recent_purchases_range, avg(avg_sales_lag3) / avg(avg_purchases_lag3) AS sales_per_purchase
FROM merchants WHERE abs(avg_purchases_lag3) < 'infinity'::DOUBLE GROUP BY most_recent_purchases_range"""

AMOUNT_EXTENT_SQL = """
SELECT count(purchase_amount) AS count, min(purchase_amount) AS min, max(purchase_amount) AS max
FROM purchases"""

CATEGORY_COUNTS_FILLED_SQL = """
SELECT coalesce(category, 'Unknown category') AS category, count(*) AS transactions
FROM purchases GROUP BY 1"""
