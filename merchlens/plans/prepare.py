"""Preparation: parse purchases, reduce the registry, enrich every purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.functions.bands import sales_range_rank
from merchlens.functions.calendar import with_calendar_columns
from merchlens.operators.dedupe import keep_best_per_key
from merchlens.sources.schemas import (
    CARRIED_MERCHANT_COLUMNS,
    MERCHANT_COLUMNS,
    PURCHASE_COLUMNS,
    UNKNOWN_CATEGORY,
)

# Columns of the enriched purchases, in order.
ENRICHED_COLUMNS = (PURCHASE_COLUMNS
                    + ["month", "month_sort", "year", "month_num", "hour"]
                    + [alias for _, alias in CARRIED_MERCHANT_COLUMNS])


def load_purchases(purchases: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Raw purchases with ``purchase_date`` as wall-clock time and calendar columns.

    Every row stays, repeats included; an unparseable time becomes NULL.
    ``extra`` names further purchase columns to keep.
    """
    return with_calendar_columns(purchases.select(*PURCHASE_COLUMNS, *extra), "purchase_date")


def dedupe_merchants(merchants: DataFrame) -> DataFrame:
    """One whole registry record per merchant_id, the one with the best sales band.

    Band A ranks 1 through D at 4; anything else ranks 5. Ties go to the
    smallest name (NULL last), then the smallest value of each other column in
    table order (NULL last).
    """
    others = [c for c in MERCHANT_COLUMNS if c not in ("merchant_id", "merchant_name")]
    return keep_best_per_key(
        merchants.select(MERCHANT_COLUMNS), "merchant_id",
        preference=[sales_range_rank("most_recent_sales_range")],
        tie_break=["merchant_name", *others],
    )


def merchant_attributes(deduped: DataFrame) -> DataFrame:
    """The registry columns carried onto purchases, keyed by ``merchant_id``."""
    return deduped.select(F.col("merchant_id"),
                          *[F.col(src).alias(dst) for src, dst in CARRIED_MERCHANT_COLUMNS])


def prepared_facts(purchases: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Purchases as every analysis sees them before the registry: parsed time, calendar
    columns, and a NULL category filled with ``Unknown category``."""
    return load_purchases(purchases, extra).withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNKNOWN_CATEGORY)))


def registry_attributes(merchants: DataFrame) -> DataFrame:
    """The deduplicated registry's carried columns, one row per merchant_id."""
    return merchant_attributes(dedupe_merchants(merchants))


def attach_registry(rows: DataFrame, registry: DataFrame,
                    columns: list[str] | None = None, hint: str | None = None) -> DataFrame:
    """Left-join registry columns onto rows that carry ``merchant_id``.

    ``rows`` may be single purchases or purchases already aggregated per
    merchant id; aggregating first makes the join see one row per id and key
    instead of one per sale, which removes the hot merchants' skew. A missing
    or NULL merchant name falls back to the id; a NULL id matches nothing.
    ``hint`` is a join strategy for the registry's side.
    """
    wanted = columns or [alias for _, alias in CARRIED_MERCHANT_COLUMNS]
    wanted_registry = registry.select("merchant_id", *wanted)
    joined = rows.join(wanted_registry.hint(hint) if hint else wanted_registry, on="merchant_id", how="left")
    out = [c for c in rows.columns] + [c for c in wanted if c not in rows.columns]
    return joined.select([
        F.coalesce(F.col("merchant_name"), F.col("merchant_id")).alias("merchant_name")
        if c == "merchant_name" else F.col(c) for c in out])


def merchant_names(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """The name every purchase merchant id is reported under: the deduplicated
    record's name, or the id itself when the record is missing or has no name."""
    ids = purchases.select("merchant_id").distinct()
    return attach_registry(ids, registry_attributes(merchants), ["merchant_name"])


def sales_band_ranks(merchants: DataFrame) -> DataFrame:
    """Every registry record's sales band with its rank (A 1 to D 4, anything else 5)."""
    return merchants.select("merchant_id", "most_recent_sales_range",
                            sales_range_rank("most_recent_sales_range").alias("sales_rank"))


def enrich_transactions(purchases: DataFrame, merchants: DataFrame,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Every purchase with its deduplicated merchant record, row by row.

    A left join on the exact ``merchant_id`` keeps each purchase once; a NULL
    id matches nothing. A missing or NULL merchant name falls back to the id
    and a NULL category becomes ``Unknown category``. The purchase keeps its own
    category and subsector codes; the registry's city and state are carried
    as ``merchant_city_id`` and ``merchant_state_id``. ``extra`` names further
    purchase columns to carry, after all others.

    Purchases look their record up in hash tables of the registry, one per
    partition, so they are never sorted, and a task's memory follows its share of
    the registry and not the sales of a hot merchant. Adaptive execution splits
    the partitions of such merchants. The
    analyses do not use this row-level join: they aggregate first and attach
    the registry to the aggregates (``attach_registry``).
    """
    registry = registry_attributes(merchants)
    joined = attach_registry(prepared_facts(purchases, extra), registry, hint="shuffle_hash")
    return joined.select(*ENRICHED_COLUMNS, *extra)


# DuckDB statements of the same preparation, used to check the plans above.
# Each reads the raw tables under their own names.

WALL_CLOCK_SQL = (
    "CASE WHEN regexp_full_match(trim({col}, ' ' || chr(9)), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN coalesce(try_strptime(trim({col}, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(trim({col}, ' ' || chr(9)), '%Y-%m-%d')) END"
)


def loaded_purchases_sql(table: str = "purchases") -> str:
    """DuckDB SELECT of ``load_purchases`` over ``table``."""
    ts = WALL_CLOCK_SQL.format(col="purchase_date")
    return f"""
SELECT merchant_id, ts AS purchase_date, purchase_amount, city_id, state_id, category,
       installments, merchant_category_id, subsector_id,
       strftime(ts, '%b %Y') AS month, strftime(ts, '%Y-%m') AS month_sort,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month_num,
       CAST(hour(ts) AS INTEGER) AS hour
FROM (SELECT *, {ts} AS ts FROM {table})"""


LOADED_PURCHASES_SQL = loaded_purchases_sql("purchases")

DEDUPED_MERCHANTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY CASE most_recent_sales_range WHEN 'A' THEN 1 WHEN 'B' THEN 2
                                          WHEN 'C' THEN 3 WHEN 'D' THEN 4 ELSE 5 END,
             merchant_name NULLS LAST, merchant_group_id NULLS LAST,
             merchant_category_id NULLS LAST, subsector_id NULLS LAST,
             numerical_1 NULLS LAST, numerical_2 NULLS LAST,
             most_recent_sales_range NULLS LAST, most_recent_purchases_range NULLS LAST,
             avg_sales_lag3 NULLS LAST, avg_purchases_lag3 NULLS LAST,
             active_months_lag3 NULLS LAST, avg_sales_lag6 NULLS LAST,
             avg_purchases_lag6 NULLS LAST, active_months_lag6 NULLS LAST,
             avg_sales_lag12 NULLS LAST, avg_purchases_lag12 NULLS LAST,
             active_months_lag12 NULLS LAST, city_id NULLS LAST, state_id NULLS LAST) AS rn
  FROM merchants)
WHERE rn = 1"""


def enriched_sql(table: str = "purchases") -> str:
    """DuckDB SELECT of ``enrich_transactions`` over ``table`` and ``merchants``."""
    return f"""
SELECT p.merchant_id, p.purchase_date, p.purchase_amount, p.city_id, p.state_id,
       coalesce(p.category, 'Unknown category') AS category, p.installments,
       p.merchant_category_id, p.subsector_id, p.month, p.month_sort, p.year,
       p.month_num, p.hour,
       coalesce(m.merchant_name, p.merchant_id) AS merchant_name,
       m.city_id AS merchant_city_id, m.state_id AS merchant_state_id,
       m.merchant_group_id, m.most_recent_sales_range, m.most_recent_purchases_range,
       m.numerical_1, m.numerical_2, m.avg_sales_lag3, m.avg_purchases_lag3,
       m.active_months_lag3, m.avg_sales_lag6, m.avg_purchases_lag6, m.active_months_lag6,
       m.avg_sales_lag12, m.avg_purchases_lag12, m.active_months_lag12
FROM ({loaded_purchases_sql(table)}) p
LEFT JOIN ({DEDUPED_MERCHANTS_SQL}) m ON p.merchant_id = m.merchant_id"""


ENRICHED_SQL = enriched_sql("purchases")


MERCHANT_NAMES_SQL = f"""
SELECT p.merchant_id, coalesce(m.merchant_name, p.merchant_id) AS merchant_name
FROM (SELECT DISTINCT merchant_id FROM purchases) p
LEFT JOIN ({DEDUPED_MERCHANTS_SQL}) m ON p.merchant_id = m.merchant_id"""

SALES_BAND_RANKS_SQL = """
SELECT merchant_id, most_recent_sales_range,
       CASE most_recent_sales_range WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3
                                    WHEN 'D' THEN 4 ELSE 5 END AS sales_rank
FROM merchants"""

RAW_PURCHASES_SQL = "SELECT * FROM purchases"

REGISTRY_ATTRIBUTES_SQL = f"""
SELECT merchant_id, merchant_name, city_id AS merchant_city_id, state_id AS merchant_state_id,
       merchant_group_id, most_recent_sales_range, most_recent_purchases_range,
       numerical_1, numerical_2, avg_sales_lag3, avg_purchases_lag3, active_months_lag3,
       avg_sales_lag6, avg_purchases_lag6, active_months_lag6,
       avg_sales_lag12, avg_purchases_lag12, active_months_lag12
FROM ({DEDUPED_MERCHANTS_SQL})"""

PREPARED_FACTS_SQL = f"""
SELECT * REPLACE (coalesce(category, 'Unknown category') AS category)
FROM ({LOADED_PURCHASES_SQL})"""
