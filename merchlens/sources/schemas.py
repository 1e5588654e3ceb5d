"""Declared schemas of the raw tables and of the enriched purchases."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _schema(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per purchase, as exported; purchase_date is still text.
PURCHASES_SCHEMA = _schema([
    ("merchant_id", StringType()),
    ("purchase_date", StringType()),
    ("purchase_amount", DoubleType()),
    ("city_id", IntegerType()),
    ("state_id", IntegerType()),
    ("category", StringType()),
    ("installments", IntegerType()),
    ("merchant_category_id", IntegerType()),
    ("subsector_id", IntegerType()),
])

# One row per merchant record of the registry; merchant_id repeats.
MERCHANTS_SCHEMA = _schema([
    ("merchant_id", StringType()),
    ("merchant_group_id", IntegerType()),
    ("merchant_category_id", IntegerType()),
    ("subsector_id", IntegerType()),
    ("numerical_1", DoubleType()),
    ("numerical_2", DoubleType()),
    ("most_recent_sales_range", StringType()),
    ("most_recent_purchases_range", StringType()),
    ("avg_sales_lag3", DoubleType()),
    ("avg_purchases_lag3", DoubleType()),
    ("active_months_lag3", IntegerType()),
    ("avg_sales_lag6", DoubleType()),
    ("avg_purchases_lag6", DoubleType()),
    ("active_months_lag6", IntegerType()),
    ("avg_sales_lag12", DoubleType()),
    ("avg_purchases_lag12", DoubleType()),
    ("active_months_lag12", IntegerType()),
    ("city_id", IntegerType()),
    ("state_id", IntegerType()),
    ("merchant_name", StringType()),
])

PURCHASE_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]
MERCHANT_COLUMNS = [f.name for f in MERCHANTS_SCHEMA.fields]

# Registry columns carried onto each purchase, in order; city and state are
# renamed so they do not clash with where the purchase happened.
CARRIED_MERCHANT_COLUMNS = [
    ("merchant_name", "merchant_name"),
    ("city_id", "merchant_city_id"),
    ("state_id", "merchant_state_id"),
    ("merchant_group_id", "merchant_group_id"),
    ("most_recent_sales_range", "most_recent_sales_range"),
    ("most_recent_purchases_range", "most_recent_purchases_range"),
    ("numerical_1", "numerical_1"),
    ("numerical_2", "numerical_2"),
    ("avg_sales_lag3", "avg_sales_lag3"),
    ("avg_purchases_lag3", "avg_purchases_lag3"),
    ("active_months_lag3", "active_months_lag3"),
    ("avg_sales_lag6", "avg_sales_lag6"),
    ("avg_purchases_lag6", "avg_purchases_lag6"),
    ("active_months_lag6", "active_months_lag6"),
    ("avg_sales_lag12", "avg_sales_lag12"),
    ("avg_purchases_lag12", "avg_purchases_lag12"),
    ("active_months_lag12", "active_months_lag12"),
]

# Text that stands for a missing product category after enrichment.
UNKNOWN_CATEGORY = "Unknown category"
