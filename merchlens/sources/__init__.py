"""Declared schemas, readers and sinks for the raw tables and the results."""

from merchlens.sources.checks import MissingColumnsError, require_columns
from merchlens.sources.readers import (
    MERCHANTS,
    NEW_PURCHASES,
    PURCHASES,
    read_merchants,
    read_merchants_csv,
    read_parquet_declared,
    read_purchases,
    read_tables,
    table_path,
)
from merchlens.sources.schemas import (
    CARRIED_MERCHANT_COLUMNS,
    MERCHANT_COLUMNS,
    MERCHANTS_SCHEMA,
    PURCHASE_COLUMNS,
    PURCHASES_SCHEMA,
    UNKNOWN_CATEGORY,
)

__all__ = [
    "MissingColumnsError", "require_columns", "MERCHANTS", "NEW_PURCHASES",
    "PURCHASES", "read_merchants", "read_merchants_csv", "read_parquet_declared",
    "read_purchases", "read_tables", "table_path", "CARRIED_MERCHANT_COLUMNS",
    "MERCHANT_COLUMNS", "MERCHANTS_SCHEMA", "PURCHASE_COLUMNS", "PURCHASES_SCHEMA",
    "UNKNOWN_CATEGORY",
]
