"""The main batch run and result exports.

The run reads both raw tables with declared schemas, prepares the purchases and
the deduplicated registry once, keeps only the columns the analyses read in
memory (spilling to disk), writes every analysis as a headed CSV folder, and
releases what it kept in ``finally``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from merchlens.plans import analyses, installments
from merchlens.plans.prepare import prepared_facts, registry_attributes
from merchlens.sources.sinks import read_csv, write_csv

# Result folder of each analysis of the run, in run order; each takes the
# prepared purchases and the deduplicated registry.
REPORT_RESULTS: list[tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]] = [
    ("question_1", analyses.top_merchants_by_month_city),
    ("question_2", analyses.avg_ticket_by_merchant_state),
    ("question_3", lambda facts, registry: analyses.peak_hours_by_category(facts)),
    ("question_4_popular", analyses.merchant_popularity),
    ("question_4_cities", analyses.city_summary),
    ("question_4_correlation", analyses.city_category_mix),
    ("question_5_cities", analyses.recommended_cities),
    ("question_5_categories", lambda facts, registry: analyses.category_revenue(facts)),
    ("question_5_months", lambda facts, registry: analyses.monthly_trend(facts)),
    ("question_5_hours", lambda facts, registry: analyses.hourly_distribution(facts)),
    ("question_5_installments_summary",
     lambda facts, registry: installments.installment_summary(facts)),
    ("question_5_installments_detail",
     lambda facts, registry: installments.installment_detail(facts)),
]

# Column headings of the exported report results, in column order.
DISPLAY_LABELS = {
    "question_1": ["Month", "City", "Merchant", "Purchase Total", "No of sales"],
    "question_2": ["Merchant", "State ID", "Average Amount"],
    "question_3": ["Product Category", "Hour"],
    "question_4_popular": ["Merchant", "Merchant City", "Total Transactions"],
    "question_4_cities": ["Merchant City", "Total Merchants", "Total Transactions"],
    "question_4_correlation": ["Merchant City", "Category", "Transaction Count", "% of City Total"],
    "question_5_cities": ["Merchant City", "Total Merchants", "Total Transactions"],
    "question_5_categories": ["Category", "Transactions", "Total Revenue", "Avg Ticket"],
    "question_5_months": ["Month", "Transactions", "Total Revenue", "Avg Ticket"],
    "question_5_hours": ["Hour", "Transactions", "Total Revenue", "Pct of Total"],
    "question_5_installments_summary": ["Payment Type", "Transactions", "Total Revenue",
                                        "Avg Ticket", "Total Expected Profit",
                                        "Avg Expected Profit"],
    "question_5_installments_detail": ["Installments", "Transactions", "Avg Ticket",
                                       "Cumulative Default %", "Avg Expected Profit",
                                       "Effective Margin %"],
}


def _month_order(label: str) -> Column:
    return F.try_to_timestamp(F.concat(F.lit("01 "), F.col(label)), F.lit("dd MMM yyyy"))


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


# Row order of each exported result; group keys break the remaining ties.
REPORT_ORDER: dict[str, Callable[[], list[Column]]] = {
    "question_1": lambda: [_month_order("month").asc_nulls_first(), _asc("city_id"),
                           _desc("purchase_total"), _asc("merchant_name")],
    "question_2": lambda: [_desc("average_amount"), _asc("merchant_name"), _asc("state_id")],
    "question_3": lambda: [_asc("category"), _asc("hour")],
    "question_4_popular": lambda: [_desc("total_transactions"), _asc("merchant_name"),
                                   _asc("merchant_city_id")],
    "question_4_cities": lambda: [_desc("total_transactions"), _asc("merchant_city_id")],
    "question_4_correlation": lambda: [_asc("merchant_city_id"), _desc("tx_count"),
                                       _asc("category")],
    "question_5_cities": lambda: [_desc("total_transactions"), _asc("merchant_city_id")],
    "question_5_categories": lambda: [_desc("total_revenue"), _asc("category")],
    "question_5_months": lambda: [_month_order("month").asc_nulls_first()],
    "question_5_hours": lambda: [_asc("hour")],
    "question_5_installments_summary": lambda: [_asc("payment_type")],
    "question_5_installments_detail": lambda: [_asc("installments")],
}


def display_labels(df: DataFrame, labels: list[str]) -> DataFrame:
    """Rename the columns of a result, in order, to their display headings."""
    return df.select([F.col(c).alias(label) for c, label in zip(df.columns, labels)])


# The prepared purchase columns any analysis of the run reads.
ANALYSIS_COLUMNS = ["merchant_id", "purchase_date", "purchase_amount", "city_id", "state_id",
                    "category", "installments", "hour"]

PEAK_HOURS_SCHEMA = StructType([StructField("category", StringType(), True),
                                StructField("hour", StringType(), True)])


def run_report(spark: SparkSession, purchases: DataFrame, merchants: DataFrame,
               out_dir: str, labelled: bool = True, sorted_rows: bool = True,
               single_file: bool = False, parallel: int = 4) -> DataFrame:
    """Write every analysis to ``<out_dir>/<result>/`` and return (result, rows).

    Purchases are parsed once for all twelve analyses and kept (only the
    columns the analyses read, in memory with spill to disk); the
    deduplicated registry is kept too, and attached to per-merchant
    aggregates. Once both are materialized, up to ``parallel`` analyses run as
    concurrent Spark jobs, so their small final stages overlap instead of
    leaving executors idle. Each result is persisted while it is written and
    counted, so it is computed once. By default the files carry the display
    headings and rows in report order (a distributed range sort of the
    aggregated result); ``single_file`` coalesces each result to one part.
    Everything kept is released in ``finally``, also on failure.
    """
    facts = prepared_facts(purchases).select(*ANALYSIS_COLUMNS)
    registry = registry_attributes(merchants).select(
        "merchant_id", "merchant_name", "merchant_city_id")
    facts.persist(StorageLevel.MEMORY_AND_DISK)
    registry.persist(StorageLevel.MEMORY_AND_DISK)

    def write_one(item: tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]) -> int:
        name, analysis = item
        result = analysis(facts, registry).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            out = result.orderBy(*REPORT_ORDER[name]()) if sorted_rows else result
            if labelled:
                out = display_labels(out, DISPLAY_LABELS[name])
            write_csv(out, os.path.join(out_dir, name), single_file=single_file)
            return result.count()
        finally:
            result.unpersist()

    try:
        facts.count()
        registry.count()
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            rows = list(pool.map(write_one, REPORT_RESULTS))
    finally:
        facts.unpersist()
        registry.unpersist()
    counts = [(name, n) for (name, _), n in zip(REPORT_RESULTS, rows)]
    return spark.createDataFrame(counts, "result string, rows bigint")


def report_result(facts: DataFrame, registry: DataFrame, name: str,
                  labelled: bool = True) -> DataFrame:
    """One result of the report as exported: in report order, with display headings."""
    analysis = dict(REPORT_RESULTS)[name]
    out = analysis(facts, registry).orderBy(*REPORT_ORDER[name]())
    return display_labels(out, DISPLAY_LABELS[name]) if labelled else out


def export_peak_hours_csv(spark: SparkSession, facts: DataFrame, out_dir: str) -> DataFrame:
    """Write the peak hours as ``<out_dir>/question_3/`` and read them back typed."""
    path = os.path.join(out_dir, "question_3")
    write_csv(analyses.peak_hours_by_category(facts), path)
    return read_csv(spark, path, PEAK_HOURS_SCHEMA, multi_line=False)


# DuckDB statement of the exported rows: the peak hours themselves.
EXPORT_PEAK_HOURS_CSV_SQL = analyses.PEAK_HOURS_BY_CATEGORY_SQL

# DuckDB statement of the labelled top-merchant result (rows, not their order).
LABELLED_TOP_MERCHANTS_SQL = f"""
SELECT month AS "Month", city_id AS "City", merchant_name AS "Merchant",
       purchase_total AS "Purchase Total", no_of_sales AS "No of sales"
FROM ({analyses.TOP_MERCHANTS_BY_MONTH_CITY_SQL})"""

SORTED_CITY_SUMMARY_SQL = analyses.CITY_SUMMARY_SQL
