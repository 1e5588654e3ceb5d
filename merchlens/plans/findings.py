"""The leading results of every business question, as a table and as a report to read."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchlens.plans import analyses, installments

#: Section of the report: its heading, and what its figures are.
SECTIONS = {
    "1": ("Merchants most often among the top five of a month and city", "times listed"),
    "2": ("Highest average ticket of a merchant in a state", "average amount"),
    "3": ("Peak hours of most categories", "categories"),
    "4": ("Most popular merchants", "purchases"),
    "5a": ("Cities to open in", "purchases"),
    "5b": ("Categories to sell", "revenue"),
    "5c": ("Months of most revenue", "revenue"),
    "5d": ("Hours of most purchases", "purchases"),
    "5e": ("Fewest installments that lose money", "margin in percent"),
}


def _section(rows: DataFrame, name: str, subject: str, figure: str, order: Column | None = None,
             n: int = 5) -> DataFrame:
    """The first ``n`` entries by figure, or by ``order``; ties go to the smallest subject."""
    found = rows.select(F.col(subject).cast("string").alias("subject"), F.col(figure).cast("double").alias("figure"),
                        (-F.col(figure).cast("double") if order is None else order.cast("double")).alias("_order"))
    first = found.where(F.col("subject").isNotNull() & F.col("figure").isNotNull()).orderBy(
        "_order", "subject").limit(n)
    position = F.row_number().over(Window.orderBy("_order", "subject"))  # over n rows
    return first.select(F.lit(name).alias("section"), position.alias("position"), "subject", "figure")


def report_findings(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """The five leading entries of each section, from the results of the analyses.

    Entries without subject or figure don't compete; fewer than five give fewer rows.
    """
    def times(rows: DataFrame, subject: str) -> DataFrame:
        return rows.groupBy(subject).agg(F.count(F.lit(1)).alias("n"))

    cities = analyses.recommended_cities(facts, registry).where("merchant_city_id != -1")
    losing = installments.installment_detail(facts).where("effective_margin_pct < 0")
    sections = [
        _section(times(analyses.top_merchants_by_month_city(facts, registry), "merchant_name"), "1",
                 "merchant_name", "n"),
        _section(analyses.avg_ticket_by_merchant_state(facts, registry), "2", "merchant_name", "average_amount"),
        _section(times(analyses.peak_hours_by_category(facts), "hour"), "3", "hour", "n"),
        _section(analyses.merchant_popularity(facts, registry), "4", "merchant_name", "total_transactions"),
        _section(cities, "5a", "merchant_city_id", "total_transactions"),
        _section(analyses.category_revenue(facts), "5b", "category", "total_revenue"),
        _section(analyses.monthly_trend(facts), "5c", "month", "total_revenue"),
        _section(analyses.hourly_distribution(facts), "5d", "hour", "transactions"),
        _section(losing, "5e", "installments", "effective_margin_pct", F.col("installments")),
    ]
    return reduce(DataFrame.unionByName, sections)


def write_findings(findings: DataFrame, out_dir: str) -> DataFrame:
    """Write the findings as a table and as one Markdown text, and return them read back.

    The text, in ``<out>/report``, has at most five lines a section.
    """
    path = os.path.join(out_dir, "findings")
    findings.coalesce(1).write.mode("overwrite").parquet(path)
    back = findings.sparkSession.read.parquet(path)
    headings = findings.sparkSession.createDataFrame(
        [(section, 0, f"\n## {section}. {title}\n") for section, (title, _) in SECTIONS.items()],
        "section string, position int, value string")
    units = F.create_map(*[F.lit(x) for section, (_, unit) in SECTIONS.items() for x in (section, unit)])
    lines = back.select("section", "position", F.format_string(
        "%d. %s: %,.2f %s", "position", "subject", "figure", units[F.col("section")]).alias("value"))
    (headings.unionByName(lines).coalesce(1).sortWithinPartitions("section", "position").select("value")
     .write.mode("overwrite").text(os.path.join(out_dir, "report")))
    return back


# DuckDB statement of the findings, over the raw tables.

def _section_sql(name: str, rows: str, subject: str, figure: str, order: str = "figure DESC") -> str:
    return f"""
SELECT '{name}' AS section, CAST(row_number() OVER (ORDER BY {order}, subject) AS INTEGER) AS position, subject, figure
FROM (SELECT *, CAST({subject} AS VARCHAR) AS subject, CAST({figure} AS DOUBLE) AS figure FROM ({rows}))
WHERE subject IS NOT NULL AND figure IS NOT NULL QUALIFY position <= 5"""


REPORT_FINDINGS_SQL = "\nUNION ALL".join([
    _section_sql("1", f"SELECT merchant_name, count(*) AS n FROM ({analyses.TOP_MERCHANTS_BY_MONTH_CITY_SQL}) GROUP BY 1",
                 "merchant_name", "n"),
    _section_sql("2", analyses.AVG_TICKET_BY_MERCHANT_STATE_SQL, "merchant_name", "average_amount"),
    _section_sql("3", f"SELECT hour, count(*) AS n FROM ({analyses.PEAK_HOURS_BY_CATEGORY_SQL}) GROUP BY 1", "hour", "n"),
    _section_sql("4", analyses.MERCHANT_POPULARITY_SQL, "merchant_name", "total_transactions"),
    _section_sql("5a", f"SELECT * FROM ({analyses.RECOMMENDED_CITIES_SQL}) WHERE merchant_city_id <> -1",
                 "merchant_city_id", "total_transactions"),
    _section_sql("5b", analyses.CATEGORY_REVENUE_SQL, "category", "total_revenue"),
    _section_sql("5c", analyses.MONTHLY_TREND_SQL, "month", "total_revenue"),
    _section_sql("5d", analyses.HOURLY_DISTRIBUTION_SQL, "hour", "transactions"),
    _section_sql("5e", f"SELECT * FROM ({installments.INSTALLMENT_DETAIL_SQL}) WHERE effective_margin_pct < 0",
                 "installments", "effective_margin_pct", "installments"),
])
