"""Installment plans under the default-risk model.

Rows with the error code 999 or a NULL installment count are dropped first
(``!= 999`` drops NULL too). Because expected profit is the amount times a
factor of the installment count, the summaries aggregate exact cent sums per
installment count first and apply the model to those few rows, instead of
evaluating ``pow`` on every sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.plans.prepare import ENRICHED_SQL, PREPARED_FACTS_SQL
from merchlens.functions.money import cents_to_money, mean_money, sum_cents
from merchlens.functions.risk import (
    GROSS_MARGIN,
    INSTALLMENTS_ERROR_CODE,
    MONTHLY_DEFAULT_RATE,
    cumulative_default,
    expected_profit,
    payment_type,
    cumulative_default_exact,
    profit_factor_exact,
    profit_of_cents,
)


def valid_installments(facts: DataFrame, error_code: int = INSTALLMENTS_ERROR_CODE) -> DataFrame:
    """Rows whose installment count is known and not the error code."""
    return facts.where(F.col("installments") != F.lit(error_code))


def expected_profit_per_sale(facts: DataFrame,
                             default_rate: float = MONTHLY_DEFAULT_RATE,
                             gross_margin: float = GROSS_MARGIN,
                             error_code: int = INSTALLMENTS_ERROR_CODE) -> DataFrame:
    """Every valid sale with its payment type, cumulative default and expected profit."""
    n = F.col("installments")
    return valid_installments(facts, error_code).select(
        "merchant_id", "purchase_date", "purchase_amount", "installments",
        payment_type(n).alias("payment_type"),
        cumulative_default(n, default_rate).alias("cumulative_default"),
        expected_profit("purchase_amount", n, default_rate, gross_margin)
        .alias("expected_profit"),
    )


def _per_installment_count(facts: DataFrame, default_rate: float, gross_margin: float,
                           error_code: int) -> DataFrame:
    """One row per installment count: rows, exact cents, non-NULL amounts, profit."""
    agg = (valid_installments(facts, error_code).groupBy("installments")
           .agg(F.count(F.lit(1)).alias("transactions"),
                sum_cents("purchase_amount").alias("_cents"),
                F.count("purchase_amount").alias("_n")))
    return agg.withColumn("_profit",
                          profit_of_cents("_cents", "installments", default_rate, gross_margin))


def installment_summary(facts: DataFrame,
                        default_rate: float = MONTHLY_DEFAULT_RATE,
                        gross_margin: float = GROSS_MARGIN,
                        error_code: int = INSTALLMENTS_ERROR_CODE) -> DataFrame:
    """Revenue and expected profit of single payments against installment plans."""
    per_n = _per_installment_count(facts, default_rate, gross_margin, error_code)
    by_type = (per_n.groupBy(payment_type("installments").alias("payment_type"))
               .agg(F.sum("transactions").alias("transactions"),
                    F.sum("_cents").alias("_cents"),
                    F.sum("_n").alias("_n"),
                    F.sum("_profit").alias("_profit")))
    return by_type.select(
        "payment_type", "transactions",
        cents_to_money("_cents").alias("total_revenue"),
        mean_money("_cents", "_n").alias("avg_ticket"),
        F.round("_profit", 2).cast("double").alias("total_expected_profit"),
        F.round(F.try_divide(F.col("_profit"), F.col("_n")), 2).cast("double")
        .alias("avg_expected_profit"),
    )


def installment_detail(facts: DataFrame,
                       default_rate: float = MONTHLY_DEFAULT_RATE,
                       gross_margin: float = GROSS_MARGIN,
                       error_code: int = INSTALLMENTS_ERROR_CODE) -> DataFrame:
    """Mean ticket, default risk, mean expected profit and margin per installment count.

    The margin is the mean profit over the mean amount, both unrounded, and is
    NULL when the mean amount is zero or NULL.
    """
    per_n = _per_installment_count(facts, default_rate, gross_margin, error_code)
    return per_n.select("installments", "transactions",
                        *_model_columns(default_rate, gross_margin))


def _model_columns(default_rate, gross_margin) -> list:
    """Mean ticket, default percentage, mean profit and margin of a per-count row.

    The margin is mean profit over mean amount, which for one installment
    count is exactly 100 times the profit factor; it is NULL when the mean
    amount is zero or NULL.
    """
    mean_profit = F.try_divide(F.col("_profit"), F.col("_n"))
    margin = F.when(F.col("_cents") != 0,
                    F.lit(100) * profit_factor_exact("installments", default_rate, gross_margin))
    q = cumulative_default_exact("installments", default_rate)
    return [
        mean_money("_cents", "_n").alias("avg_ticket"),
        F.round(F.lit(100) * q, 2).cast("double").alias("cumulative_default_pct"),
        F.round(mean_profit, 2).cast("double").alias("avg_expected_profit"),
        F.round(margin, 2).cast("double").alias("effective_margin_pct"),
    ]


# Monthly default rates and gross margins the sensitivity table covers.
SENSITIVITY_DEFAULT_RATES = [0.10, 0.15, 0.20, 0.229, 0.25, 0.30]
SENSITIVITY_GROSS_MARGINS = [0.20, 0.25, 0.30]


def installment_profit_sensitivity(facts: DataFrame,
                                   default_rates: list[float] = SENSITIVITY_DEFAULT_RATES,
                                   gross_margins: list[float] = SENSITIVITY_GROSS_MARGINS,
                                   error_code: int = INSTALLMENTS_ERROR_CODE) -> DataFrame:
    """Mean expected profit and margin per installment count under a grid of model rates.

    Sales are aggregated once per installment count; each of those few rows is
    then expanded over the (default rate, gross margin) grid, so the grid never
    multiplies sales.
    """
    per_n = (valid_installments(facts, error_code).groupBy("installments")
             .agg(F.count(F.lit(1)).alias("transactions"),
                  sum_cents("purchase_amount").alias("_cents"),
                  F.count("purchase_amount").alias("_n")))
    grid = F.array(*[F.struct(F.lit(float(d)).alias("d"), F.lit(float(g)).alias("g"))
                     for d in default_rates for g in gross_margins])
    expanded = per_n.select("*", F.explode(grid).alias("_p"))
    d, g = F.col("_p.d"), F.col("_p.g")
    expanded = expanded.withColumn("_profit", profit_of_cents("_cents", "installments", d, g))
    return expanded.select("installments", d.alias("default_rate"), g.alias("gross_margin"),
                           "transactions", *_model_columns(d, g))


# DuckDB statements of the model summaries, evaluated sale by sale.

# Expected profit of a row: exact for single payments, 10 places otherwise.
PROFIT_SQL = """CASE WHEN installments <= 1
     THEN CAST(CAST(round(purchase_amount * 100) AS BIGINT) AS DECIMAL(30,0)) * 0.0025
     ELSE CAST(purchase_amount * (0.25 - (1 - pow(1 - 0.229, installments))
               * (1 - floor(installments / 2) / installments)) AS DECIMAL(38,10)) END"""

_SCORED_SQL = f"""
SELECT *, CASE WHEN installments <= 1 THEN 'single' ELSE 'installment' END AS payment_type,
       1 - pow(1 - 0.229, installments) AS q,
       CASE WHEN installments <= 1 THEN 0.25 * purchase_amount
            ELSE purchase_amount * (0.25 - (1 - pow(1 - 0.229, installments))
                                    * (1 - floor(installments / 2) / installments)) END AS profit,
       {PROFIT_SQL} AS exact_profit
FROM ({ENRICHED_SQL}) WHERE installments <> 999"""

EXPECTED_PROFIT_PER_SALE_SQL = f"""
SELECT merchant_id, purchase_date, purchase_amount, installments, payment_type,
       q AS cumulative_default, profit AS expected_profit
FROM ({_SCORED_SQL})"""

INSTALLMENT_SUMMARY_SQL = f"""
SELECT payment_type, count(*) AS transactions,
       sum(CAST(round(purchase_amount * 100) AS BIGINT)) / 100.0 AS total_revenue,
       round(sum(CAST(round(purchase_amount * 100) AS BIGINT)) / count(purchase_amount)) / 100.0
         AS avg_ticket,
       CAST(round(sum(exact_profit), 2) AS DOUBLE) AS total_expected_profit,
       round(sum(exact_profit) / count(exact_profit), 2) AS avg_expected_profit
FROM ({_SCORED_SQL}) GROUP BY payment_type"""

INSTALLMENT_DETAIL_SQL = f"""
SELECT installments, count(*) AS transactions,
       round(sum(CAST(round(purchase_amount * 100) AS BIGINT)) / count(purchase_amount)) / 100.0
         AS avg_ticket,
       round(100 * (1 - pow(1 - 0.229, installments)), 2) AS cumulative_default_pct,
       round(sum(exact_profit) / count(exact_profit), 2) AS avg_expected_profit,
       round(CASE WHEN avg(purchase_amount) <> 0
                  THEN 100 * avg(profit) / avg(purchase_amount) END, 2) AS effective_margin_pct
FROM ({_SCORED_SQL}) GROUP BY installments"""

VALID_INSTALLMENT_PURCHASES_SQL = f"""
SELECT * FROM ({PREPARED_FACTS_SQL}) WHERE installments <> 999"""
