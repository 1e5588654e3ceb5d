"""Runnable jobs: each reads a data folder and returns its result lazily.

A data folder holds ``purchases.parquet``, ``new_purchases.parquet`` and
``merchants.parquet``. Every job takes ``(spark, data_dir)``; jobs that write
take an optional output folder and otherwise use a fresh folder under the
session's checkpoint directory (see ``merchlens.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from merchlens.plans import (
    activity,
    analyses,
    batch,
    deliveries,
    findings,
    identity,
    installments,
    market,
    models,
    prepare,
    profile,
    quality,
    sketches,
    trends,
)
from merchlens.plans import merchants as merchant_plans
from merchlens.sources import delivery
from merchlens.workspace import fresh_folder, stable_folder
from merchlens.sources.readers import (
    MERCHANTS,
    NEW_PURCHASES,
    PURCHASES,
    files_digest,
    read_merchants,
    read_merchants_csv,
    read_purchases,
    table_path,
)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases of a data folder."""
    return read_purchases(spark, table_path(data_dir, PURCHASES))


def new_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw next delivery of purchases of a data folder."""
    return read_purchases(spark, table_path(data_dir, NEW_PURCHASES))


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw merchant registry of a data folder."""
    return read_merchants(spark, table_path(data_dir, MERCHANTS))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched purchases of a data folder, row by row."""
    return prepare.enrich_transactions(purchases(spark, data_dir), merchants(spark, data_dir))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared purchases of a data folder (parsed time, calendar columns, filled category)."""
    return prepare.prepared_facts(purchases(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated registry columns of a data folder, one row per merchant id."""
    return prepare.registry_attributes(merchants(spark, data_dir))


# Preparation -----------------------------------------------------------------

def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases with ``purchase_date`` as wall-clock time and calendar columns."""
    return prepare.load_purchases(purchases(spark, data_dir))


def dedupe_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole registry record per merchant_id, the one with the best sales band."""
    return prepare.dedupe_merchants(merchants(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with its deduplicated merchant record, row by row."""
    return enriched(spark, data_dir)


# Business analyses -------------------------------------------------------------

def top_merchants_by_month_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five merchant names by purchase total per month and purchase city, ties kept."""
    return analyses.top_merchants_by_month_city(facts(spark, data_dir), registry(spark, data_dir))


def avg_ticket_by_merchant_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase amount per merchant name and purchase state, no minimum count."""
    return analyses.avg_ticket_by_merchant_state(facts(spark, data_dir), registry(spark, data_dir))


def peak_hours_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hours with the highest purchase total per category, ties kept."""
    return analyses.peak_hours_by_category(facts(spark, data_dir))


def merchant_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per merchant name and the merchant's own city; no cut-off."""
    return analyses.merchant_popularity(facts(spark, data_dir), registry(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchant names and purchases per merchant city, -1 and NULL kept."""
    return analyses.city_summary(facts(spark, data_dir), registry(spark, data_dir))


def city_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per merchant city and category with the category's share of the city."""
    return analyses.city_category_mix(facts(spark, data_dir), registry(spark, data_dir))


def recommended_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities for a new merchant: the merchant-city summary."""
    return analyses.recommended_cities(facts(spark, data_dir), registry(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and mean ticket per known category (``Unknown category`` left out)."""
    return analyses.category_revenue(facts(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and mean ticket per month label; NULL time is one row."""
    return analyses.monthly_trend(facts(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per hour with the hour's share of all purchases (rows)."""
    return analyses.hourly_distribution(facts(spark, data_dir))


def installment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and expected profit of single payments against installment plans."""
    return installments.installment_summary(facts(spark, data_dir))


def installment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ticket, default risk, mean expected profit and margin per installment count."""
    return installments.installment_detail(facts(spark, data_dir))


def expected_profit_per_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sale with its payment type, cumulative default and expected profit."""
    return installments.expected_profit_per_sale(facts(spark, data_dir))


def installment_profit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean expected profit and margin per installment count under a grid of model rates."""
    return installments.installment_profit_sensitivity(facts(spark, data_dir))


def category_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of purchases and of revenue in every purchase state."""
    return analyses.category_share_by_state(facts(spark, data_dir))


# Profiles of the raw tables ------------------------------------------------------

def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration run as one long table of (table, metric, value)."""
    return profile.profile_raw_tables(purchases(spark, data_dir), merchants(spark, data_dir))


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw table."""
    return profile.profile_row_counts(purchases(spark, data_dir), merchants(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and NULL count of every column of both raw tables, one scan each."""
    return profile.profile_columns(purchases(spark, data_dir), merchants(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids, cities, states and categories of purchases; distinct registry ids."""
    return profile.profile_cardinality(purchases(spark, data_dir), merchants(spark, data_dir))


def profile_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw category value, NULL included."""
    return profile.profile_category_counts(purchases(spark, data_dir))


def profile_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase ids absent from the registry, and registry ids never purchased."""
    return profile.profile_orphan_keys(purchases(spark, data_dir), merchants(spark, data_dir))


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows, distinct ids, and the surplus rows beyond one per id."""
    return profile.profile_duplicate_keys(merchants(spark, data_dir))


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest raw purchase_date text, compared as text."""
    return profile.profile_date_range(purchases(spark, data_dir))


def profile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct month labels (``MMM yyyy``) with their ``yyyy-MM`` form."""
    return profile.profile_months(purchases(spark, data_dir))


def profile_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per parsed hour of day, NULL hour one row."""
    return profile.profile_hour_counts(purchases(spark, data_dir))


def profile_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of non-NULL amounts."""
    return profile.profile_amount_stats(purchases(spark, data_dir))


def profile_suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and zero amounts of purchases and NULL names of the registry, one pass."""
    return profile.profile_suspect_values(purchases(spark, data_dir), merchants(spark, data_dir))


def profile_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, amount total and mean per raw installments value, 999 and NULL included."""
    return profile.profile_installments(purchases(spark, data_dir))


def profile_installment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for ``yes`` (installments above 1, 999 too) against ``no`` (the rest)."""
    return profile.profile_installment_flag(purchases(spark, data_dir))


def profile_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty purchase cities with the most rows, with their amount total."""
    return profile.profile_top_cities(purchases(spark, data_dir))


def profile_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty commonest (purchase city, raw category) pairs."""
    return profile.profile_city_category(purchases(spark, data_dir))


def profile_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount total per ``yyyy-MM`` month of the parsed time."""
    return profile.profile_monthly_totals(purchases(spark, data_dir))


def profile_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct non-NULL merchant ids and mean amount per purchase state."""
    return profile.profile_states(purchases(spark, data_dir))


def preview_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any twenty raw purchase rows, unchanged."""
    return profile.preview_purchases(purchases(spark, data_dir))


# Merchant-level analyses ---------------------------------------------------------

def orphan_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase merchant ids with no registry record (NULL is one), with their trade."""
    return merchant_plans.orphan_merchant_ids(purchases(spark, data_dir), merchants(spark, data_dir))


def idle_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry ids never seen in a purchase, with their number of records."""
    return merchant_plans.idle_merchants(purchases(spark, data_dir), merchants(spark, data_dir))


def merchant_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact names held by two or more merchant ids after deduplication."""
    return merchant_plans.merchant_name_conflicts(merchants(spark, data_dir))


def merchant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per deduplicated registry merchant, including those without trade."""
    return merchant_plans.merchant_scorecard(purchases(spark, data_dir), merchants(spark, data_dir))


def merchant_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue of each merchant id in each month."""
    return merchant_plans.merchant_monthly_revenue(purchases(spark, data_dir))


def merchant_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per merchant id, against the previous calendar month."""
    return merchant_plans.merchant_revenue_growth(purchases(spark, data_dir))


def merchant_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative purchases and revenue of each merchant id through each month it trades."""
    return merchant_plans.merchant_running_revenue(purchases(spark, data_dir))


def merchant_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue decile of every trading merchant id, 1 for the top tenth."""
    return merchant_plans.merchant_revenue_deciles(purchases(spark, data_dir))


def top_merchants_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three merchant ids by revenue per purchase state and category, ties kept."""
    return merchant_plans.top_merchants_by_state_category(facts(spark, data_dir),
                                                          registry(spark, data_dir))


def expected_profit_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, expected profit and margin per merchant id over sales with a valid installment count."""
    return merchant_plans.expected_profit_by_merchant(facts(spark, data_dir))


def refunds_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rows and total against gross positive sales, per merchant id with a refund."""
    return merchant_plans.refunds_by_merchant(purchases(spark, data_dir))


def dormant_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated registry merchants with no parsed purchase time on or after 2018-01-01."""
    return merchant_plans.dormant_merchants(purchases(spark, data_dir), merchants(spark, data_dir))


def merchant_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade per merchant group over purchases matched to a registry record."""
    return merchant_plans.merchant_group_revenue(purchases(spark, data_dir), merchants(spark, data_dir))


def category_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids whose purchases carry a category code other than their record's."""
    return merchant_plans.category_code_mismatch(purchases(spark, data_dir), merchants(spark, data_dir))


def sales_range_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants, trading merchants and revenue per registry sales band."""
    return merchant_plans.sales_range_vs_revenue(purchases(spark, data_dir), merchants(spark, data_dir))


def city_merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchants, rows, top merchant share and HHI per purchase city."""
    return merchant_plans.city_merchant_concentration(purchases(spark, data_dir))


def merchant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active merchants and revenue per first-trading-month cohort and later month."""
    return merchant_plans.merchant_cohorts(purchases(spark, data_dir))


# Breakdowns by time, place and category --------------------------------------------

def revenue_rollup_state_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per (state, city, month) with subtotals per city, state and overall."""
    return trends.revenue_rollup_state_city_month(purchases(spark, data_dir))


def state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue for every (state, category), each state, each category and overall."""
    return trends.state_category_cube(purchases(spark, data_dir))


def category_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per hour with one column per category; NULL category in ``rev_unknown``."""
    return trends.category_hour_pivot(purchases(spark, data_dir))


def installment_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases with a known installment count paid in 2 to 12 installments."""
    return trends.installment_mix_by_city(purchases(spark, data_dir))


def cross_city_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often merchants of each city sell to purchases made in another city."""
    return trends.cross_city_purchases(facts(spark, data_dir), registry(spark, data_dir))


def daily_revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows and revenue with the trailing seven-day mean, empty days included."""
    return trends.daily_revenue_moving_average(purchases(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per weekday (1 Monday to 7 Sunday) and hour of the wall-clock time."""
    return trends.weekday_hour_heatmap(purchases(spark, data_dir))


# Deliveries ------------------------------------------------------------------------

def dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct purchase row with the number of times it was delivered."""
    return deliveries.dedupe_purchases(purchases(spark, data_dir))


def late_rows_in_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dated before the delivery's period, counted per ``yyyy-MM`` month."""
    return deliveries.late_rows_in_delivery(new_purchases(spark, data_dir))


def new_merchants_in_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL merchant ids of the delivery found nowhere in the history."""
    return deliveries.new_merchants_in_delivery(purchases(spark, data_dir),
                                                new_purchases(spark, data_dir))


def monthly_trend_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows, revenue and mean ticket over the history with the delivery appended."""
    return deliveries.monthly_trend_combined(purchases(spark, data_dir),
                                             new_purchases(spark, data_dir))


def quarantine_bad_purchases(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Validate purchases; write clean rows, the quarantine and a report; return rejects."""
    out = out_dir or fresh_folder(spark, "quarantine")
    return delivery.quarantine(spark, purchases(spark, data_dir), out)


def append_new_purchases(spark: SparkSession, data_dir: str,
                         history_dir: str | None = None) -> DataFrame:
    """Load the next delivery into the purchase history, idempotently; return the history.

    A delivery is named by its files, so different deliveries all stay and the
    same one is loaded once. Without ``history_dir`` the history lives in a
    folder named after the files of both inputs under the checkpoint directory,
    so a rerun resumes the same history.
    """
    p_path = table_path(data_dir, PURCHASES)
    n_path = table_path(data_dir, NEW_PURCHASES)
    delivery_id = files_digest(spark, n_path)
    target = history_dir or stable_folder(spark, "purchase_history", files_digest(spark, p_path),
                                          delivery_id)
    return delivery.append_delivery(spark, target, purchases(spark, data_dir),
                                    new_purchases(spark, data_dir), delivery_id)


# Batch run and exports -------------------------------------------------------------

def batch_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     merchants_csv: str | None = None) -> DataFrame:
    """Run every business analysis into headed CSV folders; return rows per result.

    ``merchants_csv`` names a registry delivered as headed CSV, which then
    replaces the data folder's Parquet registry.
    """
    out = out_dir or fresh_folder(spark, "report")
    records = read_merchants_csv(spark, merchants_csv) if merchants_csv else merchants(spark, data_dir)
    return batch.run_report(spark, purchases(spark, data_dir), records, out)


def export_peak_hours_csv(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the peak hours as headed CSV and return them read back with a declared schema."""
    out = out_dir or fresh_folder(spark, "export")
    return batch.export_peak_hours_csv(spark, facts(spark, data_dir), out)


# Estimates, samples and percentiles --------------------------------------------------

def approx_distinct_merchants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct merchant ids per purchase city."""
    return sketches.approx_distinct_merchants_by_city(purchases(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50, p90 and p99 of amounts per raw category (rank error <= n / accuracy)."""
    return sketches.approx_amount_quantiles_by_category(purchases(spark, data_dir))


def approx_heavy_hitter_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids holding at least 2% of all rows, with estimated row counts."""
    return sketches.approx_heavy_hitter_merchants(purchases(spark, data_dir))


def sample_purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase row independently with probability 1%, in every category alike."""
    return sketches.sample_purchases_by_category(purchases(spark, data_dir))


def amount_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p90 and p99 of amounts per raw category."""
    return sketches.amount_percentiles_by_category(purchases(spark, data_dir))


# Registry identity -------------------------------------------------------------------

def merchant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids whose registry records share a normalized name, transitively."""
    return identity.merchant_identity_groups(merchants(spark, data_dir))


# Models ------------------------------------------------------------------------------

def merchant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment deduplicated merchants into eight groups with k-means."""
    return models.merchant_clusters(merchants(spark, data_dir))


def predict_sales_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each merchant's sales band from its lag features and purchase-count band."""
    return models.predict_sales_range(merchants(spark, data_dir))


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three months of revenue per category by a robust trend."""
    return models.forecast_category_revenue(purchases(spark, data_dir),
                                            new_purchases(spark, data_dir))


# Markets and activity ---------------------------------------------------------------

def city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per merchant city and category against independence, with Cramér's V."""
    return market.city_category_association(facts(spark, data_dir), registry(spark, data_dir))



def market_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitors, trade, profit and busiest times per merchant city and category."""
    return market.market_entry_report(facts(spark, data_dir), registry(spark, data_dir))



def top_merchant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant ids behind every name of the monthly top five per city."""
    return market.top_merchant_members(facts(spark, data_dir), registry(spark, data_dir))



def market_leader_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long merchants hold a place among their city's top five."""
    return market.market_leader_tenure(facts(spark, data_dir), registry(spark, data_dir))



def opening_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest part of the day with most purchases, per merchant city."""
    return activity.opening_hours_by_city(facts(spark, data_dir), registry(spark, data_dir))



def merchant_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases in hours and days with more than one, per merchant id."""
    return activity.merchant_repeat_rate(purchases(spark, data_dir))



def locate_unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely city of registry merchants whose city is unknown."""
    return activity.locate_unknown_merchants(purchases(spark, data_dir), merchants(spark, data_dir))



def previous_merchant_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered purchase with its merchant's last earlier one."""
    return activity.previous_merchant_purchase(purchases(spark, data_dir), new_purchases(spark, data_dir))



def installment_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments due to each merchant per month, and what defaults leave of them."""
    return activity.installment_cash_flow(purchases(spark, data_dir))



def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue changes per city and month by merchants, purchases and tickets."""
    return activity.explain_revenue_change(purchases(spark, data_dir))



def outlier_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases far above the median of their category."""
    return quality.outlier_purchases(purchases(spark, data_dir))



def delivery_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the next delivery differs from the history, column by column."""
    return quality.delivery_drift(purchases(spark, data_dir), new_purchases(spark, data_dir))



def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue forecast against months that have since arrived."""
    return models.forecast_backtest(purchases(spark, data_dir), new_purchases(spark, data_dir))


def repair_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write purchases with mendable faults repaired, and the repairs per column; return them."""
    return quality.write_repaired(purchases(spark, data_dir), merchants(spark, data_dir),
                                  out_dir or fresh_folder(spark, "repaired"))


def report_findings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the leading results of every question as a readable report; return them."""
    found = findings.report_findings(facts(spark, data_dir), registry(spark, data_dir))
    return findings.write_findings(found, out_dir or fresh_folder(spark, "findings"))


# Building blocks on the whole tables ---------------------------------------------------

def merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase merchant id with the name it is reported under."""
    return prepare.merchant_names(purchases(spark, data_dir), merchants(spark, data_dir))


def sales_band_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry record's sales band with its rank."""
    return prepare.sales_band_ranks(merchants(spark, data_dir))


def category_counts_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category after a NULL category becomes ``Unknown category``."""
    return profile.profile_category_counts(facts(spark, data_dir))


def valid_installment_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared purchases without the installment error code (NULL counts dropped too)."""
    return installments.valid_installments(facts(spark, data_dir))


def suspect_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase rows whose amount is negative or zero."""
    return profile.suspect_purchases(purchases(spark, data_dir))


def labelled_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top merchants per month and city as exported: report order, display headings."""
    return batch.report_result(facts(spark, data_dir), registry(spark, data_dir), "question_1")


def sorted_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant-city summary in report order, most purchases first."""
    return batch.report_result(facts(spark, data_dir), registry(spark, data_dir),
                               "question_4_cities", labelled=False)


def merchants_per_purchase_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct merchant ids per purchase city."""
    return profile.merchants_per_purchase_city(purchases(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw category values, NULL included."""
    return profile.distinct_categories(purchases(spark, data_dir))


def sales_per_purchase_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales over mean purchase counts per purchase-count band of the registry."""
    return profile.sales_per_purchase_band(merchants(spark, data_dir))


def amount_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, smallest and largest of the non-NULL purchase amounts."""
    return profile.amount_extent(purchases(spark, data_dir))


def unregistered_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase merchant ids absent from the registry."""
    return merchant_plans.unregistered_merchant_ids(purchases(spark, data_dir),
                                                    merchants(spark, data_dir))
