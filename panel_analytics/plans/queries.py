"""Named queries over a folder of input tables: each takes (spark, base_dir).

``base_dir`` holds ``invoice_lines.parquet``, ``case_reports.parquet`` and
``vaccination_reports.parquet``. Each function returns a lazy DataFrame (jobs
that must write tables do so and return what they read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.plans import (
    cohorts,
    demand,
    retail,
    vaccination,
)
from panel_analytics.session import stable_path
from panel_analytics.sources.sinks import publish_files, write_table
from panel_analytics.sources.tables import (
    case_reports,
    invoice_lines,
    table_path,
    vaccination_reports,
)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail.clean_lines(invoice_lines(spark, base_dir))


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned lines without their free-text columns, for analyses that do not read them."""
    return retail.clean_facts(invoice_lines(spark, base_dir))


def _who_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, date and customer of the cleaned lines, for analyses of who bought when."""
    return retail.clean_facts(invoice_lines(spark, base_dir), with_price=False)


# Retail cleaning and summaries.

def retail_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned invoice lines: known customer, positive quantity and price, earliest copy per
    (invoice, stock code, quantity).
    """
    return _clean(spark, base_dir)


def retail_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of counts at each cleaning stage: total, NULL customer, with customer, valid,
    duplicate, clean.
    """
    return retail.cleaning_audit(invoice_lines(spark, base_dir))


def retail_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid duplicate keys that occur more than once and how their copies differ (prices,
    dates, exact copies).
    """
    return retail.duplicate_report(invoice_lines(spark, base_dir))


def retail_description_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock codes with several product texts, counted exactly and after folding case and edge
    blanks.
    """
    return retail.description_conflicts(invoice_lines(spark, base_dir))


def retail_invoice_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and revenue per invoice of cleaned lines, with its customer and date."""
    return retail.invoice_totals(_facts(spark, base_dir))


def retail_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers, invoices, lines, units and revenue per calendar month of cleaned lines."""
    return retail.monthly_summary(_facts(spark, base_dir))


def retail_cancellations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cancelled invoices, lines, units, value and customers per month, from raw 'C' invoices."""
    return retail.cancellations_by_month(invoice_lines(spark, base_dir))


def retail_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer profile: cohort month, first and last purchase, invoices, lines, units,
    revenue, active months.
    """
    return retail.customer_summary(_facts(spark, base_dir))


def retail_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units, revenue, customers and invoices per exact stock code."""
    return retail.product_revenue(_facts(spark, base_dir))


def retail_country_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, invoices, lines, units and revenue per country, with its share of all revenue."""
    return retail.country_summary(_clean(spark, base_dir))


def approx_customer_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact customer count and maximum, approximate median, 90th and 99th percentile of
    revenue per customer.
    """
    return retail.customer_spend_quantiles(_facts(spark, base_dir))


def approx_monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active customers per month (HyperLogLog++), for logs too large for
    exact counts.
    """
    return retail.monthly_active_customers_approx(_who_when(spark, base_dir))


# Cohorts.

def cohort_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first purchase among cleaned lines, with its calendar year and month."""
    return cohorts.assign_cohorts(_who_when(spark, base_dir))


def cohort_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned line tagged with its customer's cohort month, its own month and the period
    index.
    """
    return cohorts.cohort_activity(_who_when(spark, base_dir))


def cohort_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer and active period: (customer_number, cohort_date, cohort_index)."""
    return cohorts.cohort_membership(_who_when(spark, base_dir))


def cohort_retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per monthly cohort in periods 1 to 13 (zeros for empty cells); the
    flagship result.
    """
    return cohorts.retention_matrix(cohorts.cohort_membership(_who_when(spark, base_dir)))


def cohort_retention_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention matrix as percentages of each cohort's period 1."""
    return cohorts.retention_rate(cohort_retention_matrix(spark, base_dir))


def cohort_revenue_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per monthly cohort in periods 1 to 13."""
    return cohorts.revenue_matrix(_facts(spark, base_dir))


def cohort_retention_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention matrix split by each customer's country."""
    return cohorts.retention_by_country(_clean(spark, base_dir))


def approx_cohort_membership_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention matrix with HyperLogLog++ estimates of distinct customers per cell."""
    return cohorts.approx_membership_counts(_who_when(spark, base_dir))


def cohort_retention_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and chain-ladder forecast customers per cohort and period 1 to 13."""
    return cohorts.retention_forecast(cohorts.cohort_membership(_who_when(spark, base_dir)))


# Epidemic case reports.


# Vaccinations.

def epi_rolling_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country case rows paired with dose reports above one dose, with running doses per
    location.
    """
    return vaccination.rolling_vaccinations(
        case_reports(spark, base_dir), vaccination_reports(spark, base_dir)
    )


def epi_vaccination_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running doses per location as a percentage of population (not capped at 100)."""
    return vaccination.vaccination_percentage(
        case_reports(spark, base_dir), vaccination_reports(spark, base_dir)
    )


def epi_vaccination_peak_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location over all places: population, highest running doses and percentage."""
    return vaccination.vaccination_peak_percentage(
        case_reports(spark, base_dir), vaccination_reports(spark, base_dir)
    )


def epi_case_vaccination_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case row with its dose reports of equal location and date, where they exist."""
    return vaccination.case_vaccination_panel(
        case_reports(spark, base_dir), vaccination_reports(spark, base_dir)
    )


def epi_vaccination_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dose-reporting location: rows, days, span, parsed dose sum, unparsed rows, max total."""
    return vaccination.vaccination_location_summary(vaccination_reports(spark, base_dir))


def epi_vaccination_text_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose report rows per text form (null, blank, integer, decimal, padded, other)."""
    return vaccination.vaccination_text_audit(vaccination_reports(spark, base_dir))


def epi_unmatched_doses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dose reports that match no case report, with the reason and the place probably meant."""
    return vaccination.unmatched_doses(
        case_reports(spark, base_dir), vaccination_reports(spark, base_dir)
    )


def epi_vaccination_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dose report per (location, date), the largest by parsed doses, total and text."""
    return vaccination.vaccination_dedup(vaccination_reports(spark, base_dir))


# Jobs that write tables; outputs go to fixed folders under the shared scratch root,
# so a rerun replaces them.


def epi_vaccination_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drops, creates and fills the typed staging table of running doses; returns it with the
    percentage.
    """
    return vaccination.stage_vaccinations(
        spark,
        case_reports(spark, base_dir),
        vaccination_reports(spark, base_dir),
        stable_path(spark, "epi_vaccination_staged"),
    )


def epi_vaccination_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers both inputs as views, publishes the live running-dose view and returns its
    rows.
    """
    for name in ("case_reports", "vaccination_reports"):
        publish_files(spark, name, table_path(base_dir, name))
    return vaccination.publish_vaccination_view(spark)


# Models and repairs.


def customer_return_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's modelled chance of buying in the three months after the latest one."""
    from panel_analytics.plans import model

    return model.customer_return_scores(
        _facts(spark, base_dir), stable_path(spark, "customer_return_model")
    )


def cohort_average_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retention curve: retained over starting customers per period, over cohorts that
    observed it.
    """
    return cohorts.average_retention(cohorts.cohort_membership(_who_when(spark, base_dir)))


def retail_growth_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers per month split into new, retained and resurrected, plus churned."""
    return cohorts.growth_accounting(_who_when(spark, base_dir))


def approx_rolling_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers active in each month and the two months before it."""
    return retail.rolling_active_customers_approx(_who_when(spark, base_dir))


def retail_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a stock code's lowest daily clean price changed, with old and new price."""
    return retail.price_history(_facts(spark, base_dir))


def retail_customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative revenue per starting customer of each monthly cohort, for every observed period."""
    return cohorts.lifetime_value(_facts(spark, base_dir))


def retail_return_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of customers who have bought again by each day after their first purchase."""
    return cohorts.return_curve(_who_when(spark, base_dir))


def retail_stock_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of each product that will suffice in each coming week, and a test on past weeks."""
    sales = write_table(
        demand.weekly_units(_who_when(spark, base_dir)), stable_path(spark, "retail_stock_forecast")
    )
    return demand.stock_forecast(sales)


def epi_fatality_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases, deaths and their ratio by the vaccine doses per person known on each day."""
    return vaccination.fatality_by_coverage(
        case_reports(spark, base_dir), vaccination_reports(spark, base_dir)
    )
