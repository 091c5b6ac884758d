"""Reporting jobs. Unless noted otherwise, each covers one year's activities and excludes test venues."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.plans.core.bookings import with_person_key
from tillroll.plans.reports import history, takings
from tillroll.plans.reports.scope import (
    REPORT_YEAR,
    exclude_test_venues,
    filter_bookings_by_year,
    filter_takings_by_year,
)
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.csv_files import read_report, write_report
from tillroll.sources.feeds import PAYMENT_FEEDS
from tillroll.sources.tables import materialize, resolve_output_folder


def monthly_net_takings(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report collections minus refunds in USD, per venue and local activity month."""
    return takings.aggregate_by_month(
        Warehouse.open(spark, data_dir).mart_booking_takings, year
    ).drop("bookings")


def takings_source_trace(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Trace each figure in the monthly takings report back to its source payment deliveries."""
    warehouse = Warehouse.open(spark, data_dir)
    bookings = filter_bookings_by_year(warehouse.bookings, warehouse.venues, year)
    return takings.aggregate_by_delivery(
        warehouse.movements, warehouse.feeds["settlements"], bookings, warehouse.rates
    )


def takings_rollup(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report monthly takings with subtotals per venue, platform and month, and a grand total."""
    return takings.with_subtotals(monthly_net_takings(spark, data_dir, year=year))


def rolling_daily_takings(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report each venue's takings for every day of the year, with 7-day, 28-day and year-to-date totals."""
    return takings.compute_daily_rolling_totals(
        Warehouse.open(spark, data_dir).mart_booking_takings, year
    )


def cash_takings_by_method(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report cash-basis takings in USD by payment month and method (card, cash or voucher)."""
    warehouse = Warehouse.open(spark, data_dir)
    return takings.aggregate_cash_by_method(
        warehouse.placed_payments, warehouse.rates, year
    )


def prepaid_balance_monthly(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Report month-end prepaid balances for future activities, which explain why cash and takings differ."""
    return takings.compute_month_end_prepayments(
        Warehouse.open(spark, data_dir).placed_payments, year
    )


def money_vs_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why payments differ from price, across all years: retained deposits and fees, goodwill refunds, unpaid bookings."""
    return takings.summarize_payment_patterns(
        Warehouse.open(spark, data_dir).dollar_takings
    )


def month_boundary_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report takings whose activity month differs between UTC and the venue's local time, across all years."""
    return takings.summarize_month_boundary_shifts(
        Warehouse.open(spark, data_dir).dollar_takings
    )


def booking_status_as_of(
    spark: SparkSession, data_dir: str, *, instant: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return a snapshot of all bookings as of a UTC timestamp, including those at test venues."""
    return history.get_versions_as_of(
        Warehouse.open(spark, data_dir, without=["operators"]).fct_booking_version,
        instant,
    )


def open_bookings_daily(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Count every venue's open bookings at each UTC midnight, and how many of them were later cancelled."""
    warehouse = Warehouse.open(spark, data_dir, without=["operators"])
    return history.count_open_bookings_by_day(
        warehouse.booking_states, warehouse.bookings, year
    )


def payment_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every matched payment with its booking version at payment time, the amount paid to date and the balance due."""
    warehouse = Warehouse.open(spark, data_dir)
    hot_key_source = warehouse.delivered_keys(
        "booking_key", "reservation_versions", *PAYMENT_FEEDS
    )
    return history.join_payments_to_versions(
        warehouse.fct_payment, warehouse.booking_states, hot_key_source
    )


def booking_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-version change log of all reservations, covering party size, price, time, product, patron and status."""
    warehouse = Warehouse.open(spark, data_dir, without=["operators"])
    return history.find_amendments(
        warehouse.versions, census=warehouse.feeds["reservation_versions"]
    )
