"""Jobs that each build one star schema table, overwrite the previous output and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import count_rows_by_table
from tillroll.plans.core import dimensions, payments
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.feeds import Feeds
from tillroll.sources.tables import (
    create_literal_df,
    resolve_output_folder,
    write_output,
)


def dim_venue(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the venue dimension from operators and sites. Test venues are flagged and kept."""
    return write_output(
        Warehouse.open(spark, data_dir).dim_venue, output_dir, "dim_venue"
    )


def dim_customer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension from both platforms, linking each record to a person by normalized email."""
    return write_output(
        Warehouse.open(spark, data_dir).dim_customer, output_dir, "dim_customer"
    )


def dim_person(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the person dimension, with customer record and platform counts per person."""
    return write_output(
        Warehouse.open(spark, data_dir, without=["sites"]).dim_person,
        output_dir,
        "dim_person",
    )


def dim_fx_daily(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a USD rate per currency and calendar day, since weekends are the busiest days but have no published rate."""
    return write_output(
        Warehouse.open(spark, data_dir).dim_fx_daily, output_dir, "dim_fx_daily"
    )


def dim_date(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a gap-free date dimension over all activity dates, flagging weekends and days with published rates."""
    warehouse = Warehouse.open(spark, data_dir)
    return write_output(
        dimensions.dates(warehouse.bookings, warehouse.published_rates),
        output_dir,
        "dim_date",
    )


def dim_product(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the product dimension from the free-text labels on each venue's bookings."""
    return write_output(
        dimensions.build_product_dimension(Warehouse.open(spark, data_dir).bookings),
        output_dir,
        "dim_product",
    )


def fct_booking(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the current state of every reservation and ticket, with its venue, customer, person and lead time."""
    return write_output(
        Warehouse.open(spark, data_dir).fct_booking, output_dir, "fct_booking"
    )


def fct_booking_version(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 booking history from reservation versions and inferred ticket versions."""
    history = Warehouse.open(spark, data_dir, without=["operators"]).fct_booking_version
    return write_output(history, output_dir, "fct_booking_version")


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements and settlements as one signed ledger, before they are matched to bookings."""
    return Warehouse.open(spark, data_dir).ledger


def fct_payment(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the payment fact table: payments matched to their booking and venue, with the local payment time."""
    return write_output(
        Warehouse.open(spark, data_dir).fct_payment, output_dir, "fct_payment"
    )


def orphan_payments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine payments whose booking is missing from all feeds, leaving them with no venue or activity date."""
    orphans = Warehouse.open(spark, data_dir, without=["operators"]).orphan_payments
    return write_output(orphans, output_dir, "orphan_payments")


def mart_booking_takings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build collected, refunded and net amounts per booking, in its currency and in USD at the activity date's rate."""
    return write_output(
        Warehouse.open(spark, data_dir).mart_booking_takings,
        output_dir,
        "mart_booking_takings",
    )


def currency_exponent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket prices scaled for currencies with 0, 2 or 3 decimals, and whether the collected amounts match."""
    warehouse = Warehouse.open(spark, data_dir)
    return payments.scale_prices_by_exponent(
        warehouse.feeds["tickets"], warehouse.settlements, warehouse.sites
    )
