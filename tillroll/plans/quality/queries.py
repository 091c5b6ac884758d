"""Data quality jobs for the star schema. Test venues are included in the checks."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.quality import checks
from tillroll.plans.quality.profile import profile_text_columns
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.feeds import CUSTOMER_FEEDS, TRANSACTION_FEEDS, Feeds
from tillroll.sources.store import TableStore
from tillroll.sources.tables import resolve_output_folder, write_output

# Tables read both when running checks and when publishing the venues that pass.
_SHARED_WITH_PUBLISHING = ("dim_venue", "dim_fx_daily", "reservations")

# Feeds that multiple checks group by booking.
_REGROUPED_BY_CHECKS = ("reservation_versions", "tickets", "settlements")


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations in each core table. Exact duplicates from resends pass; conflicting duplicates fail."""
    return checks.run(Warehouse.open(spark, data_dir), checks.KEY_CHECKS)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings without a venue or a customer of that venue, and venues without a time zone or currency."""
    return checks.run(Warehouse.open(spark, data_dir), checks.RELATIONSHIP_CHECKS)


def check_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings with a missing local or UTC activity time, or with out-of-order timestamps."""
    return checks.run(Warehouse.open(spark, data_dir), checks.TIME_CHECKS)


def check_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between venue, booking and payment currencies, and missing or stale FX rates."""
    return checks.run(Warehouse.open(spark, data_dir), checks.CURRENCY_CHECKS)


def check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count histories that have gaps or reinstatements, lack a unique current version, or don't match the booking."""
    return checks.run(
        Warehouse.open(spark, data_dir, without=["operators"]), checks.HISTORY_CHECKS
    )


def check_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign errors, excess refunds and mismatches between payments and price, and reconcile the ledger total."""
    return checks.run(Warehouse.open(spark, data_dir), checks.MONEY)


def failing_bookings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the bookings that fail each check with their source ids, so that venues can correct them."""
    return write_output(
        checks.failing_bookings(Warehouse.open(spark, data_dir)),
        output_dir,
        "failing_bookings",
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of the customer and transaction feeds to surface nulls, padding and placeholders."""
    return profile_text_columns(
        Feeds.in_folder(spark, data_dir), CUSTOMER_FEEDS + TRANSACTION_FEEDS
    )
