"""Monitoring jobs that feed alerts. They cover all venues, including test and unlisted ones."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sizing import broadcast_if_small
from tillroll.plans.core.bookings import get_booking_arrivals
from tillroll.plans.core.rates import forward_fill_rates
from tillroll.plans.monitoring import balances, deliveries, exchange
from tillroll.plans.staging import stages
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.feeds import BOOKING_FEEDS, CUSTOMER_FEEDS, Feeds

# Money movements have no operator key, so they can't be attributed to a tenant until they are matched to a booking.
_DAILY_FEEDS = (*BOOKING_FEEDS, "settlements")


def tenant_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    quiet_after_hours: int = deliveries.FRESHNESS_THRESHOLD_HOURS
) -> DataFrame:
    """Report the time since each venue last delivered each feed, to detect stale sources."""
    feeds = Feeds.in_folder(spark, data_dir)
    feed_names = CUSTOMER_FEEDS + _DAILY_FEEDS
    expected_sources = deliveries.get_expected_sources(feeds, feed_names)
    return deliveries.compute_freshness(
        deliveries.get_landing_times(feeds, feed_names),
        expected_sources,
        quiet_after_hours,
    )


def tenant_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a venue's row count is far above or below its baseline for that weekday."""
    return deliveries.detect_volume_anomalies(
        deliveries.get_landing_times(Feeds.in_folder(spark, data_dir), _DAILY_FEEDS)
    )


def tenant_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each venue's versions and settlements take to first land, to size the extract lookback window."""
    warehouse = Warehouse.open(spark, data_dir, without=["operators"])
    versions = warehouse.versions.selectExpr(
        "'reservation_versions'", "operator_key", "valid_from_utc", "landed_at"
    )
    settlements = warehouse.settlements.selectExpr(
        "'settlements'", "site_no", "paid_at_utc", "landed_at"
    )
    return deliveries.compute_landing_lag(
        versions.union(settlements).toDF("tbl", "venue_no", "happened_at", "landed_at")
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count, amount and age of payments whose booking has not yet landed."""
    warehouse = Warehouse.open(spark, data_dir)
    return balances.compute_daily_backlog(
        warehouse.ledger, get_booking_arrivals(warehouse.feeds)
    )


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded settlements against declared till totals, per site and day."""
    warehouse = Warehouse.open(spark, data_dir, without=["sites"])
    feeds = warehouse.feeds
    return balances.reconcile_till_batches(
        feeds["settlement_batches"], warehouse.settlements, census=feeds["settlements"]
    )


def money_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all staged payments by destination: real, test, unflagged or unlisted venues, or quarantine."""
    warehouse = Warehouse.open(spark, data_dir)
    return balances.money_destinations(
        warehouse.ledger, warehouse.bookings, warehouse.venues
    )


def fx_gap_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges with a missing, forward-filled or stale exchange rate, and the takings affected."""
    warehouse = Warehouse.open(spark, data_dir)
    return exchange.compute_gap_exposure(warehouse.dim_fx_daily, warehouse.takings)


def fx_restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of exchange rate restatements on each venue's monthly takings."""
    warehouse = Warehouse.open(spark, data_dir)
    calendar = warehouse.rate_calendar
    original_rates = forward_fill_rates(
        stages.rates(warehouse.feeds["rates_daily"], as_first_published=True), calendar
    )
    rate_lookup = broadcast_if_small(original_rates, calendar.table_bytes)
    return exchange.compute_restatement_impact(
        warehouse.mart_booking_takings, rate_lookup
    )
