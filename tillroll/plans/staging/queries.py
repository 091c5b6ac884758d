"""Jobs that stage a single feed or audit the staging layer."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.frames import union_all
from tillroll.plans.staging import stages
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.feeds import Feeds


def stage_customers(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Stage customers from both platforms, with consistently normalized emails and registration times in UTC."""
    warehouse = Warehouse.open(spark, data_dir, strict=strict)
    return stages.customers(warehouse.patrons, warehouse.profiles)


def stage_booking_versions(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Stage typed, deduplicated reservation versions with UTC and venue-local timestamps."""
    return Warehouse.open(spark, data_dir, strict=strict).versions


def stage_tickets(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Stage typed tickets with prices in major currency units, and site-local and UTC timestamps."""
    return Warehouse.open(spark, data_dir, strict=strict).tickets


def stage_movements(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Stage money movements as signed amounts: positive when received, negative otherwise."""
    return Warehouse.open(spark, data_dir, strict=strict).movements


def stage_settlements(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Stage typed settlements, deduplicating resent rows to avoid double-counting their amounts."""
    return Warehouse.open(spark, data_dir, strict=strict).settlements


def stage_fx_rates(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Stage the latest parseable USD rate for each currency and day with a published rate."""
    return Warehouse.open(spark, data_dir, strict=strict).published_rates
