"""Filters that define the scope of a report."""

from pyspark.sql import DataFrame

from tillroll.functions.clocks import in_year
from tillroll.plans.core.dimensions import join_venues
from tillroll.plans.core.schemas import YEAR_PARTITION

REPORT_YEAR = 2025


def exclude_test_venues(bookings: DataFrame, venues: DataFrame) -> DataFrame:
    """Keep bookings at known non-test venues and add the venue name."""
    return join_venues(bookings, venues.filter("NOT is_test"), "venue_name")


def filter_bookings_by_year(
    bookings: DataFrame, venues: DataFrame, year: int
) -> DataFrame:
    """Keep bookings at non-test venues with an activity in the given year, including cancelled bookings."""
    return exclude_test_venues(_filter_by_year(bookings, year), venues)


def filter_takings_by_year(takings: DataFrame, year: int) -> DataFrame:
    """Keep takings at non-test venues for the given activity year, using the existing ``is_test`` column."""
    return _filter_by_year(takings, year).filter("NOT is_test")


def _filter_by_year(df: DataFrame, year: int) -> DataFrame:
    is_partitioned = YEAR_PARTITION in df.columns
    return df.filter(
        f"{YEAR_PARTITION} = {year}"
        if is_partitioned
        else in_year("activity_date_local", year)
    )
