"""One signed ledger, placed on bookings or quarantined, and added up into takings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillroll.functions import money
from tillroll.functions.clocks import to_local
from tillroll.functions.keys import build_identifier
from tillroll.functions.parsing import ColumnKind, parse
from tillroll.operators.frames import allow_skew_join_split
from tillroll.operators.presence import split_by_parent_match
from tillroll.plans.core.dimensions import (
    union_platforms,
    get_venue_join_keys,
    join_venues,
)
from tillroll.plans.core.rates import with_fx_rate
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.feeds import BOOKING_IDS, get_lineage_columns

MISSING_BOOKING_REASON = "booking not found in extract"
MONEY_COLUMNS = ("collected", "refunded", "net_takings", "collections")


def ledger(movements: DataFrame, settlements: DataFrame, *extra: str) -> DataFrame:
    """All payments of both platforms, whether or not their booking exists."""
    payments = union_platforms(
        movements,
        settlements,
        "payment_key",
        "booking_key",
        "source_payment_id",
        "source_booking_id",
    )
    return payments.selectExpr(
        "payment_key",
        "booking_key",
        "platform",
        "source_payment_id",
        "source_booking_id",
        "payment_type",
        "amount",
        "currency",
        "method",
        "memo",
        "paid_at_utc",
        *get_lineage_columns(payments),
        *extra,
    )


def match_payments(
    payments: DataFrame, bookings: DataFrame, venues: DataFrame
) -> DataFrame:
    """Payments whose booking is at a listed venue, with that venue's clock and the booking's date and currency."""
    hosted = bookings.selectExpr(
        "booking_key",
        *get_venue_join_keys(bookings),
        "activity_date_local",
        "currency AS booking_currency",
    )
    return _with_venue_local_time(
        payments.drop("platform").join(hosted, "booking_key"), venues
    )


def match_payments_by_platform(
    movements: DataFrame,
    settlements: DataFrame,
    bookings: Mapping[str, DataFrame],
    venues: DataFrame,
    bucketed: bool = False,
) -> DataFrame:
    """:func:`placed` for staged rows. They are joined on each platform's own numbers and hashed afterwards.

    Rows that are ``bucketed`` by those numbers are joined where they lie.
    """

    def booked(payments: DataFrame, platform: str) -> DataFrame:
        hosted = bookings[platform].select(
            *BOOKING_IDS[platform],
            build_identifier(platform, "source_venue_id").alias("source_venue_id"),
            col("activity_start_local").cast("date").alias("activity_date_local"),
            col("currency").alias("booking_currency"),
        )
        # A join that reads straight from the aggregation of versions couldn't be split for a hot booking.
        hosted = (
            hosted
            if bucketed
            else allow_skew_join_split(hosted, BOOKING_IDS[platform][0])
        )
        return payments.join(hosted, BOOKING_IDS[platform])

    sides = booked(movements, RESERVATION_PLATFORM), booked(
        settlements, TICKET_PLATFORM
    )
    return _with_venue_local_time(
        ledger(*sides, "source_venue_id", "activity_date_local", "booking_currency"),
        venues,
    )


def _with_venue_local_time(booked: DataFrame, venues: DataFrame) -> DataFrame:
    return join_venues(booked, venues, "tz", "is_test").withColumn(
        "paid_at_local", to_local("paid_at_utc")
    )


def find_orphan_payments(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments without a booking, kept with the reason so that no money disappears unnoticed."""
    _, unplaced = split_by_parent_match(
        payments, bookings.select("source_booking_id"), "source_booking_id"
    )
    return unplaced.withColumn("reason", lit(MISSING_BOOKING_REASON))


def with_payment_totals(
    bookings: DataFrame, payments: DataFrame, ids: list[str]
) -> DataFrame:
    """Add the money that actually moved on each booking; its price plays no part.

    Payments are added up before the join, so it matches one row to one row however many payments a booking has.
    """
    totals = {
        "collected": money.collected("amount"),
        "refunded": money.refunded("amount"),
        "net_takings": F.sum("amount"),
    }
    moved = payments.groupBy(*ids).agg(
        *(total.alias(name) for name, total in totals.items()),
        expr("count_if(payment_type = 'collection') AS collections"),
    )
    return bookings.join(moved, ids, "left").withColumns(
        {name: _coalesce_to_zero(name) for name in totals}
    )


def convert_takings_to_usd(booking_takings: DataFrame, rates: DataFrame) -> DataFrame:
    """Value takings at the rate of the activity's local date, whenever the money moved. Nothing is rounded."""
    priced = with_fx_rate(booking_takings.drop("fx_rate"), rates, "activity_date_local")
    return priced.withColumn(
        "net_takings_usd", money.convert_currency("net_takings", "fx_rate")
    )


def scale_prices_by_exponent(
    raw_tickets: DataFrame, settlements: DataFrame, sites: DataFrame
) -> DataFrame:
    """Ticket prices read with their currency's own number of decimals, beside the money collected for them."""
    ticket = ["site_no", "ticket_no"]
    paid = settlements.groupBy(*ticket).agg(
        money.collected("amount").alias("collected")
    )
    return (
        raw_tickets.join(paid, ticket, "left")
        .join(sites.select("site_no", "currency"), "site_no", "left")
        .withColumn("exponent", money.get_currency_exponent("currency"))
        .withColumn(
            "price_gross",
            money.to_major_units(parse("gross_minor", ColumnKind.LONG), "exponent"),
        )
        .withColumn("collected", _coalesce_to_zero("collected"))
        .select(*ticket, "currency", "exponent", "price_gross", "collected")
        .withColumn("is_settled", expr("collected = price_gross"))
    )


def _coalesce_to_zero(total: str) -> Column:
    return expr(f"CAST(coalesce({total}, 0) AS decimal(18,2))")
