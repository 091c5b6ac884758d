"""Current booking state and history, with reservations and tickets conformed to one schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.functions.keys import (
    KEY_TEMPLATES,
    build_identifier,
    pack_keys,
    unpack_keys,
    with_keys,
)
from tillroll.operators.frames import union_all
from tillroll.operators.ordered import NextRow, with_window_measures
from tillroll.plans.core.dimensions import union_platforms, lineage_range_aggs
from tillroll.plans.core.schemas import get_table_columns
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.feeds import Feeds, get_lineage_columns

# Versions are ordered by sequence number; on a tie, the later arrival is the newer version.
VERSION_ORDER = ("version_seq", "landed_at")

# Each version is a full snapshot, so the latest one supplies all of these columns, including nulls. They are grouped
# into structs: one per column would be slow to aggregate, and a single struct would prevent column pruning.
_STATE_COLUMNS = {
    "slot": (
        "operator_key",
        "patron_key",
        "activity_start_utc",
        "activity_start_local",
        "is_cancelled",
        "currency",
    ),
    "size": ("party_size", "price_gross"),
    "offer": ("product",),
}


def reservations(versions: DataFrame) -> DataFrame:
    """Return one row per reservation with its latest state and its earliest booking and cancellation times."""
    cancelled_at_exprs = [
        f"if(is_cancelled, valid_from_{zone}, NULL) AS cancelled_at_{zone}"
        for zone in ("utc", "local")
    ]
    event_time_cols = [
        f"{event}_at_{zone}"
        for event in ("booked", "cancelled")
        for zone in ("utc", "local")
    ]
    latest_exprs = [
        f"max(struct({', '.join(VERSION_ORDER + names)})) AS {group}"
        for group, names in _STATE_COLUMNS.items()
    ]
    flattened_cols = [
        f"{group}.{name}" for group, names in _STATE_COLUMNS.items() for name in names
    ]
    return (
        versions.selectExpr("*", *cancelled_at_exprs)
        .groupBy("reservation_key")
        .agg(
            *map(expr, latest_exprs),
            *(expr(f"min({name}) AS {name}") for name in event_time_cols),
            expr("count(*) AS version_count"),
            *lineage_range_aggs(versions),
        )
        .selectExpr("*", "slot.version_seq", *flattened_cols)
        .drop(*_STATE_COLUMNS)
    )


def get_bookings_by_platform(
    current_reservations: DataFrame, tickets: DataFrame
) -> dict[str, DataFrame]:
    """Return each platform's current bookings, still keyed by its source IDs."""
    lineage_exprs = [
        f"{name} AS {prefix}_{name}"
        for name in get_lineage_columns(tickets)
        for prefix in ("first", "last")
    ]
    return {
        RESERVATION_PLATFORM: current_reservations,
        TICKET_PLATFORM: tickets.selectExpr(
            "*", "if(is_cancelled, 2L, 1L) AS version_count", *lineage_exprs
        ),
    }


def conform_bookings(bookings: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Conform bookings to one schema, adding the local activity date and the lead time in calendar days."""
    id_cols = (
        "booking_key",
        "venue_key",
        "customer_key",
        "source_booking_id",
        "source_venue_id",
    )
    id_cols += tuple(
        name for name in extra_cols if name in KEY_TEMPLATES[TICKET_PLATFORM]
    )
    keyed = union_platforms(
        bookings[RESERVATION_PLATFORM], bookings[TICKET_PLATFORM], *id_cols
    )
    output_cols = (
        *get_table_columns("fct_booking"),
        "source_venue_id",
        "first_load_no",
        "last_load_no",
    )
    return keyed.selectExpr(
        *(name for name in output_cols if name in keyed.columns),
        "date(activity_start_local) AS activity_date_local",
        "bigint(datediff(date(activity_start_local), date(booked_at_local))) AS lead_time_days",
        *extra_cols,
    )


def get_booking_arrivals(feeds: Feeds) -> DataFrame:
    """Return each ``booking_key`` with its first arrival time as ``booking_landed_at``, without staging the feeds."""
    first_arrivals = (
        feeds["reservation_versions"]
        .groupBy("reservation_key")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    keyed = union_platforms(first_arrivals, feeds["tickets"], "booking_key")
    return keyed.selectExpr("booking_key", "landed_at AS booking_landed_at")


def with_person_key(
    bookings: DataFrame,
    customers: DataFrame,
    join_keys: Sequence[str] = ("customer_key",),
) -> DataFrame:
    """Add the ``person_key`` of each booking's customer, keeping bookings with no matching customer."""
    hashed_keys = {"customer_key"}.intersection(join_keys)
    lookup = pack_keys(
        customers.select(*join_keys, "person_key"), *hashed_keys, "person_key"
    )
    return unpack_keys(
        pack_keys(bookings, *hashed_keys).join(lookup, list(join_keys), "left"),
        *hashed_keys,
        "person_key",
    )


def conform_bookings_with_person_key(
    bookings: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Add ``person_key``, then apply :func:`conform_bookings`. The join runs first, while rows have few hashed keys."""
    join_key = (
        "source_customer_id"
        if "source_customer_id" in customers.columns
        else "customer_key"
    )
    keyed = {
        platform: with_keys(df, platform, join_key) for platform, df in bookings.items()
    }
    return conform_bookings(
        {
            platform: with_person_key(df, customers, [join_key])
            for platform, df in keyed.items()
        }
    )


def build_reservation_history(
    versions: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Return each version with its validity interval and the next version's lineage as ``next_version``.

    Versions are ordered by sequence number, not event time. Gaps and out-of-order times are kept for quality checks.
    """
    next_row = NextRow(["valid_from_utc", *get_lineage_columns(versions)])
    columns = (
        "reservation_key",
        "version_seq",
        "valid_from_utc",
        "is_cancelled",
        "party_size",
        "price_gross",
        "currency",
    )
    versions = versions.selectExpr(*columns, *get_lineage_columns(versions))
    with_next = with_window_measures(
        versions, ["reservation_key"], VERSION_ORDER, {"next_version": next_row}, census
    )
    return _to_booking_states(with_next).selectExpr(
        "*",
        "next_version.valid_from_utc AS valid_to_utc",
        "next_version.valid_from_utc IS NULL AS is_current",
    )


def ticket_history(tickets: DataFrame) -> DataFrame:
    """Infer each ticket's history: an active version, followed by a cancelled version if the ticket was cancelled.

    Both versions are derived from the ticket's single row, so no shuffle is needed.
    """
    inferred_cols = {
        "booking_key": build_identifier(TICKET_PLATFORM, "booking_key"),
        "valid_from_utc": expr("if(version_no = 1, booked_at_utc, cancelled_at_utc)"),
        "valid_to_utc": expr(
            "if(version_no = 1 AND is_cancelled, cancelled_at_utc, NULL)"
        ),
        "is_cancelled": expr("version_no = 2"),
    }
    return (
        tickets.selectExpr(
            "*", "explode(if(is_cancelled, array(1L, 2L), array(1L))) AS version_no"
        )
        .withColumns(inferred_cols)
        .selectExpr("*", "valid_to_utc IS NULL AS is_current", "true AS is_inferred")
    )


def build_booking_states(versions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return all booking versions without ``valid_to_utc`` and ``is_current``, which avoids a sort."""
    columns = [
        name
        for name in get_table_columns("fct_booking_version")
        if name not in ("valid_to_utc", "is_current")
    ]
    return union_all(
        df.selectExpr(*columns)
        for df in (_to_booking_states(versions), ticket_history(tickets))
    )


def _to_booking_states(versions: DataFrame) -> DataFrame:
    keyed = versions.withColumn(
        "booking_key", build_identifier(RESERVATION_PLATFORM, "booking_key")
    )
    return keyed.selectExpr("*", "version_seq AS version_no", "false AS is_inferred")
