"""Point-in-time queries over booking versions.

The effective version at a timestamp is the highest version that started at or before it. In a valid history, this is
the version whose validity interval contains the timestamp. With out-of-order or missing timestamps, the rule still
selects exactly one version.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    isnull,
    lead,
    least,
    lit,
    nullif,
    struct,
)

from tillroll.functions.clocks import seconds_between, year_bounds
from tillroll.operators.calendar import fill_days
from tillroll.operators.frames import union_all
from tillroll.operators.ordered import (
    PreviousRow,
    RunningMax,
    RunningSum,
    with_window_measures,
)
from tillroll.plans.core.bookings import VERSION_ORDER

AMENDABLE_COLUMNS = (
    "activity_start_utc",
    "is_cancelled",
    "party_size",
    "patron_key",
    "price_gross",
    "product",
)


def _version_struct(*columns: str) -> Column:
    """Wrap the given columns in a struct that sorts by version number, then landing time."""
    return struct("version_no", "landed_at", *columns)


def get_versions_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Return each booking's effective version as of a UTC timestamp."""
    as_of = f"TIMESTAMP_NTZ '{instant}'"
    state_columns = (
        "valid_from_utc",
        "valid_to_utc",
        "is_cancelled",
        "party_size",
        "price_gross",
        "currency",
        "is_inferred",
    )
    return (
        history.filter(
            f"valid_from_utc <= {as_of} AND coalesce(valid_to_utc > {as_of}, true)"
        )
        .groupBy("booking_key")
        .agg(F.max(_version_struct(*state_columns)).alias("version"))
        .select("booking_key", "version.*")
        .drop("landed_at")
    )


def count_open_bookings_by_day(
    states: DataFrame, bookings: DataFrame, year: int
) -> DataFrame:
    """Count non-cancelled bookings with a future activity, per venue at each UTC midnight of the year.

    To avoid exploding a booking into one row per open day, it emits a positive delta on the first open day and a
    negative delta after the last. A running total per venue then gives the daily counts.
    """
    year_start, year_end = year_bounds(year)
    measures = {
        "open_bookings": "1L",
        "guests": "coalesce(bigint(in_force.party_size), 0)",
        "later_cancelled": "if(is_cancelled, 1L, 0L)",
    }
    deltas = (
        _build_validity_intervals(states, year_start, year_end)
        .filter("NOT in_force.is_cancelled")
        .join(bookings.filter("activity_start_utc IS NOT NULL"), "booking_key")
        .withColumn("until", least("until", _ceil_to_date("activity_start_utc")))
        .filter("since < until")
        .selectExpr("*", "stack(2, since, 1, until, -1) AS (snapshot_date, sign)")
        .filter(col("snapshot_date") <= year_end)
        .groupBy("venue_key", "snapshot_date")
        .agg(
            *(
                F.expr(f"sum(sign * {expr}) AS {name}")
                for name, expr in measures.items()
            )
        )
    )
    venue_window = Window.partitionBy("venue_key").orderBy("snapshot_date")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(venue_window) for name in measures}
    )
    return (
        fill_days(
            running_totals, ["venue_key"], "snapshot_date", col("observed_on"), year_end
        )
        .filter("open_bookings > 0")
        .select("venue_key", "snapshot_date", *measures)
    )


def _ceil_to_date(timestamp_column: str) -> Column:
    return F.expr(
        f"date_add(date(timestampadd(MICROSECOND, -1, {timestamp_column})), 1)"
    )


def _build_validity_intervals(
    states: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return the effective version for the midnights in ``[since, until)``, with at most one row per booking and day."""
    booking_window = Window.partitionBy("booking_key").orderBy("since")
    return (
        states.filter("valid_from_utc IS NOT NULL")
        .withColumn("since", greatest(_ceil_to_date("valid_from_utc"), start_date))
        .filter(col("since") <= end_date)
        .groupBy("booking_key", "since")
        .agg(F.max(_version_struct("is_cancelled", "party_size")).alias("begun"))
        .withColumns(
            {
                "in_force": F.max("begun").over(booking_window),
                "until": lead("since").over(booking_window),
            }
        )
    )


def join_payments_to_versions(
    payments: DataFrame, states: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """As-of join each payment to the version effective at payment time, and add the booking's resulting balance.

    Versions and payments are unioned into one timeline per booking and scanned once, which avoids a range join.
    """
    timeline = union_all(
        [
            states.filter("valid_from_utc IS NOT NULL").select(
                "booking_key",
                col("valid_from_utc").alias("time"),
                _version_struct("is_cancelled", "price_gross").alias("begun"),
            ),
            payments.selectExpr(
                "booking_key",
                "paid_at_utc AS time",
                "payment_key",
                "landed_at",
                "amount",
            ),
        ]
    )
    # A version has a null payment key, so it sorts before a payment with the same timestamp.
    windowed = with_window_measures(
        timeline.withColumn("is_untimed", isnull("time")),
        keys=["booking_key"],
        order=["is_untimed", "time", "payment_key", "landed_at"],
        measures={"latest": RunningMax("begun"), "paid": RunningSum("amount")},
        census=census,
    )
    return (
        windowed.filter("begun IS NULL")
        .withColumn("version", F.expr("if(is_untimed, NULL, latest)"))
        .selectExpr(
            "payment_key",
            "landed_at",
            "booking_key",
            "time AS paid_at_utc",
            "amount",
            "version.version_no",
            "version.is_cancelled",
            "version.price_gross",
            "CAST(paid AS decimal(18,2)) AS paid_to_date",
            "CAST(version.price_gross - paid AS decimal(18,2)) AS balance_due",
        )
    )


def find_amendments(versions: DataFrame, census: DataFrame | None = None) -> DataFrame:
    """Return the changes between each reservation version and the previous one."""
    changed_columns = (
        F.expr(f"if({name} <=> before.{name}, NULL, '{name}')")
        for name in AMENDABLE_COLUMNS
    )
    differences = {
        "changes": coalesce(
            nullif(concat_ws(",", *changed_columns), lit("")), lit("none")
        ),
        "party_change": F.expr("bigint(party_size) - before.party_size"),
        "price_change": F.expr(
            "CAST(price_gross - before.price_gross AS decimal(18,2))"
        ),
        "moved_seconds": seconds_between(
            "before.activity_start_utc", "activity_start_utc"
        ),
    }
    output_columns = (
        "reservation_key",
        *VERSION_ORDER,
        "operator_key",
        "valid_from_utc",
    )
    projected = versions.select(*output_columns, *AMENDABLE_COLUMNS)
    return (
        with_window_measures(
            projected,
            ["reservation_key"],
            VERSION_ORDER,
            {"before": PreviousRow(AMENDABLE_COLUMNS)},
            census,
        )
        .filter("before IS NOT NULL")
        .withColumns(differences)
        .select(*output_columns, *differences)
    )
