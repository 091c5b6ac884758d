"""Snapshot-based change detection for sources that only expose their current state."""

from pyspark.sql import DataFrame

from tillroll.operators.ordered import (
    NextRow,
    PreviousRow,
    RunningSum,
    with_window_measures,
)

TRACKED_COLUMNS = (
    "profile_no",
    "product",
    "party_size",
    "price_gross",
    "activity_start_local",
    "is_cancelled",
)
_TICKET_KEY = ("site_no", "ticket_no")


def build_scd2_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history from staged ticket snapshots, with a new version whenever a tracked column changes."""
    deduplicated = snapshots.select(
        *_TICKET_KEY, "landed_at", *TRACKED_COLUMNS
    ).distinct()
    with_previous = with_window_measures(
        deduplicated,
        _TICKET_KEY,
        ["landed_at"],
        {"before": PreviousRow(TRACKED_COLUMNS)},
        census=snapshots,
    )
    changes = with_previous.filter(
        f"before IS DISTINCT FROM struct({', '.join(TRACKED_COLUMNS)})"
    ).drop("before")
    version_measures = {
        "version_no": RunningSum("one"),
        "after": NextRow(["landed_at"]),
    }
    versions = with_window_measures(
        changes.selectExpr("*", "1 AS one"),
        _TICKET_KEY,
        ["landed_at"],
        version_measures,
        census=snapshots,
    )
    return versions.selectExpr(
        *_TICKET_KEY,
        "version_no",
        "landed_at AS valid_from_utc",
        "after.landed_at AS valid_to_utc",
        "after IS NULL AS is_current",
        *TRACKED_COLUMNS,
    )
