"""Tests for report edge cases and output files."""

from datetime import datetime

from tests.support import row, values, make_warehouse
from tillroll.plans.reports import history, queries
from tillroll.sources.tables import create_literal_df


def test_as_of_lookup_treats_valid_from_as_inclusive(spark):
    versions = [
        row("reservation_versions"),
        row(
            "reservation_versions", version_seq=2, valid_from_ts="2025-03-02T09:00:00Z"
        ),
    ]
    versions_df = make_warehouse(
        spark, reservation_versions=versions, tickets=[]
    ).fct_booking_version
    timestamps = [
        datetime(2025, 3, 1, 8),
        datetime(2025, 3, 2, 8, 59, 59),
        datetime(2025, 3, 2, 9),
    ]
    assert [
        values(history.get_versions_as_of(versions_df, ts), "version_no")
        for ts in timestamps
    ] == [[], [1], [2]]
