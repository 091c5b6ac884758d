"""Tests for each data quality check, using valid rows and injected faults."""

import pytest

from tests.support import row, values, make_warehouse
from tillroll.plans.quality import checks, queries

CHECKS = {check.name: check for check in checks.ALL_CHECKS}


def make_modified_feed(feed: str, **overrides) -> dict:
    return {feed: [row(feed, **overrides)]}


def added(feed: str, **overrides) -> dict:
    return {feed: [row(feed), row(feed, days_late=1, **overrides)]}


def make_reservation_versions(*states: str, **latest_overrides) -> dict:
    versions = [
        row("reservation_versions", version_seq=seq, lifecycle=state)
        for seq, state in enumerate(states, 1)
    ]
    return {"reservation_versions": [*versions[:-1], versions[-1] | latest_overrides]}


def make_daily_rates(*days: int) -> dict:
    return {
        "rates_daily": [row("rates_daily", as_of=f"2025-03-{day:02}") for day in days]
    }


FAILURE_CASES = [
    ("dim_venue key unique", added("sites"), 1),
    ("dim_customer key unique", added("patrons"), 1),
    (
        "fct_booking key unique",
        added("reservation_versions", version_seq=2, patron_key=None),
        1,
    ),
    ("fct_booking key unique", added("tickets"), 1),
    (
        "fct_booking_version key unique",
        added("reservation_versions", price_net="50.0"),
        1,
    ),
    ("fct_booking_version key unique", added("reservation_versions"), 0),
    ("fct_payment key unique", added("settlements", settle_value="91.00"), 1),
    ("fct_payment key unique", added("settlements"), 0),
    ("booking has venue", make_modified_feed("tickets", site_no=9), 1),
    ("booking has customer", make_modified_feed("tickets", profile_no=None), 1),
    (
        "customer belongs to booking venue",
        make_modified_feed("patrons", operator_key=2),
        1,
    ),
    (
        "venue has timezone and currency",
        make_modified_feed("sites", olson_tz="Mars/Base", iso_currency=None),
        1,
    ),
    (
        "booking has local activity time",
        make_modified_feed("operators", tz_name=None),
        1,
    ),
    (
        "booked before activity",
        make_modified_feed("tickets", opened_local="2025-03-07 20:00:01"),
        1,
    ),
    (
        "booked before activity",
        make_modified_feed("tickets", opened_local="2025-03-07 20:00:00"),
        0,
    ),
    (
        "cancelled after booked",
        make_modified_feed("tickets", withdrawn_local="2025-02-01 00:00:00"),
        1,
    ),
    (
        "booking currency = venue currency",
        make_modified_feed("reservation_versions", iso_currency="gbp"),
        1,
    ),
    (
        "payment currency = booking currency",
        make_modified_feed("money_movements", iso_currency="EUR"),
        1,
    ),
    ("FX rate exists for every activity date", make_daily_rates(6), 2),
    ("FX rate not stale (carried > 5 days)", make_daily_rates(3, 10), 1),
    ("FX rate not stale (carried > 5 days)", make_daily_rates(4, 10), 0),
    (
        "versions numbered 1..n without gaps",
        added("reservation_versions", version_seq=3),
        1,
    ),
    (
        "exactly one current version per booking",
        make_modified_feed("tickets", outcome="WITHDRAWN"),
        1,
    ),
    (
        "current version status = booking status",
        make_reservation_versions("LIVE", "CANCELLED", valid_from_ts=None),
        1,
    ),
    (
        "cancelled bookings are never reinstated",
        make_reservation_versions("CANCELLED", "LIVE", "LIVE"),
        2,
    ),
    (
        "collections positive, refunds negative",
        make_modified_feed("settlements", settle_value="0.00"),
        1,
    ),
    (
        "refunds do not exceed collections",
        added("settlements", settle_no=2, settle_value="-90.01"),
        1,
    ),
    (
        "apex: money collected = ticket value",
        added("settlements", settle_no=2, settle_value="99.00"),
        1,
    ),
    (
        "hopscotch: live booking with no refund nets to price",
        make_modified_feed("money_movements", moved_value="59.99"),
        1,
    ),
    (
        "no money lost between staging and core",
        make_modified_feed("reservation_versions", operator_key=9),
        1,
    ),
    (
        "payments quarantined (booking not in extract)",
        make_modified_feed("money_movements", reservation_key=7),
        1,
    ),
    (
        "customers with no usable email (cannot be matched)",
        make_modified_feed("site_profiles", mail=" "),
        1,
    ),
]


@pytest.mark.parametrize("name, fault, failures", FAILURE_CASES)
def test_check_reports_expected_failure_count(spark, name, fault, failures):
    assert values(
        checks.run(make_warehouse(spark, **fault), [CHECKS[name]]), "failures"
    ) == [failures]


def test_duplicate_fx_rate_fails_uniqueness_check(spark):
    warehouse = make_warehouse(spark).storing(
        "dim_fx_daily", write=lambda _, df: df.union(df.limit(1))
    )
    assert values(
        checks.run(warehouse, [CHECKS["dim_fx_daily key unique"]]), "failures"
    ) == [1]


def test_every_check_has_a_failure_case():
    assert {name for name, _, failures in FAILURE_CASES if failures} | {
        "dim_fx_daily key unique"
    } == set(CHECKS)
