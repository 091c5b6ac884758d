"""Test the star schema with hand-written cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import hash_key, row, values, make_warehouse
from tillroll.plans.core.schemas import CORE_TABLES

RESERVATION_FILTER = f"booking_key = '{hash_key('hopscotch|reservation|100')}'"
TICKET_FILTER = f"booking_key = '{hash_key('apex|site=3|ticket|17')}'"


def version(version_seq: int, days_late: int = 0, **changes) -> dict:
    return row("reservation_versions", days_late, version_seq=version_seq, **changes)


@pytest.mark.parametrize("table", CORE_TABLES)
def test_tables_match_declared_schemas(spark, table):
    expected_dtypes = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(CORE_TABLES[table])
    ]
    assert getattr(make_warehouse(spark), table).dtypes == expected_dtypes


def test_merges_customers_by_email_and_leaves_records_without_email_unmatched(spark):
    patrons = [
        row("patrons", contact_email=" AVA@example.com "),
        row("patrons", patron_key=11, contact_email="none@none.com"),
        row("patrons", patron_key=12, contact_email="none@none.com"),
    ]
    people_df = make_warehouse(spark, patrons=patrons).dim_person
    assert values(people_df, "match_method", "customer_records", "platforms") == [
        ("email", 2, 2),
        ("unmatched", 1, 1),
        ("unmatched", 1, 1),
    ]
    assert values(people_df.filter("email IS NOT NULL"), "person_key") == [
        "671bfe1d2da04aae1d5fed591881771a"
    ]


def test_fx_rates_are_forward_filled_but_not_backfilled(spark):
    rates = [
        row("rates_daily", as_of="2025-04-17", usd_per_unit="9.000000"),
        row("rates_daily", 1, as_of="2025-04-17", usd_per_unit="1.241300"),
        row("rates_daily", 2, as_of="2025-04-17", usd_per_unit="tbc"),
        row("rates_daily", as_of="2025-04-19", base_ccy="NZD", usd_per_unit="0.600000"),
        row("rates_daily", as_of="2025-04-20", quote_ccy="EUR"),
    ]
    daily_rates_df = make_warehouse(spark, rates_daily=rates).dim_fx_daily
    assert values(
        daily_rates_df,
        "currency",
        "day(rate_date)",
        "double(usd_per_unit)",
        "is_carried_forward",
    ) == [
        *[
            ("GBP", 17, 1.2413, False),
            ("GBP", 18, 1.2413, True),
            ("GBP", 19, 1.2413, True),
        ],
        *[("NZD", 17, None, None), ("NZD", 18, None, None), ("NZD", 19, 0.6, False)],
        *[("USD", day, 1.0, False) for day in (17, 18, 19)],
    ]


def test_uses_highest_version_regardless_of_arrival_order(spark):
    versions = [
        version(3, party_size=None),
        version(2, 1, lifecycle="CANCELLED", valid_from_ts="2025-03-02T09:00:00Z"),
        version(1, 2, booked_ts="2025-02-28T23:50:00Z"),
    ]
    booking = (
        make_warehouse(spark, reservation_versions=versions)
        .fct_booking.filter(RESERVATION_FILTER)
        .first()
    )
    assert (booking.party_size, booking.is_cancelled, booking.version_count) == (
        None,
        False,
        3,
    )
    assert (booking.cancelled_at_utc, booking.lead_time_days) == (
        datetime(2025, 3, 2, 9),
        8,
    )


def test_resent_stale_record_does_not_overwrite_newer_record(spark):
    versions = [
        version(1, party_size="2"),
        version(1, 1, party_size="5"),
        version(1, 2, party_size="2"),
    ]
    bookings_df = make_warehouse(spark, reservation_versions=versions).fct_booking
    assert values(
        bookings_df.filter(RESERVATION_FILTER), "party_size", "version_count"
    ) == [(5, 2)]


def test_withdrawn_ticket_has_two_inferred_versions(spark):
    ticket = row("tickets", outcome="WITHDRAWN", withdrawn_local="2025-03-02 09:00:00")
    history_df = make_warehouse(spark, tickets=[ticket]).fct_booking_version.filter(
        f"{TICKET_FILTER} AND is_inferred"
    )
    opened_at = datetime(2025, 3, 1, 16)
    withdrawn_at = datetime(2025, 3, 2, 16)
    assert values(
        history_df,
        "version_no",
        "valid_from_utc",
        "valid_to_utc",
        "is_current",
        "is_cancelled",
    ) == [
        (1, opened_at, withdrawn_at, False, False),
        (2, withdrawn_at, None, True, True),
    ]


def test_takings_aggregate_movements_using_activity_date_fx_rate(spark):
    movements = [
        row(
            "money_movements",
            movement_key=1,
            moved_value="30.00",
            moved_ts="2024-11-01T00:00:00Z",
        ),
        row("money_movements", movement_key=2, moved_value="70.00"),
        row("money_movements", movement_key=3, moved_value="80.00", direction="OUT"),
        row(
            "money_movements", movement_key=4, moved_value="1.00", direction="sideways"
        ),
    ]
    takings_df = make_warehouse(
        spark, money_movements=movements, settlements=[]
    ).mart_booking_takings
    assert values(
        takings_df,
        "activity_date_local",
        "collected",
        "refunded",
        "net_takings",
        "net_takings_usd",
    ) == [
        (date(2025, 3, 7), 0, 0, 0, 0),
        (date(2025, 3, 8), 100, 80, 19, Decimal("23.75")),
    ]


def test_settlements_join_tickets_on_site_and_ticket_number(spark):
    settlements = [
        row("settlements"),
        row("settlements", site_no=4),
        row("settlements", settle_no=2, ticket_no=None),
    ]
    warehouse = make_warehouse(spark, settlements=settlements)
    assert values(warehouse.fct_payment, "source_payment_id") == ["1000", "3-1"]
    quarantined = values(
        warehouse.orphan_payments, "source_payment_id", "source_booking_id"
    )
    assert quarantined == [("3-2", None), ("4-1", "4-17")]


def test_materializing_tables_preserves_results(spark):
    lazy_warehouse = make_warehouse(spark)
    materialized_warehouse = lazy_warehouse.storing(
        "bookings", "ledger", "dim_customer"
    )
    for table in ("fct_booking", "fct_payment", "mart_booking_takings"):
        assert values(getattr(materialized_warehouse, table)) == values(
            getattr(lazy_warehouse, table)
        )
