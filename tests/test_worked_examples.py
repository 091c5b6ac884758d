"""Test jobs on small inputs against hand-calculated results.

Unless a test overrides them, the feeds contain a London reservation of 60 GBP (75 USD) for 8 March and a
Phoenix ticket of 90 USD for 7 March. One person booked and paid for both on 1 March 2025.
"""

import pytest

from tests.support import hash_key, row, make_valid_tables, write_feeds
from tillroll.catalog import discover_jobs

JOBS = discover_jobs()
LABELS = {
    None: "-",
    hash_key("hopscotch|operator|1"): "otter",
    hash_key("apex|site|3"): "heron",
    hash_key("email|ava@example.com"): "ava",
    hash_key("email|bo@example.com"): "bo",
    **{
        hash_key(f"hopscotch|patron|{number}"): f"patron{number}"
        for number in range(20)
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that formats rows as sorted strings, with - for null and short labels for known keys."""

    def run_job(
        job_name: str, columns: str = "*", condition: str = "true", **tables: list[dict]
    ) -> list[str]:
        df = (
            JOBS[job_name](spark, write_feeds(tmp_path, make_valid_tables(**tables)))
            .filter(condition)
            .select(columns.split())
        )
        return sorted(
            " ".join(LABELS.get(value, str(value)) for value in record)
            for record in df.collect()
        )

    return run_job


def version(number: int, days_late: int = 0, **overrides) -> dict:
    return row("reservation_versions", days_late, version_seq=number, **overrides)


def ticket(number: int, day: str = "2025-03-07", **overrides) -> dict:
    return row(
        "tickets", ticket_no=number, **{"session_local": f"{day} 20:00:00", **overrides}
    )


def settlement(
    number: int, ticket_no: int | None, amount: str, days_late: int = 0, **overrides
) -> dict:
    return row(
        "settlements",
        days_late,
        settle_no=number,
        ticket_no=ticket_no,
        settle_value=amount,
        **overrides,
    )


def movement(
    number: int, direction: str, amount: str, moved_ts: str | None, **overrides
) -> dict:
    fields = dict(direction=direction, moved_value=amount, moved_ts=moved_ts)
    return row("money_movements", movement_key=number, **fields, **overrides)


def patron(
    number: int, email: str | None, name: str = "Ava Lind", venue: int = 1
) -> dict:
    given_name, _, family_name = name.partition(" ")
    fields = dict(contact_email=email, given_name=given_name, family_name=family_name)
    return row("patrons", patron_key=number, operator_key=venue, **fields)


def rate(day: str, value: str = "1.250000", days_late: int = 0, **overrides) -> dict:
    return row("rates_daily", days_late, as_of=day, usd_per_unit=value, **overrides)


DUPLICATE_SETTLEMENTS = [
    settlement(1, 17, "90.00"),
    settlement(1, 17, "90.00", 1),
    settlement(1, 17, "90.0", 2, instrument=None),
]
FULL_YEAR_RATES = [rate("2024-12-01"), rate("2025-12-31")]


def test_dim_date_has_no_gaps_and_includes_iso_years(run):
    tickets = [
        ticket(1, "2024-12-29"),
        ticket(2, "2024-12-29"),
        ticket(3, "2024-12-31"),
        ticket(4, "soon"),
    ]
    assert run(
        "dim_date",
        tickets=tickets,
        reservation_versions=[],
        rates_daily=[rate("2024-12-30")],
    ) == [
        "2024-12-29 2024 4 2024-12 2024 52 7 True False 2",
        "2024-12-30 2024 4 2024-12 2025 1 1 False True 0",
        "2024-12-31 2024 4 2024-12 2025 1 2 False False 1",
    ]


def test_product_name_uses_most_common_spelling_with_lexicographic_tiebreak(run):
    labels = ["Sprint", " Sprint ", "SPRINT", "laps", "Laps", " ", None]
    tickets = [
        ticket(day, f"2025-03-0{day}", product_label=label)
        for day, label in enumerate(labels, start=1)
    ]
    columns = "product_code product_name bookings spellings first_activity_date last_activity_date"
    assert run("dim_product", columns, tickets=tickets, reservation_versions=[]) == [
        "laps Laps 2 2 2025-03-04 2025-03-05",
        "sprint Sprint 3 2 2025-03-01 2025-03-03",
    ]


def test_column_profile_distinguishes_null_blank_and_padded_values(run):
    rails = [None, "", "  ", " a", "b", "b", "🙂🙂🙂", "🙂🙂🙂"]
    movements = [
        row("money_movements", movement_key=number, rail=rail)
        for number, rail in enumerate(rails)
    ]
    assert run(
        "raw_column_profile",
        "*",
        "column_name IN ('rail', 'memo')",
        money_movements=movements,
    ) == [
        "money_movements memo 8 8 0 0 0 - - -",
        "money_movements rail 8 1 2 1 5 3 b 2",
    ]


def test_rollup_subtotals_sum_rounded_amounts(run):
    versions = [
        version(1),
        version(1, reservation_key=101, session_start_ts="2025-04-08T14:00:00Z"),
    ]
    movements = [
        movement(number, "IN", "0.02", None, reservation_key=number)
        for number in (100, 101)
    ]
    assert run(
        "takings_rollup",
        reservation_versions=versions,
        money_movements=movements,
        rates_daily=FULL_YEAR_RATES,
    ) == [
        "month - - 2025-03 90.03",
        "month - - 2025-04 0.03",
        "platform apex - - 90.00",
        "platform hopscotch - - 0.06",
        "platform_month apex - 2025-03 90.00",
        "platform_month hopscotch - 2025-03 0.03",
        "platform_month hopscotch - 2025-04 0.03",
        "total - - - 90.06",
        "venue apex Heron Karts - 90.00",
        "venue hopscotch Otter Climbing - 0.06",
        "venue_month apex Heron Karts 2025-03 90.00",
        "venue_month hopscotch Otter Climbing 2025-03 0.03",
        "venue_month hopscotch Otter Climbing 2025-04 0.03",
    ]


def test_rolling_totals_include_prior_year_but_year_to_date_does_not(run):
    tables = dict(
        tickets=[ticket(1, "2024-12-26"), ticket(2, "2025-01-01")],
        settlements=[settlement(1, 1, "10.00"), settlement(2, 2, "1.00")],
    )
    day_filter = "dayofyear(activity_date) IN (1, 2, 22, 23, 365)"
    assert run(
        "rolling_daily_takings",
        "*",
        day_filter,
        reservation_versions=[],
        rates_daily=FULL_YEAR_RATES,
        **tables,
    ) == [
        "heron 2025-01-01 1 1.00 11.00 11.00 1.00",
        "heron 2025-01-02 0 0.00 1.00 11.00 1.00",
        "heron 2025-01-22 0 0.00 0.00 11.00 1.00",
        "heron 2025-01-23 0 0.00 0.00 1.00 1.00",
        "heron 2025-12-31 0 0.00 0.00 0.00 1.00",
    ]


def test_cash_takings_use_local_payment_date_for_month_and_fx_rate(run):
    movements = [
        movement(1, "IN", "10.00", "2025-03-31T22:30:00Z"),
        movement(2, "IN", "10.00", "2025-03-31T23:30:00Z", rail="CARD"),
        movement(3, "OUT", "3.00", "2025-04-01T09:00:00Z"),
        movement(4, "?", "1.00", "2025-04-01T09:00:00Z"),
        movement(5, "IN", "7.00", "2025-04-02T09:00:00Z"),
    ]
    rates = [rate("2025-03-31"), rate("2025-04-01", "2.000000")]
    assert run(
        "cash_takings_by_method",
        money_movements=movements,
        settlements=[],
        rates_daily=rates,
    ) == [
        "otter 2025-03 card 1 0 12.50 0.00 12.50",
        "otter 2025-04 card 4 1 20.00 6.00 12.00",
    ]


def test_prepaid_balance_covers_month_ends_strictly_before_activity_date(run):
    settlements = [
        settlement(1, 1, "50.00", settle_local="2025-01-31 23:59:59"),
        settlement(2, 1, "-50.00", settle_local="2025-03-01 00:00:00"),
    ]
    assert run(
        "prepaid_balance_monthly",
        tickets=[ticket(1, "2025-04-30")],
        settlements=settlements,
    ) == [
        "heron USD 2025-01-31 1 50.00",
        "heron USD 2025-02-28 1 50.00",
        "heron USD 2025-03-31 1 0.00",
    ]


def test_classifies_each_payment_vs_price_pattern(run):
    fulfilled_cases = [
        ("FULFILLED", amounts) for amounts in ([], [40, 50], [80], [90, -5], [10, -11])
    ]
    cases = [
        *fulfilled_cases,
        *(("WITHDRAWN", amounts) for amounts in ([20], [90, -60], [90, -90])),
        (None, [1]),
    ]
    tickets = [
        ticket(number, outcome=outcome) for number, (outcome, _) in enumerate(cases)
    ]
    payments = [
        (number, str(amount))
        for number, (_, amounts) in enumerate(cases)
        for amount in amounts
    ]
    settlements = [
        settlement(number, *payment) for number, payment in enumerate(payments)
    ]
    assert run(
        "money_vs_price_patterns",
        "*",
        "platform = 'apex'",
        tickets=tickets,
        settlements=settlements,
    ) == [
        "apex deposit kept 1 0 20.00",
        "apex fee kept 1 0 30.00",
        "apex fully refunded 1 0 0.00",
        "apex goodwill refund 1 0 85.00",
        "apex mismatch 1 0 80.00",
        "apex over-refunded 1 0 -1.00",
        "apex paid in full 1 1 90.00",
        "apex unknown status 1 0 1.00",
        "apex unpaid 1 0 0.00",
    ]


def test_local_month_end_evening_falls_in_next_utc_month(run):
    tickets = [
        ticket(17, "2025-03-31"),
        ticket(18, session_local="2025-03-31 16:59:59"),
    ]
    assert run(
        "month_boundary_takings", tickets=tickets, rates_daily=FULL_YEAR_RATES
    ) == ["heron 2025-03 2025-04 1 90.00"]


AMENDED_VERSIONS = [
    version(1),
    version(2, valid_from_ts="2025-03-03T00:00:00Z", party_size="5", price_net="80.00"),
    version(
        4,
        valid_from_ts="2025-03-04T10:00:00Z",
        party_size=None,
        price_net="80.0",
        lifecycle="CANCELLED",
    ),
]


def test_booking_is_open_at_each_midnight_until_cancelled(run):
    assert run(
        "open_bookings_daily", reservation_versions=AMENDED_VERSIONS, tickets=[]
    ) == ["otter 2025-03-02 1 2 1", "otter 2025-03-03 1 5 1", "otter 2025-03-04 1 5 1"]


def test_payment_joins_booking_version_as_of_payment_time(run):
    movements = [
        movement(1, "IN", "10.00", "2025-02-01T00:00:00Z"),
        movement(2, "IN", "50.00", "2025-03-03T00:00:00Z"),
        movement(3, "OUT", "45.00", "2025-03-05T00:00:00Z"),
        movement(4, "IN", "1.00", None),
    ]
    columns = "amount version_no is_cancelled price_gross paid_to_date balance_due"
    assert run(
        "payment_version_as_of",
        columns,
        reservation_versions=AMENDED_VERSIONS,
        money_movements=movements,
        tickets=[],
    ) == [
        "-45.00 4 True 90.00 15.00 75.00",
        "1.00 - - - 16.00 -",
        "10.00 - - - 10.00 -",
        "50.00 2 False 90.00 60.00 30.00",
    ]


def test_amendments_compare_typed_values_across_a_missing_version(run):
    later_versions = [
        AMENDED_VERSIONS[2]
        | {"version_seq": number, "session_start_ts": "2025-03-08T13:00:00Z"}
        for number in (5, 6)
    ]
    columns = "version_seq changes party_change price_change moved_seconds"
    assert run(
        "booking_amendments",
        columns,
        reservation_versions=[*AMENDED_VERSIONS, *AMENDED_VERSIONS, *later_versions],
    ) == [
        "2 party_size,price_gross 3 30.00 0",
        "4 is_cancelled,party_size - 0.00 0",
        "5 activity_start_utc - 0.00 -3600",
        "6 none - 0.00 0",
    ]


def test_snapshot_diff_creates_version_on_revert_and_ignores_padding(run):
    snapshots = [
        (0, None, "Sprint"),
        (1, None, " Sprint"),
        (3, "3", "Sprint"),
        (3, "3", "Sprint"),
        (4, None, "Sprint"),
    ]
    pulls = [
        row("ticket_pulls", day, head_count=head_count, product_label=label)
        for day, head_count, label in snapshots
    ]
    assert run(
        "snapshot_diff_history",
        "version_no party_size valid_to_utc is_current",
        ticket_pulls=pulls,
    ) == [
        "1 - 2025-03-04 12:00:00 False",
        "2 3 2025-03-05 12:00:00 False",
        "3 - - True",
    ]


def test_email_audit_flags_conflicting_names_and_duplicates_within_venue(run):
    patrons = [
        *(
            patron(1, "desk@x.example", "Bo Ek"),
            patron(2, "DESK@x.example", "Al Ek", venue=2),
        ),
        *(patron(3, "twice@x.example", "Cy"), patron(4, "twice@x.example", "Di")),
        patron(5, "ava@example.com", "AVA LIND"),
    ]
    assert run("email_identity_audit", patrons=patrons) == [
        "desk@x.example 2 2 2 1 al ek",
        "twice@x.example 2 1 0 2 -",
    ]


def test_fuzzy_match_considers_only_closest_names_at_same_venue(run):
    with_email = [
        patron(10, "ava@example.com"),
        patron(11, "bo@example.com", "Ava Lund"),
    ]
    names = ["AVA lind", "Ava Lnd", "Ava Lunds", "Eve Lind", "Ava"]
    without_email = [patron(number, None, name) for number, name in enumerate(names)]
    columns = "customer_key status distance candidate_people matched_person_key"
    assert run(
        "fuzzy_customer_match",
        columns,
        patrons=[*with_email, *without_email, patron(5, None, venue=2)],
    ) == [
        "patron0 matched 0 1 ava",
        "patron1 ambiguous 1 2 -",
        "patron2 matched 1 1 bo",
        "patron3 none - 0 -",
        "patron4 none - 0 -",
        "patron5 none - 0 -",
    ]


def test_clusters_link_by_email_globally_and_by_name_within_venue(run):
    linked_patrons = [
        patron(1, "ava@example.com"),
        patron(2, "bo@example.com"),
        patron(3, "bo@example.com", "Bo Ek", venue=2),
    ]
    patrons = [
        *linked_patrons,
        patron(4, None, "bo ek", venue=2),
        patron(5, None, "Bo Ek", venue=3),
    ]
    assert run(
        "person_clusters",
        "customer_key cluster_records cluster_people",
        patrons=patrons,
        site_profiles=[],
    ) == ["patron1 4 3", "patron2 4 3", "patron3 4 3", "patron4 4 3", "patron5 1 1"]


def test_payment_conflict_is_attributed_to_booking_of_later_record(run):
    settlements = [settlement(1, 17, "90.00"), settlement(1, 18, "9.00", 1)]
    tables = dict(tickets=[ticket(17), ticket(18)], settlements=settlements)
    assert run(
        "failing_bookings", "check_name source_booking_id venue_key failures", **tables
    ) == [
        "apex: money collected = ticket value 3-18 heron 1",
        "fct_payment key unique 3-18 heron 1",
    ]


def test_tenant_is_marked_quiet_after_exactly_one_week(run):
    tables = dict(
        tickets=[row("tickets", 1), row("tickets", 7, site_no=9)], settlements=[]
    )
    assert run(
        "tenant_freshness",
        "tbl venue_no is_listed silent_hours status",
        "venue_no > 1",
        **tables,
    ) == [
        "settlements 3 True - never",
        "site_profiles 3 True 168 quiet",
        "tickets 3 True 144 fresh",
        "tickets 9 False 0 fresh",
    ]


def test_volume_anomalies_use_four_week_same_weekday_baseline(run):
    weekly_counts = [4, 4, 4, 4, 13, 2, 2]
    days = [7 * week for week, count in enumerate(weekly_counts) for _ in range(count)]
    tickets = [row("tickets", day, ticket_no=number) for number, day in enumerate(days)]
    assert run(
        "tenant_volume_anomalies",
        "load_date n usual status",
        "tbl = 'tickets'",
        tickets=tickets,
    ) == [
        "2025-03-29 13 4.0 spike",
        "2025-04-05 2 6.25 drop",
        "2025-04-12 2 5.75 normal",
    ]


def test_landing_lag_is_measured_from_event_time_to_first_ingestion(run):
    event_times = [
        "2025-03-01T13:00:00Z",
        "2025-02-28T12:00:00Z",
        "2025-02-26T11:59:59Z",
        None,
    ]
    versions = [
        version(number, days_late, valid_from_ts=ts)
        for number, ts in enumerate(event_times)
        for days_late in (0, 30)
    ]
    assert run("tenant_landing_lag", reservation_versions=versions, settlements=[]) == [
        "reservation_versions 1 4 1 1 1 1 0 259201"
    ]


def test_payment_is_quarantined_through_day_before_booking_arrives(run):
    settlements = [
        *DUPLICATE_SETTLEMENTS[:2],
        settlement(2, None, "-5.00", 1),
        settlement(3, 17, "1", 2),
    ]
    assert run(
        "quarantine_backlog",
        tickets=[row("tickets", days_late=2)],
        settlements=settlements,
    ) == [
        "2025-03-01 apex USD 1 1 90.00 0",
        "2025-03-02 apex USD 2 1 85.00 1",
        "2025-03-03 apex USD 1 0 -5.00 1",
    ]


def test_overlapping_batches_both_count_settlement_and_reversed_range_is_empty(run):
    ranges = [
        (1, 2, "3.00", "2025-03-01 22:00:00"),
        (2, 3, "7.00", "2025-03-01 23:00:00"),
        (3, 1, "0", None),
    ]
    columns = ("first_settle_no", "last_settle_no", "declared_value", "closed_local")
    batch_fields = [dict(zip(columns, batch, strict=True)) for batch in ranges]
    batches = [
        row("settlement_batches", batch_id=number, **batch)
        for number, batch in enumerate(batch_fields)
    ]
    settlements = [
        settlement(1, 17, "1"),
        settlement(2, None, "2"),
        settlement(2, None, "2", 1),
        settlement(3, 17, "4"),
    ]
    assert run(
        "settlement_reconciliation", settlement_batches=batches, settlements=settlements
    ) == ["3 - 1 0 0 0.00 0.00 0.00", "3 2025-03-01 2 1 4 10.00 9.00 -1.00"]


def test_payments_at_venue_with_null_test_flag_are_reported_separately(run):
    tables = dict(
        sites=[
            row("sites", site_no=number, is_training=flag)
            for number, flag in enumerate(["0", "1", None], start=1)
        ],
        tickets=[ticket(17, site_no=number) for number in range(1, 5)],
        settlements=[
            settlement(1, 17, str(number), site_no=number) for number in range(1, 6)
        ],
    )
    assert run(
        "money_destinations",
        "destination payments amount",
        "platform = 'apex'",
        **tables,
    ) == [
        "quarantine 1 5.00",
        "real venue 1 1.00",
        "test venue 1 2.00",
        "unflagged venue 1 3.00",
        "unlisted venue 1 4.00",
    ]


def test_fx_rate_gap_is_stale_from_sixth_day(run):
    rates = [
        rate("2025-02-27", base_ccy="USD"),
        rate("2025-02-28"),
        rate("2025-03-06"),
        rate("2025-03-13"),
    ]
    assert run("fx_gap_exposure", rates_daily=rates) == [
        "GBP 2025-02-27 2025-02-27 1 missing 0 0.00",
        "GBP 2025-03-01 2025-03-05 5 carried 0 0.00",
        "GBP 2025-03-07 2025-03-12 6 stale 1 60.00",
    ]


def test_restated_fx_rate_applies_to_forward_filled_days(run):
    rates = [
        rate("2025-03-07"),
        rate("2025-03-07", "1.300000", 1),
        rate("2025-03-07", "n/a", 2),
        rate("2025-03-10"),
    ]
    assert run("fx_restatement_impact", rates_daily=rates) == [
        "otter 2025-03 1 75.00 78.00 3.00"
    ]
