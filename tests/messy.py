"""Generate small random feeds with frequent data quality issues. All data, including corrupt text, is synthetic."""

from datetime import datetime, timedelta
from random import Random

from tests.support import Tables

_ZONES = [
    "Europe/London",
    "America/New_York",
    "Australia/Lord_Howe",
    "Asia/Kolkata",
    "UTC",
]
_INVALID_ZONES = [None, "Europe/Nowhere", "europe/london", " UTC", "+02:00", "PST", ""]
_CURRENCIES = ["GBP", "USD", "JPY", "KWD"]
_FIRST_NAMES = [
    "Ava",
    "AVA",
    " Ava ",
    "Éva",
    "Eva",
    "Av",
    "Avaa",
    "Юлия",
    "Юля",
    "🙂va",
    "",
    None,
]
_LAST_NAMES = ["Lind", "Lind", "Lund", "Lin", "Østby", "Ostby", "L" * 300, " ", None]
_PRODUCTS = ["Sprint", "SPRINT", " Sprint ", 'Café, "late"', "", " ", None]

# Local times in a DST gap or overlap in one of the time zones, and times at reporting period boundaries.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 30, 1, 30),
    datetime(2025, 10, 26, 1),
    datetime(2025, 10, 26, 2),
    datetime(2025, 3, 9, 2),
    datetime(2025, 11, 2, 1, 59, 59),
    datetime(2025, 4, 6, 1, 45),
    datetime(2025, 10, 5, 2, 15),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 1),
    datetime(2025, 7, 1),
    datetime(2025, 12, 31, 23, 59, 59),
]


class _MessyDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def time(self) -> datetime:
        return self.mostly(
            datetime(2024, 11, 20) + timedelta(minutes=self.randrange(430 * 24 * 60)),
            *_EDGE_CASE_TIMESTAMPS,
        )

    def local(self) -> str | None:
        return self.mostly(
            str(self.time()),
            f" {self.time()} ",
            None,
            "n/a",
            "0000-00-00 00:00:00",
            "2025",
            "09:30",
            " ",
        )

    def utc(self) -> str | None:
        timestamp = self.time().isoformat()
        return self.mostly(
            f"{timestamp}Z",
            f"{timestamp}+02:00",
            f" {timestamp}-05:30 ",
            f"{timestamp}Z ",
            None,
            "2025-02-30T10:00:00Z",
            "#ERR",
        )

    def money(self) -> str | None:
        return self.mostly(
            self.choice(["10.00", "12.50", "12.5", "25.00"]),
            "0.00",
            "-3.00",
            " 7.005 ",
            "1" * 11,
            None,
            "tbc",
        )

    def whole(self) -> str | None:
        return self.mostly(
            str(self.randint(1, 3)),
            " 4 ",
            "2147483647",
            "-2147483648",
            "2147483648",
            None,
            "n/a",
        )

    def email(self) -> str | None:
        default = self.choice(
            [
                "desk@venue.example",
                *(f"guest{self.randrange(40)}@mail.example" for _ in range(2)),
                None,
            ]
        )
        return self.mostly(
            default,
            " GUEST1@mail.example ",
            "guest1@mail.example\t",
            "None@None.com",
            " ",
            "Émile@mail.example",
        )

    def landing(self) -> datetime:
        default = datetime(2025, 10, 10) + timedelta(hours=24 * self.randrange(100))
        return self.mostly(
            default,
            default + timedelta(microseconds=self.randrange(10**10)),
            datetime(2025, 12, 1),
        )

    def hot(self, max_id: int) -> int:
        """Return a skewed ID from 1 to ``max_id``, where the hot key 1 accounts for about a third of all rows."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def venue(self, venue_id: int) -> dict:
        name = self.mostly(
            f"Venue {venue_id % 5}", None, " Venue 1 ", 'Café, "Nord"', " "
        )
        zone = (
            _ZONES[venue_id % len(_ZONES)]
            if venue_id <= 6
            else self.choice(_INVALID_ZONES)
        )
        return dict(
            operator_key=venue_id,
            site_no=venue_id,
            trading_name=name,
            site_title=name,
            vertical="Climbing",
            iso_country=self.mostly(self.choice(["GB", "AU"]), None),
            tz_name=zone,
            olson_tz=zone,
            iso_currency=self.mostly(_CURRENCIES[venue_id % 4], None),
            is_sandbox={4: " TRUE ", 5: "yes", 7: None}.get(venue_id, "False"),
            is_training={4: "1", 5: None}.get(venue_id, "0"),
        )

    def person(self, person_id: int) -> dict:
        email = self.email()
        given_name = self.choice(_FIRST_NAMES)
        family_name = self.choice(_LAST_NAMES)
        venue_id = self.hot(9)
        return dict(
            patron_key=person_id,
            operator_key=venue_id,
            contact_email=email,
            given_name=given_name,
            family_name=family_name,
            registered_ts=self.utc(),
            site_no=venue_id,
            profile_no=person_id % 30,
            mail=email,
            forename=given_name,
            surname=family_name,
            joined_local=self.local(),
            landed_at=self.landing(),
        )

    def version(self) -> dict:
        reservation_key = self.hot(150)
        return dict(
            reservation_key=reservation_key,
            version_seq=self.randint(1, 60 if reservation_key == 1 else 3),
            operator_key=self.mostly(reservation_key % 9 + 1, 1, 9),
            patron_key=self.mostly(self.hot(160), None),
            offering=self.choice(_PRODUCTS),
            session_start_ts=self.utc(),
            booked_ts=self.utc(),
            valid_from_ts=self.utc(),
            lifecycle=self.mostly(
                self.choice(["LIVE", "LIVE", "CANCELLED"]), "cancelled", None
            ),
            party_size=self.whole(),
            price_net=self.money(),
            price_tax=self.money(),
            iso_currency=self.mostly(self.choice(_CURRENCIES), "gbp", None),
            landed_at=self.landing(),
        )

    def movement(self, movement_key: int) -> dict:
        return dict(
            movement_key=movement_key,
            reservation_key=self.mostly(self.hot(160), None),
            moved_value=self.money(),
            direction=self.mostly(self.choice(["IN", "IN", "OUT"]), "in", None),
            moved_ts=self.utc(),
            iso_currency=self.mostly(self.choice(_CURRENCIES), "gbp", None),
            rail=self.choice(["card", "CASH", " Card", None]),
            memo=self.mostly(None, 'said "no",\nthen left \\', "  雨 🙂  "),
            landed_at=self.landing(),
        )

    def ticket(self, ticket_no: int) -> dict:
        return dict(
            site_no=self.hot(9),
            ticket_no=ticket_no,
            profile_no=self.mostly(self.hot(30), None),
            opened_local=self.local(),
            session_local=self.local(),
            product_label=self.choice(_PRODUCTS),
            head_count=self.whole(),
            gross_minor=self.mostly(
                self.choice(["1000", "1250", "25"]),
                "9" * 13,
                "9" * 20,
                "-5",
                None,
                "n/a",
            ),
            outcome=self.mostly(
                self.choice(["FULFILLED", "FULFILLED", "WITHDRAWN"]), "withdrawn", None
            ),
            withdrawn_local=self.choice([None, self.local()]),
            landed_at=self.landing(),
        )

    def pull(self) -> dict:
        ticket_no = self.hot(40)
        state = _MessyDataGenerator(10 * ticket_no + self.randrange(2)).ticket(
            ticket_no
        )
        return state | dict(
            site_no=ticket_no % 3,
            product_label=self.mostly("Sprint", " Sprint ", None),
            landed_at=self.landing(),
        )

    def settlement(self) -> dict:
        return dict(
            site_no=self.hot(9),
            settle_no=self.randint(1, 120),
            ticket_no=self.mostly(self.hot(45), None),
            settle_value=self.money(),
            settle_local=self.local(),
            instrument=self.choice(["CARD", "Cash", None]),
            landed_at=self.landing(),
        )

    def batch(self, batch_id: int) -> dict:
        first_settle_no = self.randint(1, 120)
        return dict(
            batch_id=batch_id,
            site_no=self.hot(10),
            first_settle_no=self.mostly(first_settle_no, None, -(2**63)),
            last_settle_no=self.mostly(
                first_settle_no + self.randint(-2, 8), None, 2**63 - 1
            ),
            closed_local=self.local(),
            declared_value=self.money(),
        )

    def rate(self) -> dict:
        rate_date = (datetime(2025, 1, 10) + timedelta(2 * self.randrange(175))).date()
        return dict(
            as_of=self.mostly(str(rate_date), f" {rate_date} ", "2025", None),
            base_ccy=self.mostly(self.choice(_CURRENCIES), "gbp", None),
            quote_ccy=self.mostly("USD", "EUR", None),
            usd_per_unit=self.mostly(f"{self.uniform(0.5, 3):.6f}", "tbc", None),
            landed_at=self.landing(),
        )

    def with_resends(self, rows: list[dict], *key_columns: str) -> list[dict]:
        """Add duplicates within and across loads. A single load never contains conflicting rows for the same key."""
        resent_rows = [
            row | {"landed_at": self.landing()}
            for row in self.choices(rows, k=len(rows) // 3)
        ]
        distinct_rows = _deduplicate_by_key(
            rows + resent_rows, *key_columns, "landed_at"
        )
        return (
            distinct_rows
            + self.choices(distinct_rows, k=len(rows) // 10)
            + distinct_rows[:1] * 40
        )


def _deduplicate_by_key(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )


def tables(seed: int) -> Tables:
    generator = _MessyDataGenerator(seed)
    return {
        "operators": [generator.venue(i) for i in range(1, 9)],
        "sites": [generator.venue(i) for i in range(1, 9)],
        "patrons": [generator.person(i) for i in range(1, 150)],
        "site_profiles": _deduplicate_by_key(
            [generator.person(i) for i in range(200)], "site_no", "profile_no"
        ),
        "reservation_versions": generator.with_resends(
            [generator.version() for _ in range(450)], "reservation_key", "version_seq"
        ),
        "money_movements": [generator.movement(i) for i in range(400)],
        "tickets": _deduplicate_by_key(
            [generator.ticket(i % 40) for i in range(300)], "site_no", "ticket_no"
        ),
        "ticket_pulls": generator.with_resends(
            [generator.pull() for _ in range(250)], "site_no", "ticket_no"
        ),
        "settlements": generator.with_resends(
            [generator.settlement() for _ in range(400)], "site_no", "settle_no"
        ),
        "settlement_batches": [generator.batch(i) for i in range(80)],
        "rates_daily": [generator.rate() for _ in range(600)],
        "erasure_requests": [
            dict(request_id=i, email=generator.email(), requested_ts=generator.utc())
            for i in range(15)
        ],
        "patron_updates": generator.with_resends(
            [generator.person(generator.hot(170)) for _ in range(120)], "patron_key"
        ),
        "profile_updates": generator.with_resends(
            [generator.person(generator.hot(30)) for _ in range(120)],
            "site_no",
            "profile_no",
        ),
    }
