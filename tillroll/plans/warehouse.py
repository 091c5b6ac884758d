"""The staged and core tables as one lazy model over a set of raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.keys import person_key, with_keys
from tillroll.functions.personal import PLACEHOLDER_EMAILS
from tillroll.operators.buckets import (
    estimate_bucket_count,
    in_buckets,
    limit_split_size,
)
from tillroll.operators.frames import union_all
from tillroll.operators.ordered import find_hot_keys
from tillroll.operators.sizing import (
    broadcast_if_small,
    coalesce_if_small,
    repartition_if_large,
)
from tillroll.plans.core import bookings, dimensions, payments, rates
from tillroll.plans.core.schemas import get_table_columns, select_table_columns
from tillroll.plans.staging import stages
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.session import run_named_in_parallel, run_in_parallel
from tillroll.sources.feeds import (
    BOOKING_FEEDS,
    BOOKING_IDS,
    CUSTOMER_IDS,
    FEEDS,
    TRANSACTION_FEEDS,
    Feeds,
)
from tillroll.sources.tables import interim_scope, materialize


def _table(derive: Callable) -> property:
    """A property that is derived once, also when threads ask together, since some derivations run a Spark job."""
    name = derive.__name__

    @wraps(derive)
    def get(warehouse: Warehouse):
        with warehouse._locks.setdefault(name, Lock()):
            if name not in warehouse._known:
                warehouse._known[name] = derive(warehouse)
            return warehouse._known[name]

    return property(get)


@dataclass
class Warehouse:
    """Every table as an unevaluated DataFrame, so that Spark prunes whatever a query doesn't use.

    Any table can be given in ``stored``; the tables that depend on it then read that copy.
    """

    feeds: Feeds
    strict: bool = False
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS
    stored: dict[str, DataFrame] = field(default_factory=dict)
    by_booking: dict[str, DataFrame] = field(default_factory=dict)
    buckets: int = 0
    booking_ids: Sequence[str] = ()

    def __post_init__(self):
        self._known = dict(self.stored)
        self._locks = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        without: Sequence[str] = (),
        strict: bool = False,
    ) -> Warehouse:
        """The model over a folder of raw feeds, leaving out those that the job at hand has no use for."""
        return cls(Feeds.in_folder(spark, data_dir).without(*without), strict)

    @property
    def spark(self) -> SparkSession:
        return self.feeds.spark

    def storing(
        self, *names: str, write: Callable[[str, DataFrame], DataFrame] | None = None
    ) -> Warehouse:
        """Write some tables side by side, by default as interim results, and return the model that reads them."""

        def store(name: str) -> DataFrame:
            return (
                write(name, getattr(self, name))
                if write
                else materialize(getattr(self, name))
            )

        copies = run_named_in_parallel(
            self.spark, {name: partial(store, name) for name in names}
        )
        return replace(self, stored={**self.stored, **copies})

    @contextmanager
    def bucketed(
        self, names: Collection[str] = TRANSACTION_FEEDS
    ) -> Iterator[Warehouse]:
        """The model for a job that groups and joins by booking many times. Its interim results end with the block.

        The named feeds are copied into buckets ``by_booking``, unless they are small or some booking is hot.
        """
        buckets = (
            0
            if self.buckets
            else estimate_bucket_count(*(self.feeds[name] for name in names))
        )
        censuses = (partial(self._gathering_ids, name) for name in TRANSACTION_FEEDS)
        with interim_scope(self.spark):
            if buckets and all(run_in_parallel(self.spark, *censuses)):
                with limit_split_size(self.spark):
                    yield replace(
                        self, by_booking=self._copies(names, buckets), buckets=buckets
                    )
            else:
                yield replace(self)

    def _copies(self, names: Collection[str], buckets: int) -> dict[str, DataFrame]:
        """Each feed is staged as far as single rows allow, so that its readers don't all parse it again."""
        rows = {
            "reservation_versions": stages.parse_versions(
                self.feeds["reservation_versions"], self.strict
            ),
            "tickets": stages.typed(self.feeds["tickets"], "tickets", self.strict),
            "money_movements": self.movements,
            "settlements": self.feeds["settlements"],
        }
        writes = {
            name: partial(
                in_buckets, rows[name], BOOKING_IDS[FEEDS[name].platform], buckets
            )
            for name in names
        }
        return run_named_in_parallel(self.spark, writes)

    def per_platform(self) -> list[Warehouse]:
        """A model of each platform alone if its bookings lie in buckets, which a union of both would hide from Spark.

        The ``history`` and ``ledger`` of each keep the ``booking_ids`` of its buckets. Other models stay in one piece.
        """

        def alone(platform: str) -> Warehouse:
            others = [
                name
                for name, feed in FEEDS.items()
                if feed.platform not in (platform, None)
            ]
            copies = {
                name: rows
                for name, rows in self.by_booking.items()
                if name not in others
            }
            feeds = self.feeds.without(*others)
            return replace(
                self, feeds=feeds, by_booking=copies, booking_ids=BOOKING_IDS[platform]
            )

        return (
            [alone(platform) for platform in BOOKING_IDS]
            if self.buckets and not self.stored
            else [self]
        )

    def delivered_keys(self, key: str, *feeds: str) -> DataFrame:
        """A key for each raw row of some feeds: a cheap census of how the key is spread."""
        return union_all(
            with_keys(self.feeds[name], FEEDS[name].platform, key).select(key)
            for name in feeds
        )

    def _stores_any(self, *names: str) -> bool:
        return not self.stored.keys().isdisjoint(names)

    @property
    def stores_keys(self) -> bool:
        """Whether hashed keys of customers, bookings or payments come from a stored table, and not from the feeds."""
        facts = ("fct_booking", "fct_booking_version", "fct_payment")
        return self._stores_any(
            "customers", "dim_customer", "bookings", "history", "ledger", *facts
        )

    # Staging

    @_table
    def operators(self) -> DataFrame:
        return stages.operators(broadcast_if_small(self.feeds["operators"]))

    @_table
    def sites(self) -> DataFrame:
        return stages.sites(broadcast_if_small(self.feeds["sites"]))

    @_table
    def patrons(self) -> DataFrame:
        return stages.patrons(self.feeds["patrons"], self.strict, self.placeholders)

    @_table
    def profiles(self) -> DataFrame:
        return stages.profiles(
            self.feeds["site_profiles"], self.sites, self.strict, self.placeholders
        )

    @_table
    def versions(self) -> DataFrame:
        return stages.versions(
            self.feeds["reservation_versions"], self.operators, self.strict
        )

    @_table
    def tickets(self) -> DataFrame:
        return stages.tickets(self.feeds["tickets"], self.sites, self.strict)

    @_table
    def movements(self) -> DataFrame:
        return stages.movements(self.feeds["money_movements"], self.strict)

    @_table
    def settlements(self) -> DataFrame:
        distinct = stages.deduplicate_feed(self.feeds["settlements"], "settlements")
        return stages.settlements(distinct, self.sites, self.strict)

    @_table
    def published_rates(self) -> DataFrame:
        return stages.rates(coalesce_if_small(self.feeds["rates_daily"]), self.strict)

    # Staged rows for the tables that go on to group or join them by booking, which then takes no second shuffle.

    def _gathering_ids(self, feed: str) -> list[str]:
        """A feed's booking ids, or none if some booking has too many rows there to gather them in one task."""
        ids = BOOKING_IDS[FEEDS[feed].platform]
        return (
            ids if self.buckets or find_hot_keys(self.feeds[feed], ids) is None else []
        )

    @_table
    def _gathered_versions(self) -> DataFrame:
        if "versions" in self.stored:
            return self.versions
        if "reservation_versions" in self.by_booking:
            return stages.deduplicate_versions(
                self.by_booking["reservation_versions"], self.operators
            )
        ids = self._gathering_ids("reservation_versions")
        return stages.versions(
            self.feeds["reservation_versions"], self.operators, self.strict, ids
        )

    @_table
    def _gathered_tickets(self) -> DataFrame:
        if "tickets" in self.stored or "tickets" not in self.by_booking:
            return self.tickets
        return stages.enrich_tickets(self.by_booking["tickets"], self.sites)

    @property
    def _gathered_movements(self) -> DataFrame:
        return self.by_booking.get("money_movements", self.movements)

    @_table
    def _gathered_settlements(self) -> DataFrame:
        if "settlements" in self.stored:
            return self.settlements
        raw = self.by_booking.get("settlements", self.feeds["settlements"])
        ids = self._gathering_ids("settlements")
        distinct = stages.deduplicate_feed(
            raw, "settlements", ids, bucketed="settlements" in self.by_booking
        )
        return stages.settlements(distinct, self.sites, self.strict)

    # Conformed rows that several tables share. They carry a few working columns beyond the published ones.

    @_table
    def venues(self) -> DataFrame:
        """``dim_venue``, ready to be looked up in."""
        return broadcast_if_small(self.dim_venue)

    @_table
    def rate_calendar(self) -> rates.RateCalendar:
        return rates.RateCalendar.of(self.published_rates)

    @_table
    def rates(self) -> DataFrame:
        """``dim_fx_daily``, ready to be looked up in."""
        known_bytes = (
            None if "dim_fx_daily" in self.stored else self.rate_calendar.table_bytes
        )
        return broadcast_if_small(self.dim_fx_daily, known_bytes)

    @_table
    def customers(self) -> DataFrame:
        return dimensions.customers(self.patrons, self.profiles)

    @_table
    def reservations(self) -> DataFrame:
        return bookings.reservations(self._gathered_versions).drop(
            "first_landed_at", "last_landed_at"
        )

    @_table
    def platform_bookings(self) -> dict[str, DataFrame]:
        """Unless stored tables supply hashed keys, joins use each platform's own numbers, which are far cheaper."""
        return bookings.get_bookings_by_platform(
            self.reservations, self._gathered_tickets
        )

    @_table
    def bookings(self) -> DataFrame:
        """``fct_booking`` without the join to customers, which most reports don't need."""
        if "fct_booking" in self.stored:
            return self.fct_booking.drop("person_key")
        return bookings.conform_bookings(self.platform_bookings)

    @_table
    def booking_states(self) -> DataFrame:
        """``fct_booking_version`` for readers that need only the start of each interval."""
        if "fct_booking_version" in self.stored:
            return self.fct_booking_version
        return bookings.build_booking_states(self.versions, self.tickets)

    @_table
    def history(self) -> DataFrame:
        """``fct_booking_version``, with ``source_booking_id`` unless it is stored."""
        if "fct_booking_version" in self.stored:
            return self.fct_booking_version
        real = bookings.build_reservation_history(
            self._gathered_versions, census=self.feeds["reservation_versions"]
        )
        tickets = self._gathered_tickets if self.booking_ids else self.tickets
        both = dimensions.union_platforms(
            real, bookings.ticket_history(tickets), "source_booking_id"
        )
        return both.select(
            *get_table_columns("fct_booking_version"),
            "source_booking_id",
            *self.booking_ids,
        )

    @_table
    def ledger(self) -> DataFrame:
        return payments.ledger(
            self.movements, self._gathered_settlements, *self.booking_ids
        )

    @property
    def _payments(self) -> DataFrame:
        return (
            self.fct_payment.drop("venue_key")
            if "fct_payment" in self.stored
            else self.ledger
        )

    @_table
    def placed_payments(self) -> DataFrame:
        if self._stores_any("bookings", "fct_booking", "ledger", "fct_payment"):
            return payments.match_payments(self._payments, self.bookings, self.venues)
        staged = self._gathered_movements, self._gathered_settlements
        return payments.match_payments_by_platform(
            *staged, self.platform_bookings, self.venues, bool(self.buckets)
        )

    @_table
    def takings(self) -> DataFrame:
        """Bookings at listed venues with their money, in their own currency."""
        if self._stores_any("bookings", "fct_booking", "ledger", "fct_payment"):
            paid = payments.with_payment_totals(
                self.bookings, self._payments, ["booking_key"]
            )
        else:
            reservation = BOOKING_IDS[RESERVATION_PLATFORM]
            ticket = BOOKING_IDS[TICKET_PLATFORM]
            reservations = self.platform_bookings[RESERVATION_PLATFORM]
            tickets = self.platform_bookings[TICKET_PLATFORM]
            tickets = tickets if self.buckets else repartition_if_large(tickets, ticket)
            platforms = {
                RESERVATION_PLATFORM: payments.with_payment_totals(
                    reservations, self._gathered_movements, reservation
                ),
                TICKET_PLATFORM: payments.with_payment_totals(
                    tickets, self._gathered_settlements, ticket
                ),
            }
            paid = bookings.conform_bookings(platforms, *payments.MONEY_COLUMNS)
        return dimensions.join_venues(paid, self.venues, "venue_name", "is_test")

    @_table
    def dollar_takings(self) -> DataFrame:
        return payments.convert_takings_to_usd(self.takings, self.rates)

    # Core

    @_table
    def dim_venue(self) -> DataFrame:
        return dimensions.venues(
            stages.operators(self.feeds["operators"]), stages.sites(self.feeds["sites"])
        )

    @_table
    def dim_customer(self) -> DataFrame:
        return select_table_columns("dim_customer", self.customers)

    @_table
    def dim_person(self) -> DataFrame:
        return select_table_columns("dim_person", dimensions.people(self.dim_customer))

    @_table
    def dim_fx_daily(self) -> DataFrame:
        return rates.forward_fill_rates(self.published_rates, self.rate_calendar)

    @_table
    def fct_booking(self) -> DataFrame:
        if self._stores_any("bookings", "dim_customer"):
            return select_table_columns(
                "fct_booking",
                bookings.with_person_key(self.bookings, self.dim_customer),
            )
        platforms = bookings.get_bookings_by_platform(self.reservations, self.tickets)
        for platform, records in {
            RESERVATION_PLATFORM: self.patrons,
            TICKET_PLATFORM: self.profiles,
        }.items():
            people = with_keys(records, platform, "customer_key").withColumn(
                "person_key", person_key()
            )
            booked, ids = platforms[platform], CUSTOMER_IDS[platform]
            if self.buckets and find_hot_keys(booked, ids) is None:
                sides = booked.drop(
                    "landed_at", "first_landed_at", "last_landed_at"
                ), people.select(*ids, "person_key")
                booked, people = (in_buckets(rows, ids, self.buckets) for rows in sides)
            platforms[platform] = bookings.with_person_key(booked, people, ids)
        return select_table_columns("fct_booking", bookings.conform_bookings(platforms))

    @_table
    def fct_booking_version(self) -> DataFrame:
        return select_table_columns("fct_booking_version", self.history)

    @_table
    def fct_payment(self) -> DataFrame:
        return select_table_columns("fct_payment", self.placed_payments)

    @_table
    def orphan_payments(self) -> DataFrame:
        if self._stores_any("reservations", "bookings", "fct_booking"):
            known = self.bookings
        else:
            known = self.delivered_keys("source_booking_id", *BOOKING_FEEDS).distinct()
        return select_table_columns(
            "orphan_payments", payments.find_orphan_payments(self.ledger, known)
        )

    @_table
    def mart_booking_takings(self) -> DataFrame:
        return select_table_columns("mart_booking_takings", self.dollar_takings)
