"""Schema definitions for the source feeds, and lazy access to their DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.parsing import ColumnKind
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.tables import create_literal_df

# Ingestion metadata columns. They are not part of a row's content.
LINEAGE_COLUMNS = ("landed_at", "load_no")


@dataclass(frozen=True)
class Feed:
    """A source table's schema: integer ID columns, then string columns with the type to parse each as, if any."""

    platform: str | None
    ids: tuple[str, ...]
    texts: Mapping[str, ColumnKind | None]
    lands: bool = True

    @property
    def content(self) -> list[str]:
        """All columns except the lineage columns."""
        return [*self.ids, *self.texts]

    @property
    def typed(self) -> dict[str, ColumnKind]:
        """The string columns to parse as numbers, dates or timestamps."""
        return {name: kind for name, kind in self.texts.items() if kind}

    @property
    def venue_id(self) -> str:
        """The name of the venue ID column on the feed's platform."""
        return "operator_key" if self.platform == RESERVATION_PLATFORM else "site_no"

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string."""
        columns = [f"{name} bigint" for name in self.ids] + [
            f"{name} string" for name in self.texts
        ]
        return ", ".join(
            [*columns, "landed_at timestamp_ntz"] if self.lands else columns
        )


_TICKET_FEED = Feed(
    TICKET_PLATFORM,
    ("site_no", "ticket_no", "profile_no"),
    {
        "opened_local": ColumnKind.LOCAL,
        "session_local": ColumnKind.LOCAL,
        "product_label": None,
        "head_count": ColumnKind.WHOLE,
        "gross_minor": ColumnKind.LONG,
        "outcome": None,
        "withdrawn_local": ColumnKind.LOCAL,
    },
)

FEEDS = {
    "operators": Feed(
        RESERVATION_PLATFORM,
        ("operator_key",),
        dict.fromkeys(
            [
                "trading_name",
                "vertical",
                "iso_country",
                "iso_currency",
                "tz_name",
                "is_sandbox",
            ]
        ),
        lands=False,
    ),
    "patrons": Feed(
        RESERVATION_PLATFORM,
        ("patron_key", "operator_key"),
        {
            "contact_email": None,
            "given_name": None,
            "family_name": None,
            "registered_ts": ColumnKind.UTC,
        },
    ),
    "reservation_versions": Feed(
        RESERVATION_PLATFORM,
        ("reservation_key", "version_seq", "operator_key", "patron_key"),
        {
            "offering": None,
            "session_start_ts": ColumnKind.UTC,
            "booked_ts": ColumnKind.UTC,
            "valid_from_ts": ColumnKind.UTC,
            "lifecycle": None,
            "party_size": ColumnKind.WHOLE,
            "price_net": ColumnKind.MONEY,
            "price_tax": ColumnKind.MONEY,
            "iso_currency": None,
        },
    ),
    "money_movements": Feed(
        RESERVATION_PLATFORM,
        ("movement_key", "reservation_key"),
        {
            "direction": None,
            "moved_value": ColumnKind.MONEY,
            "iso_currency": None,
            "moved_ts": ColumnKind.UTC,
            "rail": None,
            "memo": None,
        },
    ),
    "sites": Feed(
        TICKET_PLATFORM,
        ("site_no",),
        dict.fromkeys(
            ["site_title", "iso_country", "iso_currency", "olson_tz", "is_training"]
        ),
        lands=False,
    ),
    "site_profiles": Feed(
        TICKET_PLATFORM,
        ("site_no", "profile_no"),
        {
            "mail": None,
            "forename": None,
            "surname": None,
            "joined_local": ColumnKind.LOCAL,
        },
    ),
    "tickets": _TICKET_FEED,
    "ticket_pulls": _TICKET_FEED,
    "settlements": Feed(
        TICKET_PLATFORM,
        ("site_no", "settle_no", "ticket_no"),
        {
            "settle_value": ColumnKind.MONEY,
            "settle_local": ColumnKind.LOCAL,
            "instrument": None,
        },
    ),
    "settlement_batches": Feed(
        TICKET_PLATFORM,
        ("batch_id", "site_no", "first_settle_no", "last_settle_no"),
        {"closed_local": ColumnKind.LOCAL, "declared_value": ColumnKind.MONEY},
        lands=False,
    ),
    "rates_daily": Feed(
        None,
        (),
        {
            "as_of": ColumnKind.DATE,
            "base_ccy": None,
            "quote_ccy": None,
            "usd_per_unit": ColumnKind.RATE,
        },
    ),
    "erasure_requests": Feed(
        None,
        ("request_id",),
        {"email": None, "requested_ts": ColumnKind.UTC},
        lands=False,
    ),
}

# Updates to customer records arrive in separate feeds with the same schema.
UPDATE_FEEDS = {"patrons": "patron_updates", "site_profiles": "profile_updates"}
FEEDS |= {update_feed: FEEDS[name] for name, update_feed in UPDATE_FEEDS.items()}

VENUE_FEEDS = ("operators", "sites")
CUSTOMER_FEEDS = ("patrons", "site_profiles")
BOOKING_FEEDS = ("reservation_versions", "tickets")
PAYMENT_FEEDS = ("money_movements", "settlements")
TRANSACTION_FEEDS = (*BOOKING_FEEDS, *PAYMENT_FEEDS)
WAREHOUSE_FEEDS = (*VENUE_FEEDS, *CUSTOMER_FEEDS, *TRANSACTION_FEEDS, "rates_daily")

# Natural keys of the feeds whose sources redeliver rows. Rows with the same key should have the same content.
NATURAL_KEYS = {
    "reservation_versions": ["reservation_key", "version_seq"],
    "settlements": ["settle_no", "site_no"],
}

# Each platform's booking and customer ID columns. The highest-cardinality column comes first, for sorting.
BOOKING_IDS = {
    RESERVATION_PLATFORM: ["reservation_key"],
    TICKET_PLATFORM: ["ticket_no", "site_no"],
}
CUSTOMER_IDS = {
    RESERVATION_PLATFORM: ["patron_key"],
    TICKET_PLATFORM: ["profile_no", "site_no"],
}


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in the DataFrame."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


class Feeds:
    """Raw feeds by name. Each is loaded on first access, so a job reads only those it needs."""

    def __init__(self, spark: SparkSession, load_feed: Callable[[str], DataFrame]):
        self.spark = spark
        self._open = cache(load_feed)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Feeds:
        """Read each feed from ``<name>.parquet``, which may be a file or a folder of files."""
        return cls(
            spark,
            lambda name: spark.read.schema(FEEDS[name].schema).parquet(
                f"{folder}/{name}.parquet"
            ),
        )

    @classmethod
    def of(cls, spark: SparkSession, **dfs: DataFrame) -> Feeds:
        """Create feeds from the given DataFrames. All other feeds are empty."""
        return cls(
            spark, lambda name: create_literal_df(spark, [], FEEDS[name].schema)
        ).replacing(**dfs)

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return a copy with the named feeds replaced by the given DataFrames."""
        return Feeds(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def without(self, *names: str) -> Feeds:
        """Return a copy in which the named feeds are empty, so that Spark prunes joins to them from the plan."""
        empty_feeds = Feeds.of(self.spark)
        return Feeds(
            self.spark, lambda name: empty_feeds[name] if name in names else self[name]
        )

    def landed(self, since: date | None = None, before: date | None = None) -> Feeds:
        """Filter feeds to rows with ``since <= landed_at < before``. Feeds without ``landed_at`` are not filtered."""

        def load_feed(name: str) -> DataFrame:
            df = self[name]
            if since and FEEDS[name].lands:
                df = df.filter(f"landed_at >= TIMESTAMP_NTZ '{since}'")
            if before and FEEDS[name].lands:
                df = df.filter(f"landed_at < TIMESTAMP_NTZ '{before}'")
            return df

        return Feeds(self.spark, load_feed)
