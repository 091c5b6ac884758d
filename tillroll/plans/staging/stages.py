"""Staging transforms, one per raw feed. With ``strict``, unparseable numbers and times fail instead of becoming null."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillroll.functions.clocks import valid_timezone_or_null, to_local, to_utc
from tillroll.functions.parsing import ColumnKind, require_parseable, parse
from tillroll.functions.personal import PLACEHOLDER_EMAILS, usable_email_or_null
from tillroll.operators.dedup import drop_redelivered_rows, fingerprint
from tillroll.operators.frames import union_all
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.feeds import FEEDS, NATURAL_KEYS, get_lineage_columns

REPORTING_CURRENCY = "USD"


def parse_columns(
    df: DataFrame, kinds: Mapping[str, ColumnKind], strict: bool = False
) -> DataFrame:
    """Replace the given string columns with their parsed values."""
    if strict and kinds:
        df = df.filter(
            reduce(
                and_, (require_parseable(name, kind) for name, kind in kinds.items())
            )
        )
    return df.withColumns({name: parse(name, kind) for name, kind in kinds.items()})


def typed(raw_df: DataFrame, feed: str, strict: bool = False) -> DataFrame:
    """Parse a feed's numeric, date and timestamp columns into their declared types."""
    return parse_columns(raw_df, FEEDS[feed].typed, strict)


def deduplicate_feed(
    df: DataFrame, feed: str, partition_by: Sequence[str] = (), bucketed: bool = False
) -> DataFrame:
    """Drop redelivered rows from a feed. Raw strings are compared, so '12.5' and '12.50' are distinct.

    If ``partition_by`` is given, repartition on those keys so that later aggregations and joins on them need no
    further shuffle. Input that is already ``bucketed`` by them is not shuffled at all.
    """
    return _keep_first_arrivals(df, feed, FEEDS[feed].content, partition_by, bucketed)


def _keep_first_arrivals(
    df: DataFrame,
    feed: str,
    content_columns: Sequence[str],
    partition_by: Sequence[str],
    bucketed: bool = False,
) -> DataFrame:
    dedup_keys = list(dict.fromkeys([*partition_by, *NATURAL_KEYS[feed]]))
    partitioned_df = (
        df.repartition(*partition_by) if partition_by and not bucketed else df
    )
    return drop_redelivered_rows(
        partitioned_df, dedup_keys, content_columns, get_lineage_columns(df)
    )


def operators(raw_df: DataFrame) -> DataFrame:
    """Map operators to the common venue schema. Time zones that aren't IANA names become null."""
    return raw_df.withColumn("tz", valid_timezone_or_null("tz_name")).selectExpr(
        "operator_key",
        "trim(trading_name) AS venue_name",
        "vertical",
        "iso_country AS country",
        "iso_currency AS currency",
        "tz",
        "CASE lower(trim(is_sandbox)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_test",
    )


def sites(raw_df: DataFrame) -> DataFrame:
    """Map sites to the common venue schema. Every site is a go-kart track."""
    return raw_df.withColumn("tz", valid_timezone_or_null("olson_tz")).selectExpr(
        "site_no",
        "trim(site_title) AS venue_name",
        "'Go-karting' AS vertical",
        "iso_country AS country",
        "iso_currency AS currency",
        "tz",
        "is_training = '1' AS is_test",
    )


def patrons(
    raw_df: DataFrame,
    strict: bool = False,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Stage patrons with trimmed names and both the raw and the normalized email."""
    return (
        typed(raw_df, "patrons", strict)
        .withColumn("email", usable_email_or_null("contact_email", placeholders))
        .selectExpr(
            "operator_key",
            "patron_key",
            "contact_email AS email_raw",
            "email",
            "trim(given_name) AS first_name",
            "trim(family_name) AS last_name",
            "registered_ts AS registered_at_utc",
            *get_lineage_columns(raw_df),
        )
    )


def profiles(
    raw_df: DataFrame,
    sites_df: DataFrame,
    strict: bool = False,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Stage site profiles with the same cleaning as patrons, and the registration time in local time and UTC."""
    return (
        _join_sites(typed(raw_df, "site_profiles", strict), sites_df)
        .withColumns(
            {
                "email": usable_email_or_null("mail", placeholders),
                "registered_at_utc": to_utc("joined_local"),
            }
        )
        .selectExpr(
            "site_no",
            "profile_no",
            "mail AS email_raw",
            "email",
            "trim(forename) AS first_name",
            "trim(surname) AS last_name",
            "registered_at_utc",
            "joined_local AS registered_at_local",
            *get_lineage_columns(raw_df),
        )
    )


def customers(patrons_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Union the staged customer records of both platforms, keeping their source IDs."""

    def standardize_ids(
        df: DataFrame, platform: str, venue_id: str, customer_id: str
    ) -> DataFrame:
        id_exprs = [
            f"'{platform}' AS platform",
            f"{venue_id} AS venue_no",
            f"{customer_id} AS customer_no",
        ]
        return df.selectExpr(*id_exprs, "*").drop(
            venue_id, customer_id, *get_lineage_columns(df)
        )

    return union_all(
        [
            standardize_ids(
                patrons_df, RESERVATION_PLATFORM, "operator_key", "patron_key"
            ),
            standardize_ids(profiles_df, TICKET_PLATFORM, "site_no", "profile_no"),
        ]
    )


def versions(
    raw_df: DataFrame,
    operators_df: DataFrame,
    strict: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stage reservation versions, deduplicated as in :func:`deduplicate_feed`, with UTC and operator-local times."""
    return deduplicate_versions(
        parse_versions(raw_df, strict), operators_df, partition_by
    )


def parse_versions(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse every delivered version and add a fingerprint of its raw text, which is cheaper to shuffle."""
    feed = "reservation_versions"
    return typed(
        raw_df.withColumn("_content", fingerprint(FEEDS[feed].content)), feed, strict
    )


def deduplicate_versions(
    df: DataFrame, operators_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and enrich the output of :func:`parse_versions` to produce the staged :func:`versions`."""
    df = df.selectExpr(
        "*",
        "lifecycle = 'CANCELLED' AS is_cancelled",
        "price_net + price_tax AS price_gross",
    )
    deduplicated_df = _keep_first_arrivals(
        df, "reservation_versions", ["_content"], partition_by
    )
    local_time_columns = {
        "activity_start_local": to_local("session_start_ts"),
        "booked_at_local": to_local("booked_ts"),
        "valid_from_local": to_local("valid_from_ts"),
    }
    return (
        deduplicated_df.join(
            operators_df.select("operator_key", "tz"), "operator_key", "left"
        )
        .withColumns(local_time_columns)
        .selectExpr(
            *FEEDS["reservation_versions"].ids,
            "trim(offering) AS product",
            "lifecycle",
            "is_cancelled",
            "party_size",
            "price_net",
            "price_tax",
            "price_gross",
            "iso_currency AS currency",
            "session_start_ts AS activity_start_utc",
            "booked_ts AS booked_at_utc",
            "valid_from_ts AS valid_from_utc",
            *local_time_columns,
            *get_lineage_columns(df),
        )
    )


def tickets(raw_df: DataFrame, sites_df: DataFrame, strict: bool = False) -> DataFrame:
    """Stage tickets with prices in major units of the site's currency, and with site-local and UTC times."""
    return enrich_tickets(typed(raw_df, "tickets", strict), sites_df)


def enrich_tickets(parsed_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Build the staged :func:`tickets` from rows already parsed by :func:`typed`."""
    utc_time_columns = {
        "activity_start_utc": to_utc("session_local"),
        "booked_at_utc": to_utc("opened_local"),
        "cancelled_at_utc": to_utc("withdrawn_local"),
    }
    return (
        _join_sites(parsed_df, sites_df)
        .withColumns(utc_time_columns)
        .selectExpr(
            *FEEDS["tickets"].ids,
            "trim(product_label) AS product",
            "outcome",
            "outcome = 'WITHDRAWN' AS is_cancelled",
            "head_count AS party_size",
            "try_cast(gross_minor * 0.01 AS decimal(12,2)) AS price_gross",
            "currency",
            "session_local AS activity_start_local",
            "opened_local AS booked_at_local",
            "withdrawn_local AS cancelled_at_local",
            *utc_time_columns,
            *get_lineage_columns(parsed_df),
        )
    )


def movements(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Stage money movements with signed amounts. Any direction but 'IN' is negated, even if unknown or null."""
    return typed(raw_df, "money_movements", strict).selectExpr(
        *FEEDS["money_movements"].ids,
        "CASE direction WHEN 'IN' THEN 'collection' WHEN 'OUT' THEN 'refund' END AS payment_type",
        "if(direction = 'IN', moved_value, -moved_value) AS amount",
        "iso_currency AS currency",
        "lower(rail) AS method",
        "memo",
        "moved_ts AS paid_at_utc",
        *get_lineage_columns(raw_df),
    )


def settlements(
    deduplicated_df: DataFrame, sites_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Stage already deduplicated settlements, deriving the payment type from the sign and adding the UTC time."""
    return (
        _join_sites(typed(deduplicated_df, "settlements", strict), sites_df)
        .withColumn("paid_at_utc", to_utc("settle_local"))
        .selectExpr(
            *FEEDS["settlements"].ids,
            "if(settle_value < 0, 'refund', 'collection') AS payment_type",
            "settle_value AS amount",
            "currency",
            "lower(instrument) AS method",
            "settle_local AS paid_at_local",
            "paid_at_utc",
            *get_lineage_columns(deduplicated_df),
        )
    )


def rates(
    raw_df: DataFrame, strict: bool = False, as_first_published: bool = False
) -> DataFrame:
    """Return the latest (or first published) parseable USD rate per day and currency. Ties take the highest rate."""
    precedence = (
        "TIMESTAMP_NTZ '1970-01-01' - landed_at" if as_first_published else "landed_at"
    )
    return (
        typed(
            raw_df.filter(col("quote_ccy") == REPORTING_CURRENCY), "rates_daily", strict
        )
        .filter(
            "as_of IS NOT NULL AND base_ccy IS NOT NULL AND usd_per_unit IS NOT NULL"
        )
        .groupBy("as_of", "base_ccy")
        .agg(
            expr(
                f"max(struct({precedence} AS precedence, usd_per_unit, landed_at)) AS statement"
            )
        )
        .selectExpr(
            "as_of AS rate_date",
            "base_ccy AS currency",
            "statement.usd_per_unit",
            "statement.landed_at",
        )
    )


def _join_sites(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Left join the staged sites to add time zone and currency. Unmatched rows get nulls."""
    return df.join(sites_df.select("site_no", "tz", "currency"), "site_no", "left")
