"""Targeted reprocessing of the stored rows of added, changed or removed venues.

A venue determines the time zone, currency and test flag of all its rows, so they are merged again as if the load had
redelivered them. With hundreds of tenants the venue list changes often, so other venues' rows are left untouched.
"""

from pyspark.sql import DataFrame

from tillroll.functions.keys import build_identifier
from tillroll.operators.frames import union_all
from tillroll.operators.wanted import Wanted
from tillroll.plans.incremental.arrivals import Arrivals, landed
from tillroll.sources.feeds import (
    BOOKING_IDS,
    CUSTOMER_FEEDS,
    FEEDS,
    TRANSACTION_FEEDS,
    Feeds,
)
from tillroll.sources.store import Commit
from tillroll.sources.tables import materialize_all


def expand_load_for_changed_venues(
    commit: Commit, feeds: Feeds, arrivals: Arrivals
) -> tuple[Feeds, Arrivals]:
    """Expand a landed load with all customers and bookings of venues whose ``dim_venue`` row changed in this commit."""
    if not commit.store.holds("dim_venue"):
        return feeds, arrivals
    before = commit.store.read("dim_venue")
    after = commit.read("dim_venue")
    changed_venues = Wanted.of(
        before.exceptAll(after).union(after.exceptAll(before)), "venue_key"
    )
    if changed_venues.keys.isEmpty():
        return feeds, arrivals

    def read_changed_venue_rows(name: str) -> DataFrame:
        df = landed(commit.store, name).withColumn(
            "venue_key", build_identifier(FEEDS[name].platform, "venue_key")
        )
        return changed_venues.among(df).drop("venue_key", "load_no")

    to_reprocess = {}
    for platform, id_columns in BOOKING_IDS.items():
        platform_feeds = [
            name for name in TRANSACTION_FEEDS if FEEDS[name].platform == platform
        ]
        historical_dfs = [
            read_changed_venue_rows(name)
            for name in platform_feeds
            if FEEDS[name].venue_id in FEEDS[name].ids
        ]
        booking_ids = union_all(
            df.select(*id_columns)
            for df in (
                *historical_dfs,
                *(arrivals.new[name] for name in platform_feeds),
            )
        )
        booking_filter = Wanted.of(booking_ids, *id_columns)
        to_reprocess |= {
            name: booking_filter.among(landed(commit, name)) for name in platform_feeds
        }
    materialized = dict(
        zip(to_reprocess, materialize_all(*to_reprocess.values()), strict=True)
    )
    customers = {
        name: feeds[name].unionByName(read_changed_venue_rows(name))
        for name in CUSTOMER_FEEDS
    }
    return feeds.replacing(**customers), Arrivals(materialized, materialized)
