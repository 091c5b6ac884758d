"""Quarantine for payments that arrive before their booking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.operators.dedup import drop_redelivered_rows
from tillroll.operators.presence import split_by_parent_match
from tillroll.operators.wanted import Wanted
from tillroll.plans.core.bookings import get_booking_arrivals
from tillroll.plans.core.payments import ledger
from tillroll.plans.incremental.arrivals import Arrivals, tagged
from tillroll.plans.staging import stages
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_in_parallel
from tillroll.sources.feeds import FEEDS, NATURAL_KEYS, Feeds
from tillroll.sources.store import Commit
from tillroll.sources.tables import materialize


def append_or_quarantine_payments(
    commit: Commit, new_payments: DataFrame, new_bookings: DataFrame, join_key: str
) -> None:
    """Append new and quarantined payments with a known booking to ``payments``, and keep the rest in ``quarantine``.

    Both tables are updated in one commit, so each payment is always in exactly one of them. ``load_no`` is the load
    that delivered a payment, and ``placed_load`` is the load that appended it to ``payments``.
    """
    candidates, appended_bookings = run_in_parallel(
        commit.spark,
        lambda: materialize(new_payments.withColumn("load_no", lit(commit.load))),
        lambda: commit.append("known_bookings", new_bookings, sorted_by=[join_key]),
    )
    known_bookings, promoted = appended_bookings, candidates.limit(0)
    if commit.holds("quarantine"):
        known_bookings = commit.read("known_bookings", Wanted.of(candidates, join_key))
        promoted = commit.read(
            "quarantine",
            Wanted.of(appended_bookings.dropna(subset=[join_key]), join_key),
        )

    matched, unmatched = split_by_parent_match(candidates, known_bookings, join_key)
    accepted = matched.unionByName(promoted).withColumn("placed_load", lit(commit.load))
    run_in_parallel(
        commit.spark,
        lambda: commit.append("payments", accepted),
        lambda: commit.upsert(
            "quarantine", unmatched, [join_key, "load_no"], removed=promoted
        ),
    )


def merge_payments(commit: Commit, feeds: Feeds) -> None:
    """Update ``payments`` and ``quarantine`` for both platforms, skipping settlements delivered by an earlier load."""
    feed_name = "settlements"
    affected_settlements = Arrivals.logged(
        commit, tagged(feeds, [feed_name]), [feed_name]
    ).touched[feed_name]
    deduplicated = drop_redelivered_rows(
        affected_settlements,
        NATURAL_KEYS[feed_name],
        FEEDS[feed_name].content,
        ["load_no", "landed_at"],
    )
    warehouse = Warehouse(feeds)
    new_settlements = stages.settlements(
        deduplicated.filter(col("load_no") == commit.load), warehouse.sites
    )
    append_or_quarantine_payments(
        commit,
        ledger(warehouse.movements, new_settlements),
        get_booking_arrivals(feeds),
        "booking_key",
    )


def build_quarantine_history(payments: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return every payment that was ever quarantined, with its current status."""
    ever_quarantined = payments.filter("placed_load <> load_no").unionByName(
        quarantine, allowMissingColumns=True
    )
    return ever_quarantined.selectExpr(
        "payment_key",
        "landed_at",
        "booking_key",
        "platform",
        "amount",
        "currency",
        "load_no AS quarantined_load",
        "placed_load AS promoted_load",
        "if(placed_load IS NULL, 'waiting', 'promoted') AS status",
    )
