"""End-to-end incremental warehouse loads that always produce the same tables as a full rebuild.

Only the keys and months affected by a load are rewritten and revalidated. A load that fails the quality checks stays
committed, since the next load may fix it, but readers continue to see the last load that passed.
"""

from functools import partial
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tillroll.functions.money import round_amount_or_zero
from tillroll.operators.wanted import Wanted
from tillroll.plans import build
from tillroll.plans.incremental import months, totals, upserts
from tillroll.plans.incremental.arrivals import Arrivals, land, tagged
from tillroll.plans.incremental.venues import expand_load_for_changed_venues
from tillroll.plans.reports.scope import REPORT_YEAR
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_in_parallel
from tillroll.sources.feeds import CUSTOMER_FEEDS, TRANSACTION_FEEDS, VENUE_FEEDS, Feeds
from tillroll.sources.loads import Load, apply_loads
from tillroll.sources.store import Commit, TableStore


def run_load(load: Load, warehouse_dir: str, year: int = REPORT_YEAR) -> TableStore:
    """Merge a load into ``warehouse_dir`` unless already applied, and publish it if the quality checks pass."""
    store = apply_loads(
        partial(merge_warehouse, year=year),
        TableStore(load.feeds.spark, warehouse_dir),
        [load],
    )
    publish(store)
    return store


def publish(store: TableStore) -> None:
    """Sync the ``answers`` folder with the published load. Idempotent, so it can be rerun after an interruption."""
    if published := build.published_build(store):
        build.publish_reports(published)


def merge_warehouse(commit: Commit, feeds: Feeds, year: int = REPORT_YEAR) -> None:
    """Update all raw and core tables, the quarantine and check results, and log metrics and duration in ``run_log``.

    Venues determine time zones and currencies, so a load that changes a venue reprocesses all of that venue's rows.
    """
    start_time, spark = monotonic(), commit.spark
    arrivals, lookups, venues, *_ = run_in_parallel(
        spark,
        partial(
            Arrivals.logged, commit, tagged(feeds, TRANSACTION_FEEDS), TRANSACTION_FEEDS
        ),
        partial(months.merge_rates, commit, feeds),
        partial(commit.replace, "dim_venue", Warehouse(feeds).dim_venue),
        *(
            partial(land, commit, feeds, name)
            for name in (*VENUE_FEEDS, *CUSTOMER_FEEDS)
        ),
    )
    feeds, arrivals = expand_load_for_changed_venues(commit, feeds, arrivals)

    touched = Warehouse(
        feeds.replacing(**arrivals.touched), stored={"dim_venue": venues}
    )
    customer_records, *_, mart_rewrite = run_in_parallel(
        spark,
        partial(_merge_people_and_bookings, commit, feeds, arrivals),
        partial(
            _merge_payments, commit, touched, arrivals.mentions("booking_key").dropna()
        ),
        lambda: commit.upsert(
            "fct_booking_version", touched.fct_booking_version, ["booking_key"]
        ),
        partial(months.rewrite_months, commit, arrivals, lookups),
    )

    running_totals = totals.update_totals(
        commit, totals.LoadChanges(arrivals, customer_records, mart_rewrite)
    )
    passed = build.finish(
        commit,
        build.stored_warehouse(commit),
        totals.get_check_results(running_totals),
        year,
    ).passed
    audit_columns = {
        "load_no": lit(commit.load),
        "passed": lit(passed),
        "seconds": lit(monotonic() - start_time),
    }
    commit.append(
        "run_log",
        _summarize_load(running_totals, commit.read(build.QUALITY_REPORT)).withColumns(
            audit_columns
        ),
    )


def _merge_people_and_bookings(
    commit: Commit, feeds: Feeds, arrivals: Arrivals
) -> DataFrame:
    upserted_customers = upserts.upsert_customers(commit, upserts.customer_rows(feeds))
    upserts.follow_customers(commit, feeds, arrivals, upserted_customers)
    return upserted_customers


def _merge_payments(
    commit: Commit, touched: Warehouse, booking_keys: DataFrame
) -> None:
    """Replace the payments of affected bookings, promoting orphan payments whose booking has arrived."""
    replaced_keys = promoted = None
    if commit.holds("fct_payment"):
        replaced_keys, promoted = booking_keys, commit.read(
            "orphan_payments", Wanted.of(booking_keys, "booking_key")
        )
    run_in_parallel(
        commit.spark,
        lambda: commit.upsert(
            "fct_payment", touched.fct_payment, ["booking_key"], replaced_keys
        ),
        lambda: commit.upsert(
            "orphan_payments",
            touched.orphan_payments,
            ["booking_key", "payment_key"],
            promoted,
        ),
    )


def _summarize_load(running_totals: DataFrame, quality_report: DataFrame) -> DataFrame:
    rounded_total = when(isnotnull("total"), round_amount_or_zero(col("total")))
    check_results = quality_report.selectExpr(
        "'check' AS kind", "check_name AS item", "failures AS n"
    )
    return (
        running_totals.filter("kind = 'table'")
        .withColumn("total", rounded_total)
        .unionByName(check_results, allowMissingColumns=True)
    )
