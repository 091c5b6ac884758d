"""Incremental maintenance of check results, row counts and monetary totals without a full warehouse scan.

Each metric is additive over independent units: a booking with its versions, payments, customer and rate, a customer
record, a person, or the payments that share a key. A load therefore aggregates only the units it may have changed,
both before and after the merge, and adds the delta to the running totals. Any other rows read along with those units
are identical on both sides and cancel out.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.operators.frames import union_all
from tillroll.operators.wanted import Wanted
from tillroll.plans import build
from tillroll.plans.core.refresh import core_tables
from tillroll.plans.incremental import months, upserts
from tillroll.plans.incremental.arrivals import Arrivals, distinct_keys
from tillroll.plans.quality import checks
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_in_parallel
from tillroll.sources.feeds import PAYMENT_FEEDS, Feeds
from tillroll.sources.store import Commit, TableReader
from tillroll.sources.tables import materialize_all

TOTALS = "running_totals"
PAYMENT_BOOKINGS = "payment_bookings"
_AMOUNT_COLUMN_BY_TABLE = {
    "fct_payment": "amount",
    "orphan_payments": "amount",
    months.MART: "net_takings_usd",
}
_BOOKING_KEYED_TABLES = (
    "fct_booking",
    "fct_booking_version",
    "fct_payment",
    "orphan_payments",
)
_EXACT_DECIMAL_TYPE = "decimal(38,8)"


@dataclass(frozen=True)
class LoadChanges:
    """Changes merged by a load: transactions, customer ``records`` with person keys, and rewritten mart months."""

    arrivals: Arrivals
    records: DataFrame
    mart: months.MartRewrite


def update_totals(commit: Commit, changes: LoadChanges) -> DataFrame:
    """Store and return ``kind``, ``item``, ``n`` and an unrounded ``total`` for each core table and failing check.

    The initial load aggregates the whole warehouse. For a check, ``n`` comes from :func:`checks.count_failures`.
    """
    payment_bookings = changes.arrivals.mentions(
        "payment_key", "booking_key", feeds=PAYMENT_FEEDS
    )
    if commit.holds(TOTALS):
        before, after = run_in_parallel(
            commit.spark,
            *(
                partial(_compute_totals, subset)
                for subset in _get_affected_subsets(commit, changes)
            ),
        )
        partial_totals = [
            commit.read(TOTALS),
            after,
            before.withColumns({"n": -col("n"), "total": -col("total")}),
        ]
    else:
        warehouse = build.stored_warehouse(commit)
        partial_totals = [_compute_totals(warehouse)]
        payment_bookings = distinct_keys(
            {name: warehouse.feeds[name] for name in PAYMENT_FEEDS},
            *payment_bookings.columns,
        )
    aggregated = (
        union_all(partial_totals)
        .groupBy("kind", "item")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    totals, _ = run_in_parallel(
        commit.spark,
        partial(commit.replace, TOTALS, aggregated),
        partial(
            commit.append,
            PAYMENT_BOOKINGS,
            payment_bookings.dropna(),
            sorted_by=["payment_key"],
        ),
    )
    return totals


def get_check_results(totals: DataFrame) -> DataFrame:
    """Derive check results from the running totals, equivalent to :func:`checks.run` on the whole warehouse."""
    return checks.summarize_failures(
        totals.filter("kind = 'check'").selectExpr(
            "item AS check_name", "n AS failures"
        )
    )


def _compute_totals(warehouse: Warehouse) -> DataFrame:
    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        total_expr = (
            f"nvl(sum({_AMOUNT_COLUMN_BY_TABLE[name]}), 0)"
            if name in _AMOUNT_COLUMN_BY_TABLE
            else "NULL"
        )
        metrics = (
            "count(*) AS n",
            f"CAST({total_expr} AS {_EXACT_DECIMAL_TYPE}) AS total",
        )
        return df.selectExpr("'table' AS kind", f"'{name}' AS item", *metrics)

    failures = checks.count_failures(warehouse).selectExpr(
        "'check' AS kind", "check_name AS item", "failures AS n"
    )
    return union_all(
        [
            *(aggregate_table(*table) for table in core_tables(warehouse).items()),
            failures,
        ]
    )


def _get_affected_subsets(commit: Commit, changes: LoadChanges) -> list[Warehouse]:
    """Return the same subset of the warehouse before and after a load, covering every changed row."""
    booking_filter = Wanted.of(
        _find_affected_bookings(commit.store, changes), "booking_key"
    )
    before = _fetch_stored_rows(
        commit.store, dict.fromkeys(_BOOKING_KEYED_TABLES, booking_filter)
    )
    customer_key_sources = (
        changes.records,
        before["fct_booking"],
        commit.applied_to("fct_booking", before["fct_booking"]),
    )
    customer_filter, person_filter = run_in_parallel(
        commit.spark,
        partial(
            Wanted.of,
            union_all(df.select("customer_key") for df in customer_key_sources),
            "customer_key",
        ),
        partial(
            Wanted.of,
            changes.records.selectExpr("explode(array(person_key, former)) person_key"),
            "person_key",
        ),
    )
    before |= _fetch_stored_rows(
        commit.store, {"dim_customer": customer_filter, "dim_person": person_filter}
    )
    after = {name: commit.applied_to(name, df) for name, df in before.items()}

    def build_subset(
        reader: TableReader,
        filtered_tables: dict[str, DataFrame],
        mart: DataFrame,
        load_predicate: str,
    ) -> Warehouse:
        raw = {
            name: df.filter(load_predicate).drop("load_no")
            for name, df in changes.arrivals.touched.items()
        }
        lookups = {name: reader.read(name) for name in ("dim_venue", months.RATES)}
        return Warehouse(
            Feeds.of(commit.spark, **raw),
            stored={**filtered_tables, **lookups, months.MART: mart},
        )

    return [
        build_subset(
            commit.store, before, changes.mart.before, f"load_no <> {commit.load}"
        ),
        build_subset(commit, after, changes.mart.after, "true"),
    ]


def _fetch_stored_rows(
    reader: TableReader, key_filters: dict[str, Wanted]
) -> dict[str, DataFrame]:
    materialized = materialize_all(
        *(reader.read(name, key_filter) for name, key_filter in key_filters.items())
    )
    return dict(zip(key_filters, materialized, strict=True))


def _find_affected_bookings(before: TableReader, changes: LoadChanges) -> DataFrame:
    """Return keys of bookings with new rows, a changed FX rate, an upserted customer or an affected payment key."""
    affected_warehouse = Warehouse(Feeds.of(before.spark, **changes.arrivals.touched))
    customer_filter, payment_filter = run_in_parallel(
        before.spark,
        partial(Wanted.of, changes.records, "customer_key"),
        partial(
            Wanted.of,
            affected_warehouse.delivered_keys("payment_key", *PAYMENT_FEEDS),
            "payment_key",
        ),
    )
    sources = (
        changes.arrivals.mentions("booking_key"),
        changes.mart.repriced,
        before.read(upserts.RECORD_BOOKINGS, customer_filter),
        before.read(PAYMENT_BOOKINGS, payment_filter),
    )
    return union_all(df.select("booking_key") for df in sources)
