"""Incremental refresh of the takings mart, partitioned by activity month.

Takings are attributed to the month of the activity, so a late payment, a rescheduled booking or a restated FX rate
affects months other than the current one. Only the affected partitions are rewritten.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillroll.functions.clocks import format_year_month
from tillroll.functions.keys import pack_keys, unpack_keys
from tillroll.functions.money import round_amount_or_zero
from tillroll.operators.frames import union_all
from tillroll.operators.sizing import is_small
from tillroll.operators.wanted import Wanted
from tillroll.plans.core.payments import convert_takings_to_usd
from tillroll.plans.core.rates import with_fx_rate
from tillroll.plans.incremental.arrivals import Arrivals, land, landed, tagged
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_in_parallel
from tillroll.sources.feeds import TRANSACTION_FEEDS, Feeds
from tillroll.sources.store import Commit
from tillroll.sources.tables import materialize

MART = "mart_booking_takings"
RATES = "dim_fx_daily"
UNDATED = "undated"
_BOOKING_MONTHS_TABLE = "booking_months"


@dataclass(frozen=True)
class MartRewrite:
    """The months affected by a load, their mart rows before and after it, and the rows whose FX rate changed."""

    months: list[str]
    before: DataFrame
    after: DataFrame
    repriced: DataFrame


def rewrite_months(
    commit: Commit, arrivals: Arrivals, lookups: Warehouse
) -> MartRewrite:
    """Update the stored mart with newly arrived transactions and the FX rates in ``lookups``.

    A month is stale if it contains or previously contained an affected booking, or if one of its rates has changed
    since the last commit. No other partitions are read.
    """
    affected_warehouse = Warehouse(
        lookups.feeds.replacing(**arrivals.touched), stored=lookups.stored
    )
    rebuilt = affected_warehouse.mart_booking_takings.withColumn(
        "activity_month",
        coalesce(format_year_month("activity_date_local"), lit(UNDATED)),
    )
    if not commit.holds(MART):
        written = _replace_month_partitions(commit, _rebalance_by_month(rebuilt), [])
        _upsert_booking_months(commit, written)
        return MartRewrite([], written.limit(0), written, written.limit(0))

    stored = commit.read(MART)
    rebuilt, booking_filter, repriced = run_in_parallel(
        commit.spark,
        partial(materialize, rebuilt),
        partial(Wanted.of, arrivals.mentions("booking_key"), "booking_key"),
        partial(_find_repriced_rows, commit, lookups),
    )
    changed_dfs = (
        commit.store.read(_BOOKING_MONTHS_TABLE, booking_filter),
        _upsert_booking_months(commit, rebuilt),
        repriced,
    )
    months = [
        month
        for (month,) in union_all(df.select("activity_month") for df in changed_dfs)
        .distinct()
        .collect()
    ]

    before = stored.filter(col("activity_month").isin(months))
    retained = convert_takings_to_usd(
        booking_filter.removed_from(before), lookups.rates
    )
    # Retained rows are read from per-month files, so only a small mart is fully shuffled, to get one file per month.
    merged = (
        _rebalance_by_month(rebuilt.unionByName(retained))
        if is_small(stored)
        else _rebalance_by_month(rebuilt).unionByName(retained)
    )
    return MartRewrite(
        months, before, _replace_month_partitions(commit, merged, months), repriced
    )


def _find_repriced_rows(commit: Commit, lookups: Warehouse) -> DataFrame:
    """Return mart rows with a stale FX rate, scanning only the months in which a rate changed."""
    mart = commit.read(MART)
    if commit.tables[RATES] == commit.store.tables[RATES]:
        return mart.limit(0)
    old_and_new_rates = commit.store.read(RATES).unionByName(commit.read(RATES))
    rate_counts = old_and_new_rates.groupBy(
        "rate_date", "currency", "usd_per_unit"
    ).count()
    months = [
        month
        for (month,) in rate_counts.filter("count = 1")
        .select(format_year_month("rate_date"))
        .distinct()
        .collect()
    ]
    candidates = mart.filter(col("activity_month").isin(months))
    return with_fx_rate(
        candidates, lookups.rates, "activity_date_local", "rate"
    ).filter("rate IS DISTINCT FROM fx_rate")


def _upsert_booking_months(commit: Commit, df: DataFrame) -> DataFrame:
    return commit.upsert(
        _BOOKING_MONTHS_TABLE,
        df.select("booking_key", "activity_month"),
        ["booking_key"],
    )


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    hash_key_columns = ("booking_key", "venue_key")
    return unpack_keys(
        pack_keys(df, *hash_key_columns).hint("rebalance", "activity_month"),
        *hash_key_columns,
    )


def _replace_month_partitions(
    commit: Commit, df: DataFrame, months: list[str]
) -> DataFrame:
    return commit.replace_partitions(MART, df, "activity_month", cleared=months)


def merge_rates(commit: Commit, feeds: Feeds) -> Warehouse:
    """Land a load's rates, rebuild ``dim_fx_daily`` from all landed rates, and return a warehouse that uses it."""
    if commit.holds(RATES) and feeds["rates_daily"].isEmpty():
        return Warehouse(feeds, stored={RATES: commit.read(RATES)})
    land(commit, feeds, "rates_daily")
    warehouse = Warehouse(feeds.replacing(rates_daily=landed(commit, "rates_daily")))
    return warehouse.storing(RATES, write=commit.replace)


def merge_mart(commit: Commit, feeds: Feeds) -> None:
    """Merge a load into the mart. After the initial load, log changes to monthly venue totals in ``month_changes``."""
    log_arrivals = partial(
        Arrivals.logged, commit, tagged(feeds, TRANSACTION_FEEDS), TRANSACTION_FEEDS
    )
    arrivals, lookups = run_in_parallel(
        feeds.spark, log_arrivals, partial(merge_rates, commit, feeds)
    )
    changes = _find_changed_totals(rewrite_months(commit, arrivals, lookups))
    commit.append("month_changes", changes.selectExpr(f"{commit.load} AS load_no", "*"))


def _find_changed_totals(rewrite: MartRewrite) -> DataFrame:
    sides = {"before": rewrite.before, "after": rewrite.after}
    usd_totals = {
        side: expr(f"sum(net_takings_usd) FILTER (WHERE side = '{side}')")
        for side in sides
    }
    return (
        union_all(df.withColumn("side", lit(side)) for side, df in sides.items())
        .filter(
            col("activity_month").isin(
                [month for month in rewrite.months if month != UNDATED]
            )
        )
        .groupBy("venue_key", col("activity_month").alias("month"))
        .agg(
            *(expr(f"count_if(side = '{side}') AS bookings_{side}") for side in sides),
            *(
                round_amount_or_zero(total).alias(f"usd_{side}")
                for side, total in usd_totals.items()
            ),
        )
        .filter("bookings_before <> bookings_after OR usd_before <> usd_after")
    )
