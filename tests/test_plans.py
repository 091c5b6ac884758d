"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql.functions import broadcast, expr

from tillroll import Feeds, Warehouse
from tillroll.catalog import discover_jobs
from tillroll.operators.near_text import match_within_one_edit
from tillroll.plans.core.bookings import get_booking_arrivals
from tillroll.plans.core.payments import match_payments
from tillroll.plans.monitoring import balances
from tillroll.plans.reports.scope import filter_bookings_by_year
from tillroll.plans.reports.takings import compute_month_end_prepayments
from tillroll.session import temporary_settings


@pytest.fixture
def sample(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "monthly_net_takings",
        "open_bookings_daily",
        "settlement_reconciliation",
        "quarantine_backlog",
        "check_history",
    ],
)
def test_plans_have_only_equi_joins_and_no_python_udfs(spark, sample, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas",
        plan_of(discover_jobs()[name](spark, sample)),
    )


def test_lookup_tables_are_broadcast_only_when_small(
    spark, cluster_like, sample, plan_of
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in plan_of(
            discover_jobs()["monthly_net_takings"](spark, sample)
        )
    assert "Broadcast" not in plan_of(
        discover_jobs()["monthly_net_takings"](cluster_like, sample)
    )


def test_monthly_net_takings_prunes_customer_table_and_unused_columns(
    spark, sample, plan_of
):
    plan = plan_of(discover_jobs()["monthly_net_takings"](spark, sample), "formatted")
    assert not re.search("memo|moved_ts|product_label|patrons.parquet", plan)


@pytest.mark.parametrize(
    "name, limit", [("stage_booking_versions", 1), ("stage_settlements", 1)]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample, plan_of, name, limit
):
    assert re.search(
        rf"Exchange.*\n.*WindowGroupLimit.*row_number\(\), {limit}, Partial",
        plan_of(discover_jobs()[name](spark, sample)),
    )


def test_year_filter_is_pushed_down_to_bookings_scan(spark, sample, plan_of):
    warehouse = Warehouse.open(spark, sample).storing("fct_booking")
    plan = plan_of(
        filter_bookings_by_year(warehouse.bookings, warehouse.venues, 2025), "formatted"
    )
    assert "GreaterThanOrEqual(activity_date_local,2025-01-01)" in plan


def test_aqe_splits_skewed_joins_on_booking_and_customer_keys(
    cluster_like, sample_root, plan_of
):
    feeds = Feeds.in_folder(cluster_like, str(sample_root / "sf0.01")).without(
        "settlements"
    )

    def make_skewed_feed(name: str, column: str):
        df, [hot_key] = feeds[name], feeds[name].select(column).first()
        return df.withColumn(
            column, expr(f"if(hash({column}) > 0, {hot_key}, {column})")
        ).repartition(8)

    warehouse = Warehouse(
        feeds.replacing(
            money_movements=make_skewed_feed("money_movements", "reservation_key"),
            reservation_versions=make_skewed_feed("reservation_versions", "patron_key"),
        ),
        stored={"venues": broadcast(Warehouse(feeds).dim_venue)},
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    joins = [
        (warehouse.fct_payment, "reservation_key"),
        (warehouse.fct_booking, "patron_key"),
        (
            compute_month_end_prepayments(warehouse.placed_payments, 2025),
            "reservation_key",
        ),
        (
            match_payments(warehouse.ledger, warehouse.bookings, warehouse.venues),
            "booking_key",
        ),
        (
            balances.money_destinations(
                warehouse.ledger, warehouse.bookings, warehouse.venues
            ),
            "booking_key",
        ),
        (
            balances.compute_daily_backlog(
                warehouse.ledger, get_booking_arrivals(feeds)
            ),
            "booking_key",
        ),
    ]
    with temporary_settings(cluster_like, skew_join_conf):
        for df, join_key in joins:
            df.collect()
            assert f"Join(skew=true) [{join_key}#" in plan_of(df)


def test_fuzzy_match_does_not_broadcast_exploded_strings(spark, sample, plan_of):
    patrons_df = Feeds.in_folder(spark, sample)["patrons"]
    matches_df = match_within_one_edit(patrons_df, patrons_df, [], "family_name")
    matches_df.collect()
    assert "Broadcast" not in plan_of(matches_df)
