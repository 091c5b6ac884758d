"""Test processing of feeds bucketed by booking key. All rows are synthetic."""

import pytest

from tests import messy
from tests.support import (
    crowd,
    row,
    sum_stage_metrics,
    values,
    make_warehouse,
    write_feeds,
)
from tillroll import Warehouse
from tillroll.operators import buckets
from tillroll.plans.quality import checks
from tillroll.sources.feeds import FEEDS, TRANSACTION_FEEDS

NUM_BOOKINGS = 10_000


@pytest.fixture(scope="module")
def nothing_small(spark):
    """Return a session in which every feed exceeds the size threshold for bucketing."""
    session = spark.newSession()
    session.conf.set("spark.tillroll.smallTableBytes", "0")
    return session


@pytest.fixture(scope="module")
def only_lookups_small(spark):
    """Return a session that broadcasts only the venue and rate lookup tables."""
    session = spark.newSession()
    session.conf.set("spark.tillroll.smallTableBytes", "16000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("unshuffled_buckets, most_files", [(4, 12), (3, 4)])
def test_bucketed_join_avoids_shuffle(
    only_lookups_small, monkeypatch, unshuffled_buckets, most_files
):
    monkeypatch.setattr(buckets, "_UNSHUFFLED_BUCKETS", unshuffled_buckets)
    spark = only_lookups_small
    tables_before = only_lookups_small.catalog.listTables()
    bucketed_df = buckets.in_buckets(
        spark.range(0, 300, 1, 3).selectExpr("nullif(id % 100, 0) AS key", "id"),
        ["key"],
        4,
    )
    joined_df = bucketed_df.join(bucketed_df.groupBy("key").count(), "key", "left")
    assert sum_stage_metrics(spark, joined_df.collect, "shuffleWriteRecords") == 0
    assert values(joined_df, "id", "count") == [
        (i, 3 if i % 100 else None) for i in range(300)
    ]
    assert len(bucketed_df.inputFiles()) <= most_files
    assert spark.catalog.listTables() == tables_before


def test_skips_bucketing_when_booking_key_is_skewed(cluster_like, tmp_path):
    skewed_tables = crowd(8) | {
        "money_movements": [row("money_movements", movement_key=i) for i in range(50)]
    }
    with Warehouse.open(
        cluster_like, write_feeds(tmp_path, skewed_tables)
    ).bucketed() as warehouse:
        assert not warehouse.buckets


@pytest.mark.parametrize(
    "table, key, stored_as, failures",
    [
        (
            "fct_payment",
            "payment_key",
            "concat(repeat('0', 12), right(payment_key, 20))",
            0,
        ),
        ("fct_payment", "payment_key", "repeat('0', 32)", 1),
        ("fct_booking_version", "booking_key", "nullif(booking_key, booking_key)", 2),
    ],
)
def test_uniqueness_check_flags_duplicate_and_null_keys_but_not_shared_prefixes(
    spark, table, key, stored_as, failures
):
    def replace_key(_, df):
        return df.selectExpr(f"{stored_as} AS {key}", f"* EXCEPT ({key})")

    [check] = [
        check for check in checks.KEY_CHECKS if check.name == f"{table} key unique"
    ]
    assert values(
        checks.run(make_warehouse(spark).storing(table, write=replace_key), [check]),
        "failures",
    ) == [failures]


def test_bucketing_preserves_check_results_with_duplicate_and_null_keys(
    spark, nothing_small, tmp_path
):
    tables = messy.tables(seed=2)
    for name in (
        "operators",
        "sites",
        "patrons",
        "site_profiles",
        "tickets",
        "money_movements",
    ):
        tables[name] += tables[name][::3]
    for name in TRANSACTION_FEEDS:
        tables[name] += [
            record | {column: None}
            for column in FEEDS[name].ids
            for record in tables[name][:3]
        ]
    data_dir = write_feeds(tmp_path, tables)
    unbucketed_warehouse = Warehouse.open(spark, data_dir)
    with Warehouse.open(nothing_small, data_dir).bucketed() as warehouse:
        assert warehouse.buckets
        assert values(checks.run(warehouse)) == values(checks.run(unbucketed_warehouse))
        assert values(checks.failing_bookings(warehouse)) == values(
            checks.failing_bookings(unbucketed_warehouse)
        )


def test_orphan_payment_fails_only_the_quarantine_check(spark):
    payments = [
        row("money_movements"),
        row("money_movements", movement_key=1001, reservation_key=7),
    ]
    failed_checks_df = checks.run(
        make_warehouse(spark, money_movements=payments)
    ).filter("failures != 0")
    assert values(failed_checks_df, "check_name", "failures") == [
        ("payments quarantined (booking not in extract)", 1)
    ]
