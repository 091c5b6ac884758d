"""Tests for job shuffle volume, output size and disk usage. All test data is synthetic."""

from pathlib import Path

import pytest

from tests.support import crowd, row, sum_stage_metrics, values, write_csv, write_feeds
from tillroll import Feeds
from tillroll.catalog import discover_jobs
from tillroll.operators.near_text import match_within_one_edit
from tillroll.operators.wanted import Wanted
from tillroll.plans.incremental import months
from tillroll.sources.csv_files import inspect_csv_files
from tillroll.sources.feeds import BOOKING_FEEDS
from tillroll.sources.loads import Load, apply_loads
from tillroll.sources.store import TableStore
from tillroll.sources.tables import write_table

NUM_BOOKINGS = 10_000


@pytest.fixture(scope="module")
def tight(spark):
    """Return a session whose broadcast threshold fits venues and rates, but not a few thousand keys."""
    session = spark.newSession()
    session.conf.set("spark.tillroll.smallTableBytes", "16000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("crowd"), crowd(NUM_BOOKINGS))


def count_shuffled_rows(spark, action) -> int:
    return sum_stage_metrics(spark, action, "shuffleWriteRecords")


def measure_bytes_per_booking(spark, action) -> float:
    return (
        sum_stage_metrics(spark, action, "shuffleWriteBytes", "outputBytes")
        / NUM_BOOKINGS
    )


def test_write_table_removes_shuffle_files_and_preserves_session_config(
    spark, tmp_path
):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    write_table(spark.range(1000).repartition(4, "id"), str(tmp_path), "numbers")
    assert list_shuffle_files() <= files_before
    assert spark.conf.getAll == conf_before


def test_hashed_keys_compress_to_near_their_binary_size(spark, tmp_path):
    write_table(
        spark.range(0, 10_000, 1, 1).selectExpr("md5(string(id)) AS booking_key"),
        str(tmp_path),
        "keys",
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20 * 10_000
    )


def test_upserted_table_reads_shuffle_only_candidate_rows(tight, tmp_path):
    store = TableStore(tight, str(tmp_path))
    base_df = tight.range(50_000).selectExpr(
        "md5(string(nullif(id, 0))) AS customer_key", "id"
    )
    updates_df = base_df.filter("id % 25 = 0").selectExpr("customer_key", "-id AS id")
    for batch_df in (base_df, updates_df):
        with store.begin() as commit:
            commit.upsert("state", batch_df, ["customer_key"])

    full_df = store.read("state")
    subset_df = store.read(
        "state", Wanted.of(base_df.filter("id < 2000"), "customer_key")
    )
    assert (
        max(count_shuffled_rows(tight, df.collect) for df in (full_df, subset_df))
        < 10_000
    )
    for df, expected_count in ((full_df, 50_000), (subset_df, 2000)):
        assert values(df, "id") == sorted(
            i if i % 25 else -i for i in range(expected_count)
        )


def test_fuzzy_self_join_shuffles_each_string_once_per_character(tight):
    texts_df = tight.range(1000).selectExpr("md5(string(id)) AS text")
    matches_df = match_within_one_edit(texts_df, texts_df, [], "text")
    assert count_shuffled_rows(tight, matches_df.collect) < 1000 * 40
    assert values(matches_df, "distance") == [0] * 1000


def test_month_partition_rewrite_does_not_shuffle_unchanged_rows(
    tight, crowd_dir, tmp_path
):
    feeds = Feeds.in_folder(tight, crowd_dir)
    store = TableStore(tight, str(tmp_path))
    apply_loads(months.merge_mart, store, [Load(1, feeds.without("settlements"))])
    settlements_df = feeds["settlements"].filter("ticket_no < 600")
    late_feeds = feeds.without(
        *BOOKING_FEEDS, "money_movements", "rates_daily"
    ).replacing(settlements=settlements_df)
    assert (
        count_shuffled_rows(
            tight, lambda: apply_loads(months.merge_mart, store, [Load(2, late_feeds)])
        )
        < NUM_BOOKINGS
    )
    assert values(
        store.read(months.MART), "count(*)", "count_if(net_takings = 90)"
    ) == [(NUM_BOOKINGS, 600)]


def test_csv_inspection_does_not_sort_lines(spark, tmp_path, monkeypatch, capsys):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: df.explain() or original_collect(df)
    )
    write_csv(tmp_path / "tickets.csv", [row("tickets")])
    [file_info] = inspect_csv_files(spark, [str(tmp_path / "tickets.csv")])
    assert (file_info.header, file_info.splittable) == (tuple(row("tickets")), True)
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "name, budget",
    [
        ("learned_customer_linkage", 570),
        ("failing_bookings", 250),
    ],
)
def test_job_shuffle_and_output_bytes_per_booking_stay_within_budget(
    tight, crowd_dir, name, budget
):
    assert (
        measure_bytes_per_booking(
            tight, lambda: discover_jobs()[name](tight, crowd_dir).collect()
        )
        < budget
    )
