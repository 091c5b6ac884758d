"""Merges under stops, repeats and loads that come out of order."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from tests.support import (
    assert_same_rows,
    make_feeds,
    row,
    count_rows_read,
    run_sql,
    make_valid_tables,
    values,
    write_feeds,
)
from tillroll import Feeds
from tillroll.plans.incremental import months, quarantine, queries, runs
from tillroll.sources.feeds import VENUE_FEEDS
from tillroll.sources.loads import Load, apply_loads
from tillroll.sources.store import Commit, TableStore
from tillroll.statements import statement


@pytest.fixture
def apply(spark, tmp_path):
    """Merge some rows, with the usual venues, as the next load of one store."""

    def next_load(merge, **tables) -> TableStore:
        store = TableStore(spark, str(tmp_path))
        venues = {name: [row(name)] for name in VENUE_FEEDS}
        return apply_loads(
            merge,
            store,
            [Load(len(store.loads) + 1, make_feeds(spark, venues | tables))],
        )

    return next_load


@pytest.mark.parametrize("job", [queries.quarantine_promotion, queries.watermark_pull])
def test_a_run_stopped_just_before_a_commit_resumes_without_loss_or_doubling(
    spark, messy_dir, tmp_path, monkeypatch, job
):
    seal = Commit.seal

    def stopping(commit: Commit) -> None:
        if commit.load == 2:
            raise InterruptedError
        seal(commit)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "seal", stopping)
        job(spark, messy_dir, output_dir=str(tmp_path))
    assert TableStore(spark, str(tmp_path)).loads == [1]
    assert_same_rows(
        job(spark, messy_dir, output_dir=str(tmp_path)).toArrow(),
        run_sql(statement(job.__name__), messy_dir),
    )


def test_a_payment_is_in_exactly_one_place_after_every_load(apply):
    def places(store: TableStore) -> tuple:
        return tuple(
            values(store.read(table), "source_payment_id")
            for table in ("payments", "quarantine")
        )

    early = [row("settlements", 5), row("settlements", 5, settle_no=2, ticket_no=None)]
    assert places(apply(quarantine.merge_payments, settlements=early)) == (
        [],
        ["3-1", "3-2"],
    )
    resent = [sent | {"landed_at": sent["landed_at"] - timedelta(1)} for sent in early]
    assert places(
        apply(quarantine.merge_payments, settlements=resent, tickets=[row("tickets")])
    ) == (["3-1"], ["3-2"])


def test_only_affected_months_are_rewritten(apply):
    def rewritten(store: TableStore) -> list[str]:
        return sorted(
            path.name[-7:]
            for path in Path(store.commit_folders()[-1], months.MART).glob(
                "activity_month=*"
            )
        )

    def dollars(store: TableStore) -> list[tuple]:
        return values(store.read(months.MART), "activity_month", "net_takings_usd")

    in_may = row("tickets", session_local="2025-05-01 10:00:00")
    apply(
        months.merge_mart,
        **make_valid_tables(
            tickets=[in_may],
            rates_daily=[row("rates_daily"), row("rates_daily", as_of="2025-06-01")],
        ),
    )

    moved = row(
        "reservation_versions",
        1,
        version_seq=2,
        session_start_ts="2025-04-08T14:00:00Z",
    )
    store = apply(months.merge_mart, reservation_versions=[moved])
    assert (rewritten(store), dollars(store)) == (
        ["2025-04"],
        [("2025-04", 75), ("2025-05", 90)],
    )

    store = apply(
        months.merge_mart, rates_daily=[row("rates_daily", 2, usd_per_unit="1.500000")]
    )
    assert (rewritten(store), dollars(store)) == (
        ["2025-04"],
        [("2025-04", 90), ("2025-05", 90)],
    )
    assert values(
        store.read("month_changes"), "load_no", "month", "usd_before", "usd_after"
    ) == [
        (2, "2025-03", 75, 0),
        (2, "2025-04", 0, 75),
        (3, "2025-04", 75, 90),
    ]


def test_a_wider_overlap_catches_a_later_commit(spark, tmp_path):
    late = row(
        "reservation_versions",
        10,
        reservation_key=101,
        valid_from_ts="2025-02-25T09:00:00Z",
    )
    data = write_feeds(
        tmp_path, {"reservation_versions": [row("reservation_versions"), late]}
    )
    for hours, counts in {95: (1, 1, 1), 96: (2, 1, 0)}.items():
        pulled = queries.watermark_pull(
            spark, data, cuts=[date(2025, 3, 5)], overlap=timedelta(hours=hours)
        )
        assert values(pulled, "rows_loaded", "rows_reread", "rows_missed") == [counts]


@pytest.mark.parametrize(
    ("merge", "feed", "table", "share"),
    [
        (quarantine.merge_payments, "settlements", "payments", 0.1),
        (months.merge_mart, "money_movements", months.MART, 0.4),
    ],
)
def test_a_load_of_one_row_reads_a_small_part_of_the_store(
    spark, sample_root, tmp_path, merge, feed, table, share
):
    # The share covers all reads together: a page of each file that is looked into, or a month several times over.
    whole = Feeds.in_folder(spark, str(sample_root / "sf0.1"))
    store = apply_loads(
        merge, TableStore(spark, str(tmp_path / "store")), [Load(1, whole)]
    )
    sent = write_feeds(
        tmp_path / "load", {feed: [whole[feed].offset(5_000).first().asDict()]}
    )
    fixed = VENUE_FEEDS if merge is months.merge_mart else (*VENUE_FEEDS, "rates_daily")
    load = Load(
        2,
        Feeds.in_folder(spark, sent).replacing(**{name: whole[name] for name in fixed}),
    )
    assert (
        count_rows_read(spark, lambda: apply_loads(merge, store, [load]))
        < share * store.read(table).count()
    )


def test_a_load_of_one_row_is_merged_and_checked_without_reading_a_whole_fact(
    spark, sample_root, tmp_path
):
    whole = Feeds.in_folder(spark, str(sample_root / "sf0.1"))
    folder = str(tmp_path / "store")
    store = runs.run_load(Load(1, whole), folder)
    sent = write_feeds(
        tmp_path / "load",
        {"settlements": [whole["settlements"].offset(5_000).first().asDict()]},
    )
    load = Load(
        2,
        Feeds.in_folder(spark, sent).replacing(
            **{name: whole[name] for name in VENUE_FEEDS}
        ),
    )
    assert (
        count_rows_read(spark, lambda: runs.run_load(load, folder))
        < store.read("fct_booking").count()
    )
