"""Tests for extract ingestion. The malformed files and edge-case memos are synthetic."""

import csv
import gzip
from dataclasses import replace

import pytest

from tests.support import make_feeds, row, values, write_csv
from tillroll.plans.ingest import drift, landing, validation
from tillroll.session import temporary_settings
from tillroll.sources import csv_files
from tillroll.sources.loads import Load, apply_loads
from tillroll.sources.store import TableStore


def without(record: dict, *columns: str) -> dict:
    return {name: value for name, value in record.items() if name not in columns}


def test_landing_is_append_only_and_idempotent(spark, tmp_path):
    def get_file_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    first_load, second_load = (
        Load(
            load_no,
            make_feeds(spark, {"settlements": [row("settlements", load_no)] * 2}),
        )
        for load_no in (1, 2)
    )
    apply_loads(landing.land, TableStore(spark, str(tmp_path)), [first_load])
    mtimes_before = get_file_mtimes()
    store = apply_loads(
        landing.land,
        TableStore(spark, str(tmp_path)),
        [first_load, second_load, second_load],
    )

    assert mtimes_before.items() <= get_file_mtimes().items()
    assert all(
        path.parent.match("platform=apex/tbl=settlements/load_date=2025-03-02")
        for path in mtimes_before
    )
    assert values(landing.build_raw_inventory(store), "load_no", "n") == [
        (1, 2),
        (2, 2),
    ]


def test_invalid_value_rejects_entire_delivery_without_affecting_others(
    spark, tmp_path
):
    tickets = [
        row("tickets", ticket_no=1, head_count="many", session_local="soon"),
        row("tickets", ticket_no=2),
        row("tickets", ticket_no=3, site_no=4, head_count=None),
        row("tickets", days_late=1, ticket_no=4),
    ]
    with TableStore(spark, str(tmp_path)).begin() as commit:
        validation.route_deliveries(
            commit, make_feeds(spark, {"tickets": tickets}), ["tickets"]
        )
    assert values(commit.read("accepted/tickets"), "ticket_no") == [3, 4]
    reason = "unreadable session_local, head_count"
    assert values(commit.read("rejected/tickets"), "ticket_no", "reason") == [
        (1, reason),
        (2, reason),
    ]


def test_missing_column_blocks_only_affected_site(spark, tmp_path):
    def make_ticket(site_no: int, *dropped_columns: str, **extra_columns) -> dict:
        return without(
            row("tickets", site_no=site_no, **extra_columns),
            "landed_at",
            *dropped_columns,
        )

    tickets_by_file = {
        "site-1.csv": make_ticket(1),
        "site-2.csv": make_ticket(2, promo_code="SPRING"),
        "site-3/monday.csv": make_ticket(3),
        "site-3/tuesday.csv": make_ticket(3, "head_count", heads="3"),
    }
    for filename, ticket in tickets_by_file.items():
        write_csv(tmp_path / "in" / filename, [ticket])
    report_df = drift.load_site_tickets(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )

    assert values(report_df, "site_no", "status", "loaded_rows") == [
        (1, "ok", 1),
        (2, "drifted", 1),
        (3, "stopped", 0),
    ]
    store = TableStore(spark, str(tmp_path / "out"))
    assert values(store.read("raw/tickets"), "site_no", "promo_code") == [
        ("1", None),
        ("2", "SPRING"),
    ]
    assert values(store.read("drift_events")) == [
        (2, "added", "promo_code"),
        (3, "added", "heads"),
        (3, "missing", "head_count"),
    ]


def test_large_csv_is_split_unless_it_has_quoted_line_breaks(spark, tmp_path):
    memos = ['said "no", twice', " padded ", "back\\slash", None, "雨"]
    movements = [
        row("money_movements", movement_key=i, memo=memos[i % 5]) for i in range(3_000)
    ]
    write_csv(tmp_path / "plain.csv", movements)
    write_csv(
        tmp_path / "with breaks.csv",
        [*movements, row("money_movements", memo="two\nlines")],
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        plain, multiline = csv_files.inspect_csv_files(
            spark, [str(tmp_path / "plain.csv"), str(tmp_path / "with breaks.csv")]
        )
        file_infos = plain, replace(plain, splittable=False), multiline
        split_df, unsplit_df, multiline_df = (
            csv_files.read_by_name(spark, [file_info]) for file_info in file_infos
        )
        partition_counts = [
            len(set(values(df, "spark_partition_id()")))
            for df in (split_df, unsplit_df, multiline_df)
        ]
        assert partition_counts[0] > 4 and partition_counts[1:] == [1, 1]
        assert values(split_df) == values(unsplit_df)
        assert values(
            multiline_df.drop("_source_file").exceptAll(split_df.drop("_source_file")),
            "memo",
        ) == ["two\nlines"]


def test_malformed_file_blocks_only_its_site_and_unrecognized_file_is_reported(
    spark, tmp_path
):
    for site_no in (1, 2):
        write_csv(
            tmp_path / f"in/site-{site_no}.csv", [row("tickets", site_no=site_no)]
        )
    with (tmp_path / "in/site-2.csv").open("a") as file:
        file.write("2,18\n")
    (tmp_path / "in/README.txt").write_text("Sent nightly")
    report_df = drift.load_site_tickets(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert values(report_df, "site_no", "status", "loaded_rows") == [
        (None, "stray", 0),
        (1, "ok", 1),
        (2, "stopped", 0),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_multiline_csv_is_reassembled_across_partitions(
    cluster_like, tmp_path, ending
):
    memos = [
        "two\nlines",
        'a "b"\r\n\r\nc\n',
        "looks like\n1,2,IN,1,GBP,,card,a record,\nbut isn't",
        " x ",
        None,
        "\\",
    ]
    records = [(i, memos[i % 5], memos[i % 6]) for i in range(900)]
    with (tmp_path / "movements.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list(row("money_movements")), lineterminator=ending
        )
        writer.writeheader()
        writer.writerows(
            row("money_movements", movement_key=key, rail=rail, memo=memo)
            for key, rail, memo in records
        )
    unsplit_df = csv_files.read_by_name(
        cluster_like,
        csv_files.inspect_csv_files(cluster_like, [str(tmp_path / "movements.csv")]),
    )
    assert values(unsplit_df, "int(movement_key)", "rail", "memo") == records

    with temporary_settings(
        cluster_like,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            csv_files.SINGLE_TASK_BYTES_SETTING: "9",
        },
    ):
        [large_file] = csv_files.inspect_csv_files(
            cluster_like, [str(tmp_path / "movements.csv")]
        )
        reassembled_df = csv_files.read_by_name(cluster_like, [large_file])
        assert large_file.needs_stitching
        assert values(reassembled_df, "int(movement_key)", "rail", "memo") == records

        with (tmp_path / "movements.csv").open("a") as file:
            file.write("short,record\n")
        with pytest.raises(Exception, match="MALFORMED"):
            csv_files.read_by_name(cluster_like, [large_file]).collect()
