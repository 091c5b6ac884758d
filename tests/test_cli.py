"""Test the CLI commands end to end, from input files to output files."""

import hmac
import re

import pyarrow.parquet as pq
import pytest

from tests.support import row, make_valid_tables, values, write_extracts, write_feeds
from tillroll.cli import main
from tillroll.sources.store import TableStore

pytestmark = pytest.mark.usefixtures("spark")


def test_strict_build_fails_on_unparseable_value(spark, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "in", make_valid_tables(tickets=[row("tickets", head_count="many")])
    )
    with pytest.raises(Exception, match="Unreadable head_count: 'many'"):
        main(["build", extracts_dir, str(tmp_path / "out"), "--strict"])
    assert not TableStore(spark, str(tmp_path / "out")).holds("core/fct_booking")


def test_jobs_are_listed_and_run_with_options(spark, tmp_path, capsys):
    main(["list"])
    assert "booking_status_as_of [instant=]" in capsys.readouterr().out

    data_dir = write_feeds(tmp_path / "feeds", make_valid_tables())
    result_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "booking_status_as_of",
                data_dir,
                "instant=2025-03-01T12:00",
                "--result",
                result_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(result_dir), "currency") == ["GBP"]
    with pytest.raises(SystemExit, match="has no option colour"):
        main(["run", "booking_status_as_of", data_dir, "colour=red"])


def test_loads_are_merged_and_compacted(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    for load_id, head_count in enumerate(["3", "4"], start=1):
        load_dir = write_feeds(
            tmp_path / head_count,
            {"ticket_pulls": [row("ticket_pulls", load_id, head_count=head_count)]},
        )
        assert (
            main(
                ["merge", "ticket_states", load_dir, store_dir, "--load", str(load_id)]
            )
            == 0
        )
    assert main(["compact", store_dir]) == 0
    assert values(TableStore(spark, store_dir).read("ticket_states"), "head_count") == [
        "4"
    ]
