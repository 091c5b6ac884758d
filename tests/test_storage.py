"""Tests for table storage, commits and CSV output."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import asc, asc_nulls_last, lit

from tests.support import read_csv, values
from tillroll.operators.wanted import Wanted
from tillroll.session import temporary_settings
from tillroll.sources import tables
from tillroll.sources.csv_files import write_report
from tillroll.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: tables.create_literal_df(spark, rows, "key string, value int")


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.root)


def test_commit_is_atomic(store, pairs):
    with store.begin(1) as commit:
        commit.append("log", pairs(("a", 1)))
        commit.replace("state", pairs(("a", 1)))
    with pytest.raises(ZeroDivisionError), store.begin(2) as commit:
        commit.append("log", pairs(("b", 2)))
        assert values(commit.read("log"), "key") == ["a", "b"]
        commit.replace("state", pairs(("b", 1 // 0)))

    for reader in (store, reopen_store(store)):
        assert (reader.has_load(1), reader.has_load(2)) == (True, False)
        assert values(reader.read("log")) == values(reader.read("state")) == [("a", 1)]


def test_second_concurrent_commit_fails(store, pairs):
    stale_commit = reopen_store(store).begin()
    stale_commit.replace("state", pairs(("late", 1)))
    with store.begin() as commit:
        commit.replace("state", pairs(("prompt", 1)))
    with pytest.raises(Py4JJavaError, match="already exists"):
        stale_commit.seal()
    assert values(reopen_store(store).read("state"), "key") == ["prompt"]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(store, pairs):
    with store.begin() as commit:
        commit.upsert(
            "state", pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)), ["key"]
        )
    with store.begin() as commit:
        commit.upsert(
            "state",
            pairs(("a", 3), (None, 2)),
            ["key"],
            removed=pairs(("a", 0), ("c", 0)),
        )
    expected = [(None, 2), ("a", 3), ("b", 1)]
    assert values(store.read("state")) == expected

    store.compact()
    assert values(store.read("state")) == expected
    assert len({Path(file).parent for file in store.read("state").inputFiles()}) == 1
    with store.begin() as commit:
        commit.upsert("state", pairs(("b", 9)), ["key"])
    assert values(reopen_store(store).read("state")) == [(None, 2), ("a", 3), ("b", 9)]


def test_only_replaced_partitions_get_new_files(store, pairs):
    with store.begin() as first_commit:
        first_commit.replace_partitions(
            "months", pairs(("2025-01", 1), ("2025-02", 1), ("2025-03", 1)), "key"
        )
    with store.begin() as commit:
        commit.replace_partitions(
            "months", pairs(("2025-02", 2)), "key", cleared=["2025-03"]
        )
    assert values(store.read("months"), "key", "value") == [
        ("2025-01", 1),
        ("2025-02", 2),
    ]
    assert [path.name for path in Path(commit.folder, "months").glob("key=*")] == [
        "key=2025-02"
    ]


def test_interrupted_rewrite_recovers_from_staged_copy(
    spark, pairs, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    doubled_df = tables.write_table(pairs(("a", 1)), output_dir, "state").selectExpr(
        "key", "2 * value AS value"
    )
    original_write = tables.write_table

    def fail_on_final_write(df, target_dir, *args):
        return original_write(
            (
                df.filter("raise_error('stopped') IS NULL")
                if target_dir == output_dir
                else df
            ),
            target_dir,
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(tables, "write_table", fail_on_final_write)
        tables.rewrite_table(doubled_df, output_dir, "state")
    assert values(tables.read_table(spark, output_dir, "state")) == [("a", 2)]


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_dir = tables.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file for file in tables.materialize(spark.range(3)).inputFiles()
    )


def test_interim_scope_deletes_only_its_own_files_on_exit(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(file.removeprefix("file://")) for file in df.inputFiles()]

    unscoped_paths = get_input_paths(tables.materialize(spark.range(3)))
    with tables.interim_scope(spark):
        scoped_paths = [
            path
            for df in tables.materialize_all(spark.range(3), spark.range(4))
            for path in get_input_paths(df)
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        tables.get_shared_folder(fake_session)


def test_temporary_settings_are_reverted_on_exit(spark):
    with temporary_settings(
        spark, {"spark.tillroll.trial": "on", "spark.sql.shuffle.partitions": "3"}
    ):
        assert spark.conf.get("spark.tillroll.trial") == "on"
    assert (
        spark.conf.get("spark.tillroll.trial", None),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (None, "8")


def test_write_report_overwrites_with_single_sorted_csv(pairs, tmp_path):
    write_report(pairs(("old", 0)), [asc("key")], str(tmp_path), "report")
    write_report(
        pairs((None, 3), (' Café, "Nord" ', 1), ("z\\", None)),
        [asc_nulls_last("key")],
        str(tmp_path),
        "report",
    )
    assert read_csv(tmp_path / "report.csv") == [
        ["key", "value"],
        [' Café, "Nord" ', "1"],
        ["z\\", ""],
        ["", "3"],
    ]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.csv"]

    write_report(pairs(), [asc("key")], str(tmp_path), "report")
    assert read_csv(tmp_path / "report.csv") == [["key", "value"]]


def test_failed_commit_leaves_no_files(store, pairs):
    with pytest.raises(ZeroDivisionError), store.begin(1) as commit:
        commit.append("log", pairs(("a", 1)))
        commit.append("other", pairs(("a", 1 // 0)))
    assert store.commit_folders() == []


def test_append_merges_schemas_and_fills_missing_columns_with_null(store, pairs):
    for batch_df in (
        pairs(("a", 1)),
        pairs(("b", 2)).selectExpr("'x' AS added", "*"),
        pairs(("c", 3)),
    ):
        with store.begin() as commit:
            commit.append("log", batch_df)
    assert values(store.read("log")) == [("a", 1, None), ("b", 2, "x"), ("c", 3, None)]


def test_query_plan_does_not_grow_with_commit_count(store, pairs):
    def get_plan_lengths() -> list[int]:
        plans = (
            store.read(name)._jdf.queryExecution().optimizedPlan()
            for name in ("months", "state")
        )
        return [len(plan.toString().splitlines()) for plan in plans]

    for i in range(50):
        with store.begin() as commit:
            commit.replace_partitions("months", pairs((f"{i:03}", i)), "key")
            commit.upsert("state", pairs((str(i % 2), i)), ["key"])
        if i == 1:
            baseline_lengths = get_plan_lengths()
    assert get_plan_lengths() == baseline_lengths
    assert values(store.read("months"), "key", "value") == [
        (f"{i:03}", i) for i in range(50)
    ]
    assert values(store.read("state")) == [("0", 48), ("1", 49)]


@pytest.mark.parametrize(
    "keys",
    ["false", "id IS NULL OR id IN (5, 4000)", "id % 3 = 0", "id IS NULL OR id > 9"],
)
def test_key_filtered_read_returns_exactly_the_matching_rows(spark, store, keys):
    base_df = spark.range(5_000).selectExpr("nullif(id, 7) AS id", "0 AS load")
    for batch_df in (
        base_df,
        base_df.filter("id IS NULL OR id % 2 = 0").withColumn("load", lit(1)),
    ):
        with store.begin() as commit:
            commit.upsert("state", batch_df, ["id"])
    assert values(store.read("state", Wanted.of(base_df.filter(keys), "id"))) == values(
        store.read("state").filter(keys)
    )
