"""A Parquet table store with one atomic, multi-table commit per load.

Each load writes plain Parquet to its own folder, followed by a small manifest that lists the folders making up each
table. Readers use the latest manifest. As a result, loads become visible atomically, an interrupted load can safely
be retried, and files written by earlier loads are immutable.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillroll.operators.sieve import Sieve
from tillroll.operators.sizing import broadcast_if_small, is_small
from tillroll.operators.wanted import Wanted
from tillroll.sources import files
from tillroll.sources.tables import create_literal_df, write_table


class TableReader:
    """Read access to the tables that a manifest describes."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, dict]):
        self.spark = spark
        self.root = root
        self.tables = tables

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def read(self, name: str, key_filter: Wanted | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered by key. The plan doesn't grow with the number of loads."""
        if not self.holds(name):
            raise LookupError(f"No table {name} has been committed under {self.root}")
        table = self.tables[name]
        folders = [f"{self.root}/{folder}" for folder in table["folders"]]
        reader = self.spark.read.schema(table["schema"])
        apply_filter = key_filter.among if key_filter else lambda df: df
        if column := table.get("partitioned_by"):
            active_paths = [
                path
                for folder, partitions in zip(
                    folders, table["folders"].values(), strict=True
                )
                for path in (
                    [f"{folder}/{column}={value}" for value in partitions]
                    if partitions
                    else [folder]
                )
            ]
            df = reader.options(
                basePath=self.root, ignoreInvalidPartitionPaths=True
            ).parquet(*active_paths)
            return apply_filter(df.select(*StructType.fromDDL(table["schema"]).names))
        df = apply_filter(reader.parquet(*folders))
        if "keys" not in table:
            return df
        if change_folders := folders[1:]:
            # Only keys written after the first commit can supersede a row, and there are usually few of them.
            changes_df = apply_filter(reader.parquet(*change_folders))
            unchanged_df = None
            if not key_filter and not is_small(changes_df):
                df, unchanged_df = Sieve.of(changes_df.select(*table["keys"])).split(df)
            changed_keys_df = broadcast_if_small(
                changes_df.select(*table["keys"], "_commit").distinct()
            )
            changed_keys_df = changed_keys_df.toDF(
                *(f"_newer{column}" for column in changed_keys_df.columns)
            )
            keys_match = reduce(
                and_,
                (col(key).eqNullSafe(col(f"_newer{key}")) for key in table["keys"]),
            )
            df = df.join(
                changed_keys_df,
                keys_match & expr("_commit < _newer_commit"),
                "left_anti",
            )
            df = df if unchanged_df is None else df.union(unchanged_df)
        return df.filter("NOT _removed").drop("_commit", "_removed")


class TableStore(TableReader):
    """The tables under ``root`` as of the latest commit. Supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        names = files.list_names(spark, f"{root}/_commits")
        manifest = (
            json.loads(files.read_first_line(spark, f"{root}/_commits/{names[-1]}"))
            if names
            else {}
        )
        super().__init__(spark, root, manifest.get("tables", {}))
        self.commits: int = manifest.get("commits", 0)
        self.loads: list[int] = manifest.get("loads", [])

    def has_load(self, load: int) -> bool:
        """Return whether a load is already committed, in which case reapplying it must be a no-op."""
        return load in self.loads

    def begin(self, load: int | None = None) -> Commit:
        """Start the next commit, which marks ``load`` as complete if one is given."""
        return Commit(self, load)

    def compact(self) -> None:
        """Compact each unpartitioned table that spans multiple folders into one folder, dropping superseded rows."""
        with self.begin() as commit:
            for name, table in self.tables.items():
                if len(table["folders"]) > 1 and not table.get("partitioned_by"):
                    del commit.tables[name]
                    if "keys" in table:
                        commit.upsert(name, self.read(name), table["keys"])
                    else:
                        commit.append(name, self.read(name))

    def is_sealed(self, folder: str) -> bool:
        """Return whether a folder from :meth:`commit_folders` belongs to a completed commit."""
        name = folder.rpartition("/")[2]
        number = int(name.split("-")[1])
        return number <= self.commits and name in files.read_first_line(
            self.spark, f"{self.root}/_commits/{number:08}.json"
        )

    def commit_folders(self) -> list[str]:
        """List all commit folders, including those of incomplete commits, oldest first."""
        return [
            f"{self.root}/{name}"
            for name in files.list_names(self.spark, self.root)
            if name.startswith("commit-")
        ]


class Commit(TableReader):
    """A transaction on a store's tables. Each write runs eagerly and returns the written rows, read back from storage.

    A commit reads its own writes, but they aren't visible in the store until :meth:`seal` is called. As a context
    manager, it calls :meth:`seal` on success and rolls back on error by deleting the files it wrote.
    """

    def __init__(self, store: TableStore, load: int | None):
        super().__init__(store.spark, store.root, dict(store.tables))
        self.store = store
        self.load = load
        self.number = store.commits + 1
        prefix = f"commit-{self.number:08}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        self._attempt = ExitStack()
        self.folder = self._attempt.enter_context(
            files.folder_kept_on_success(self.spark, store.root, prefix)
        )

    def __enter__(self) -> Commit:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._attempt.__exit__(exc_type, exc_value, traceback)
        if exc_value is None:
            self.seal()

    def attempt(self) -> ExitStack:
        """Return a context manager that rolls back on error but leaves calling :meth:`seal` to the caller."""
        return self._attempt

    def replace(
        self, name: str, df: DataFrame, partitioned_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._list(
            name,
            self._write(name, df, partitioned_by),
            {},
            partitioned_by=partitioned_by,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partitioned_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to the table, merging schemas. Columns missing from either side are filled with nulls."""
        if self.holds(name):
            df = create_literal_df(
                df.sparkSession, [], self.tables[name]["schema"]
            ).unionByName(df, True)
        written_df = self._write(name, df, partitioned_by, sorted_by)
        return self._list(
            name, written_df, self._folders(name), partitioned_by=partitioned_by
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with matching keys, and delete those whose keys are in ``removed``."""
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.selectExpr(*keys, "true AS _removed"), allowMissingColumns=True
            )
        written_df = self._write(
            name, changes_df.withColumn("_commit", lit(self.number)), sorted_by=keys
        )
        self._list(name, written_df, self._folders(name), keys=list(keys))
        return written_df.filter("NOT _removed").drop("_commit", "_removed")

    def applied_to(self, name: str, df: DataFrame) -> DataFrame:
        """Apply this commit's :meth:`upsert` to a subset of the table's previous rows, without reading older folders."""
        table = self.tables[name]
        changes_df = self.spark.read.schema(table["schema"]).parquet(
            f"{self.folder}/{name}"
        )
        unchanged_df = df.join(
            changes_df,
            [df[key].eqNullSafe(changes_df[key]) for key in table["keys"]],
            "left_anti",
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT _removed").drop("_commit", "_removed")
        )

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, cleared: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, and drop any other partitions listed in ``cleared``."""
        written_df = self._write(name, df, column)
        replaced = [
            folder.removeprefix(f"{column}=")
            for folder in files.list_names(self.spark, f"{self.folder}/{name}")
        ]
        remaining = {
            folder: sorted(set(partitions) - {*replaced, *cleared})
            for folder, partitions in self._folders(name).items()
        }
        retained_folders = {
            folder: partitions for folder, partitions in remaining.items() if partitions
        }
        return self._list(
            name, written_df, retained_folders, replaced, partitioned_by=column
        )

    def seal(self) -> None:
        """Publish all changes atomically. Fails if another writer has committed since this commit began."""
        loads = self.store.loads + ([] if self.load is None else [self.load])
        manifest = {"commits": self.number, "loads": loads, "tables": self.tables}
        files.atomic_create(
            self.spark,
            f"{self.root}/_commits/{self.number:08}.json",
            json.dumps(manifest),
        )
        self.store.commits, self.store.loads, self.store.tables = (
            self.number,
            loads,
            self.tables,
        )

    def _folders(self, name: str) -> dict[str, list[str] | None]:
        """Map each of a table's folders to its active partitions, or to None if the whole folder is active."""
        return self.tables[name]["folders"] if self.holds(name) else {}

    def _write(
        self,
        name: str,
        df: DataFrame,
        partitioned_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        return write_table(
            df,
            self.folder,
            name,
            partitioned_by,
            reader=self.spark,
            sorted_by=sorted_by,
        )

    def _list(
        self,
        name: str,
        written_df: DataFrame,
        retained_folders: dict,
        partitions: list[str] | None = None,
        **layout,
    ) -> DataFrame:
        folders = {
            **retained_folders,
            f"{self.folder.rpartition('/')[2]}/{name}": partitions,
        }
        self.tables[name] = {
            "schema": written_df.schema.toDDL(),
            "folders": folders,
            **layout,
        }
        return written_df
