"""Utilities for reading and writing Parquet tables and materializing intermediate results in shared storage."""

import json
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tillroll.session import dropping_shuffles, run_in_parallel
from tillroll.sources import files

ROW_GROUP_BYTES = 32 * 2**20

# Zstandard halves the size of hexadecimal keys, which Spark's default codec doesn't compress. Parquet v2 uses delta
# encoding, which suits the closely spaced IDs and timestamps within a load.
COMPACT = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(ROW_GROUP_BYTES),
}

_DRAFTS = "_drafts"
_SHORT_PAGES = {"parquet.page.row.count.limit": "1000"}
_interim_folder: ContextVar[str | None] = ContextVar("interim_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or files.make_unique_path(get_shared_folder(spark), "tillroll")


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    reader: SparkSession | None = None,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to the table ``name`` in ``folder``, overwriting any existing data, and read the table back.

    With ``sorted_by``, files use small Parquet pages so that a filter on the first sort column can skip most pages.
    """
    path = f"{folder}/{name}"
    writer = (
        rows.sortWithinPartitions(*sorted_by).write.options(**_SHORT_PAGES)
        if sorted_by
        else rows.write
    )
    if any(
        column.endswith("_key") or column == "_source_file" for column in rows.columns
    ):
        writer = (
            writer.option("compression", "zstd")
            if sorted_by
            else writer.options(**COMPACT)
        )
    with dropping_shuffles(rows.sparkSession):
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=partition_by
        )
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def rewrite_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table with rows derived from it, leaving no copy of the old data.

    The new rows are written to a staging table first. If the run is interrupted while copying them to the target,
    :func:`restore_table` completes the rewrite from the staging table.
    """
    staged_df = write_table(rows, f"{folder}/{_DRAFTS}", name)
    rewritten_df = write_table(staged_df, folder, name, partition_by, None, sorted_by)
    write_table(staged_df.limit(0), f"{folder}/{_DRAFTS}", name)
    return rewritten_df


def restore_table(spark: SparkSession, folder: str, name: str) -> None:
    """Recover a table from its staging table if the last rewrite was interrupted."""
    staging_path = f"{folder}/{_DRAFTS}/{name}"
    if files.exists(spark, f"{staging_path}/_SUCCESS") and not files.exists(
        spark, f"{folder}/{name}/_SUCCESS"
    ):
        staged_df = spark.read.parquet(staging_path)
        if not staged_df.isEmpty():
            write_table(staged_df, folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, first recovering from any interrupted rewrite. Return None if it has no files."""
    restore_table(spark, folder, name)
    return (
        spark.read.parquet(f"{folder}/{name}")
        if files.list_names(spark, f"{folder}/{name}")
        else None
    )


def write_output(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a job's single output table to its output folder and read it back."""
    return write_table(rows, resolve_output_folder(rows.sparkSession, output_dir), name)


@contextmanager
def interim_scope(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized inside the ``with`` block when it exits, rather than at application exit."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _interim_folder.set(folder)
        try:
            yield
        finally:
            _interim_folder.reset(token)


def make_interim_path(spark: SparkSession) -> str:
    """Return a unique intermediate result path, deleted when its :func:`interim_scope` or the application exits."""
    return files.make_unique_path(
        _interim_folder.get()
        or files.create_session_folder(spark, get_shared_folder(spark)),
        "result",
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, storing it in the shared folder to survive executor loss."""
    return write_table(rows, make_interim_path(rows.sparkSession), "rows")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values without using Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    records_col = from_json(
        lit(json.dumps(records, default=str)), ArrayType(struct_type)
    )
    df = spark.range(0, 1, 1, 1).select(inline(records_col))
    return df if records else df.limit(0)
