"""Helpers for running NumPy and Arrow code in Spark tasks and materializing an operator's intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextvars import copy_context
from functools import cache, wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillroll.session import temporary_settings
from tillroll.sources import files
from tillroll.sources.tables import interim_scope, materialize, get_shared_folder

SLICE_BYTES = 2 * 2**20
_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

TextFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def apply_text_udf(
    func_factory: Callable[[], TextFunction],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a column from the sanitized ``text`` with an Arrow UDF.

    Each task calls ``func_factory`` once and applies the returned function to size-bounded slices of texts.
    """

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice])
            pa.default_memory_pool().release_unused()

    _prepare_workers(SparkSession.active())
    return arrow_udf(process_slices, return_type)(sanitize_text())


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of ``df``, whose ``text`` column must be non-null.

    ``func`` returns any number of rows as a dict mapping column names to arrays.
    """

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(func(batch[row_slice]))

    return map_batches(df, process_slices, schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package shipped to the workers, releasing unused Arrow memory after each batch."""

    def iter_with_memory_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(iter_with_memory_release(batches)), schema
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def _prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size, unless the session already sets a limit."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship this package to the Python workers once per SparkContext, so it need not be installed on executors."""
    if (
        not _PACKAGE_DIR.is_dir()
    ):  # Imported from an archive, which spark-submit already distributes.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = (
        files.make_unique_path(
            files.create_session_folder(spark, get_shared_folder(spark)),
            _PACKAGE_DIR.name,
        )
        + ".zip"
    )
    files.atomic_create(spark, path, archive.getvalue())
    context.addPyFile(files.qualify_path(spark, path))


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result in the shared folder.

    The step's intermediate tables and shuffle files are cleaned up afterwards.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        outer_context = copy_context()
        with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), interim_scope(spark):
            return outer_context.run(materialize, step(df, *args, **kwargs))

    return wrapper


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
