"""Interim tables bucketed by a key, so that aggregations and joins on that key avoid a shuffle.

Columnar compression makes a bucketed table a fraction of the size of one shuffle of its rows, and it can be read any
number of times. Spark can't split a bucket, so this is only suitable for keys that aren't skewed.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sizing import get_small_table_bytes
from tillroll.session import dropping_shuffles, temporary_settings
from tillroll.sources import files
from tillroll.sources.tables import COMPACT, ROW_GROUP_BYTES, make_interim_path

_BUCKET_BYTES = 16 * 2**20
_MEASURED_FILES = 4096
_UNSHUFFLED_BUCKETS = 256
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def estimate_bucket_count(*dfs: DataFrame) -> int:
    """Estimate how many buckets are needed for a task to sort one bucket of any input.

    Return 0 if all inputs are small or any input's size is unknown.
    """
    spark = dfs[0].sparkSession
    sizes = [files.get_input_bytes(rows, _MEASURED_FILES) for rows in dfs]
    if None in sizes or max(sizes) <= get_small_table_bytes(spark):
        return 0
    return max(spark.sparkContext.defaultParallelism, ceil(max(sizes) / _BUCKET_BYTES))


def in_buckets(rows: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Materialize rows bucketed by ``keys``. The catalog table holding the bucket metadata is dropped immediately."""
    spark = rows.sparkSession
    table_name = f"tillroll_{uuid4().hex}"
    if buckets > _UNSHUFFLED_BUCKETS:
        # Every task writes a file per bucket, so with many buckets one shuffle costs less than the small files.
        rows = rows.repartition(buckets, *keys)
    try:
        with dropping_shuffles(spark):
            rows.write.bucketBy(buckets, *keys).saveAsTable(
                table_name, "parquet", path=make_interim_path(spark), **COMPACT
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits input splits to what a task can bucket in memory.

    A split size already configured on the session takes precedence.
    """
    is_configured = spark.conf.get(_SPLIT_SETTING, None) is not None
    return temporary_settings(
        spark, {} if is_configured else {_SPLIT_SETTING: str(ROW_GROUP_BYTES)}
    )
