"""Table size checks that guard every broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillroll.sources import files
from tillroll.sources.tables import materialize

SMALL_TABLE_SETTING = "spark.tillroll.smallTableBytes"
SMALL_TABLE_BYTES = 16 * 2**20
_MAX_SMALL_TABLE_FILES = 64
_BYTES_PER_KEY = 32


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the session's small-table threshold in bytes."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)))


def is_small(df: DataFrame) -> bool:
    """Check whether the input files are within the count and size limits, without running a Spark job.

    A DataFrame with no input files counts as large. The check only bounds ``df`` if it has no more rows than its files.
    """
    input_bytes = files.get_input_bytes(df, most_files=_MAX_SMALL_TABLE_FILES)
    return input_bytes is not None and input_bytes <= get_small_table_bytes(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame, known_bytes: int | None = None) -> DataFrame:
    """Mark a lookup table for broadcast if its input files, or ``known_bytes``, are within the threshold.

    Larger tables use a shuffle join, where AQE splits skewed partitions. Pass ``known_bytes`` for tables that are
    larger than their input files, since Spark would underestimate those too.
    """
    if known_bytes is None:
        return broadcast(df) if is_small(df) else df
    return (
        broadcast(df)
        if known_bytes <= get_small_table_bytes(df.sparkSession)
        else df.hint("merge")
    )


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Check whether ``key_count`` keys fit in a broadcast. File size is unreliable, as numbers compress to 1-2 bytes."""
    return key_count * _BYTES_PER_KEY <= get_small_table_bytes(spark)


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed DataFrame.

    Spark can't split a skewed join that reads directly from an aggregation. Unless its input is small, the
    aggregate is materialized first, which also shows whether the result is small enough to broadcast.
    """
    if is_small(agg_df):
        return broadcast(agg_df)
    stored = materialize(agg_df)
    return (
        broadcast_if_small(stored)
        if can_broadcast_keys(stored.sparkSession, stored.count())
        else stored.hint("merge")
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that grouping and sorting it need no shuffle."""
    return df.coalesce(1) if is_small(df) else df


def repartition_if_large(df: DataFrame, unique_keys: Sequence[str]) -> DataFrame:
    """Repartition a large table by its unique keys into a fixed number of partitions.

    AQE allocates tasks to a union's branches by byte size, which can leave a branch with narrow rows on one core.
    """
    if is_small(df):
        return df
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *unique_keys
    )
