"""Deduplication of rows that a source has delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number


def fingerprint(content_cols: Sequence[str]) -> Column:
    """Return a null-safe 64-bit content hash for comparing rows that share a key."""
    return expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in content_cols)})"
    )


def drop_redelivered_rows(
    df: DataFrame,
    keys: Sequence[str],
    content_cols: Sequence[str],
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate by key and content, keeping the first row to arrive.

    Rows that share a key but differ in content are all kept, so that a check can report the conflict. Spark applies the
    limit of one row per group in each task before the shuffle, so heavy duplication does not cause skew. Comparing
    fingerprints lets it prune the columns that aren't read downstream.
    """
    window = Window.partitionBy(*keys, fingerprint(content_cols)).orderBy(*arrival_cols)
    return (
        df.withColumn("_copy", row_number().over(window))
        .filter("_copy = 1")
        .drop("_copy")
    )
