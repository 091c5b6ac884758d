"""Helpers for joining results back to documents, and for joining and blocking data with heavily skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)

from tillroll.llm.tasks import get_shuffle_partitions
from tillroll.operators.frequent import find_frequent_values

KEY_TYPE = "struct<doc_id: bigint, content: int>"


def document_key() -> Column:
    """Build the join ``key`` from ``doc_id`` and a text hash, which distinguishes rows with duplicate or null ids."""
    return struct("doc_id", F.hash("text")).cast(KEY_TYPE).alias("key")


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Return ``key`` and the original row nested in a ``document`` struct to avoid column name collisions."""
    return documents.select(document_key(), struct("*").alias("document"))


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results to documents on ``key``.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the document text.
    """
    return documents.join(results.hint("shuffle_hash"), "key", how)


def salted_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys that account for more than one partition's share of ``left``.

    There are at most as many hot keys as partitions, so they are broadcast. Their rows in ``right`` are replicated
    once per salt. ``left`` is read three times and should be cheap to scan.
    """
    n_partitions = get_shuffle_partitions(left)
    salts_per_key = ceil(2 * n_partitions * col("count") / col("total")).cast("int")
    hot_keys = broadcast(
        find_frequent_values(left, on, one_in=n_partitions).select(
            on, salts_per_key.alias("_salts")
        )
    )
    n_salts = coalesce("_salts", lit(1))
    salted = left.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(F.hash(*left.columns), n_salts)
    )
    replicated = right.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [on, "_salt"], how)
        .drop("_salt")
    )


def assign_sorted_blocks(df: DataFrame, sort_keys: list, block_rows: int) -> DataFrame:
    """Range-partition and sort rows, adding a unique ``position`` and a ``block`` of up to ``block_rows`` neighbours.

    ``sort_keys`` must define a total order. Range boundaries are sampled, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.withColumn("position", monotonically_increasing_id()).withColumn(
        "block", expr(f"position div {block_rows}")
    )
