"""Helpers for combining and counting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, when

from tillroll.sources.tables import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (``tbl``) and row count (``n``), counted in a single stage. Includes empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_literal_df(
        spark, [(name, 0) for name in tables], "tbl string, n int"
    )
    tagged_dfs = [
        df.select(lit(name).alias("tbl"), lit(1).alias("n"))
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts, *tagged_dfs]).groupBy("tbl").agg(F.sum("n").alias("n"))
    )


def allow_skew_join_split(joined_df: DataFrame, join_key: str) -> DataFrame:
    """Let Spark split a skewed join that is followed by a grouping on the join key.

    Spark won't split a skewed join if the next step can reuse its partitioning, so a no-op expression on the key hides
    that partitioning from the optimiser. The rows are unchanged.
    """
    return joined_df.withColumn(join_key, greatest(join_key, join_key))


def expand_to_grains(df: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Repeat each row once per named ``grain``, with null in the columns that only other grains group by."""
    columns = {column for grouping in grains.values() for column in grouping}
    expanded_df = df.withColumn("grain", explode(lit(list(grains))))
    grains_by_column = {
        column: [name for name, grouping in grains.items() if column in grouping]
        for column in columns
    }
    return expanded_df.withColumns(
        {
            name: when(col("grain").isin(grains_by_column[name]), col(name))
            for name in columns
        }
    )
