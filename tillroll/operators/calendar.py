"""Gap filling for sparse daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    row_number,
    sequence,
    when,
)


def fill_days(
    df: DataFrame, keys: Sequence[str], date_col: str, first: Column, last: Column
) -> DataFrame:
    """Fill date gaps so that each key has one row for every day from ``first`` to ``last``.

    ``df`` must have at most one row per key and day, all within the period, which bounds each window partition. Missing
    days are forward-filled from the key's latest row, and days before its first row are backfilled from that row.
    ``observed_on`` is the date of the source row: compare it with ``date_col`` to keep or clear filled values.
    """
    window = Window.partitionBy(*keys).orderBy("observed_on")
    range_columns = {
        "_from": when(row_number().over(window) == 1, first).otherwise(
            col("observed_on")
        ),
        "_through": coalesce(date_sub(lead("observed_on").over(window), 1), last),
    }
    return (
        df.withColumnRenamed(date_col, "observed_on")
        .withColumns(range_columns)
        .withColumn(date_col, explode(sequence("_from", "_through")))
        .drop(*range_columns)
    )
