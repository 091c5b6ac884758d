"""Skew-tolerant window functions: running aggregates, lag and lead.

A window sends all rows of a key to one task. :func:`with_window_measures` first detects hot keys that are too large for
that. Their rows are range-partitioned into slices, each slice gets its own window, and a one-row summary per slice
carries the result across slice boundaries. All other keys use a plain window, so unskewed data needs only one shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tillroll.operators.sizing import broadcast_if_small, is_small
from tillroll.sources.tables import materialize

HOT_KEY_SETTING = "spark.tillroll.hotKeyRows"
HOT_KEY_ROWS = 200_000
_SAMPLES_PER_HOT_KEY = 100


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and merged using slice summaries."""

    def within(self, window: WindowSpec) -> Column:
        """Compute the value over the rows of a single slice."""

    def summary(self, order: Column) -> Column:
        """Aggregate a slice into the summary that other slices need."""

    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the summaries of the key's other slices."""

    def combined(self, local_value: Column, carry: Column) -> Column:
        """Merge the slice-local and carry-over values into the result over all rows of the key."""


@dataclass(frozen=True)
class RunningSum:
    """The sum of a column up to and including each row, with null counting as zero."""

    column: str

    def within(self, window):
        return coalesce(
            F.sum(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0)),
            lit(0),
        )

    def summary(self, order):
        return F.sum(self.column)

    def carried(self, summary, slice_window):
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, local_value, carry):
        return local_value + coalesce(carry, lit(0))


@dataclass(frozen=True)
class RunningMax:
    """The maximum non-null value of a column up to and including each row."""

    column: str

    def within(self, window):
        return F.max(self.column).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, order):
        return F.max(self.column)

    def carried(self, summary, slice_window):
        return F.max(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, local_value, carry):
        return greatest(local_value, carry)


@dataclass(frozen=True)
class PreviousRow:
    """Selected columns of the previous row, as a struct; null for a key's first row."""

    columns: Sequence[str]

    def within(self, window):
        return lag(struct(*self.columns)).over(window)

    def summary(self, order):
        return max_by(struct(*self.columns), order)

    def carried(self, summary, slice_window):
        return lag(summary).over(slice_window)

    def combined(self, local_value, carry):
        return coalesce(local_value, carry)


@dataclass(frozen=True)
class NextRow:
    """Selected columns of the next row, as a struct; null for a key's last row."""

    columns: Sequence[str]

    def within(self, window):
        return lead(struct(*self.columns)).over(window)

    def summary(self, order):
        return min_by(struct(*self.columns), order)

    def carried(self, summary, slice_window):
        return lead(summary).over(slice_window)

    def combined(self, local_value, carry):
        return coalesce(local_value, carry)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a column per measure, computed over each key's rows in ascending ``order`` with nulls first.

    ``census`` is a cheaper DataFrame with roughly the same key counts as ``df``, such as its raw source feed. It is
    only used to detect hot keys and never affects the result.
    """
    hot_keys = find_hot_keys(df if census is None else census, keys)
    if hot_keys is None:
        return _apply_window(df, keys, order, measures)
    df = materialize(df)
    hot_keys = hot_keys.select(*(col(key).alias(f"_other_{key}") for key in keys))
    unskewed_df = _apply_window(
        df.join(hot_keys, _null_safe_join_condition(keys), "left_anti"),
        keys,
        order,
        measures,
    )
    return unskewed_df.unionByName(
        _window_by_slice(
            df.join(hot_keys, _null_safe_join_condition(keys), "left_semi"),
            keys,
            order,
            measures,
        )
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys estimated to have more rows than one task should sort, or None if there are none."""
    if is_small(df):
        return None
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = materialize(
        sample_counts.filter(col("count") >= threshold * fraction).select(*keys)
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def _null_safe_join_condition(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).eqNullSafe(col(f"_other_{key}")) for key in keys))


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _window_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so materialize once: summaries and windows must see the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(
            *(
                measure.summary(struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *(col(key).alias(f"_other_{key}") for key in slice_keys),
            *(
                measure.carried(col(name), slice_window).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )
    )
    merged_columns = {
        name: measure.combined(col(name), col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    return (
        _apply_window(sliced_df, slice_keys, order, measures)
        .join(carry_df, _null_safe_join_condition(slice_keys))
        .withColumns(merged_columns)
        .drop("_slice", *carry_df.columns)
    )
