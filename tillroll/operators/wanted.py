"""Look up a load's keys in a large stored table without a full scan."""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, lit

from tillroll.operators.sieve import Sieve
from tillroll.operators.sizing import can_broadcast_keys, is_small
from tillroll.sources.tables import materialize

_MAX_IN_LIST_VALUES = 300
_IN_LIST_SIZE = 10  # Spark pushes IN lists up to this size down to Parquet as single values, enabling page skipping.


@dataclass(frozen=True)
class Wanted:
    """Distinct ``keys``, with a predicate on their leading column for page skipping in sorted Parquet tables.

    If the keys are too many to broadcast, ``sieve`` holds a Bloom filter so that only likely matches are shuffled.
    """

    keys: DataFrame
    bounds: Column
    sieve: Sieve | None = None

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "Wanted":
        """Build a filter from the distinct keys in ``rows``, using IN lists for small key sets and a range otherwise."""
        distinct_keys = rows.select(*columns).distinct()
        leading_col = col(columns[0])
        if not is_small(distinct_keys):
            distinct_keys = materialize(distinct_keys)
        sample = distinct_keys.limit(_MAX_IN_LIST_VALUES + 1).toArrow()
        bloom_filter = None
        if len(sample) > _MAX_IN_LIST_VALUES:
            stats_aggs = (
                F.min(leading_col),
                F.max(leading_col),
                bool_or(leading_col.isNull()),
                count("*"),
            )
            min_key, max_key, has_null, key_count = distinct_keys.agg(
                *stats_aggs
            ).first()
            keys = broadcast(distinct_keys)
            predicates = [leading_col.between(min_key, max_key)]
            if not can_broadcast_keys(rows.sparkSession, key_count):
                keys = distinct_keys.hint("merge")
                bloom_filter = Sieve.of(distinct_keys).stored()
        else:
            keys = broadcast(rows.sparkSession.createDataFrame(sample))
            has_null = sample[0].null_count > 0
            values = sample[0].drop_null().unique().sort().to_pylist()
            predicates = [
                leading_col.isin(values[i : i + _IN_LIST_SIZE])
                for i in range(0, len(values), _IN_LIST_SIZE)
            ]
        return cls(
            keys,
            reduce(or_, predicates, leading_col.isNull() if has_null else lit(False)),
            bloom_filter,
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys, using null-safe equality."""
        join_condition = reduce(
            and_,
            (
                col(name).eqNullSafe(col(f"_wanted_{name}"))
                for name in self.keys.columns
            ),
        )
        renamed_keys = self.keys.toDF(
            *(f"_wanted_{name}" for name in self.keys.columns)
        )
        pruned = rows.filter(self.bounds)
        return (self.sieve.split(pruned)[0] if self.sieve else pruned).join(
            renamed_keys, join_condition, "left_semi"
        )

    def removed_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys. Rows with a null key are always kept."""
        candidates, unmatched = (
            self.sieve.split(rows) if self.sieve else (rows, rows.limit(0))
        )
        return unmatched.unionByName(
            candidates.join(self.keys, self.keys.columns, "left_anti")
        )
