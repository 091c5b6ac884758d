"""Type validation that rejects deliveries with unparseable values before staging would cast them to null.

A delivery is the set of rows that share a feed, venue and landing time.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tillroll.functions.parsing import is_unparseable
from tillroll.operators.frames import union_all
from tillroll.operators.sizing import broadcast_if_small
from tillroll.session import run_named_in_parallel
from tillroll.sources.feeds import FEEDS, Feeds
from tillroll.sources.store import Commit


def validate_deliveries(raw: DataFrame, feed_name: str) -> DataFrame:
    """Return the row count, invalid row count and columns with unparseable values for each delivery of a feed."""
    error_flags = {
        column: is_unparseable(column, kind)
        for column, kind in FEEDS[feed_name].typed.items()
    }
    return (
        raw.withColumns(error_flags)
        .groupBy(
            lit(feed_name).alias("tbl"),
            col(FEEDS[feed_name].venue_id).alias("venue_no"),
            "landed_at",
        )
        .agg(
            count("*").alias("delivered_rows"),
            count_if(reduce(or_, map(col, error_flags))).alias("bad_rows"),
            array_compact(
                array(*(when(bool_or(column), column) for column in error_flags))
            ).alias("bad_columns"),
        )
    )


def route_deliveries(
    commit: Commit, feeds: Feeds, feed_names: Sequence[str]
) -> DataFrame:
    """Write valid deliveries to ``accepted/``, and invalid ones in full to ``rejected/`` with a rejection reason."""
    deliveries = commit.replace(
        "deliveries",
        union_all(validate_deliveries(feeds[name], name) for name in feed_names),
    )
    tables = {}
    for name in feed_names:
        join_keys = [FEEDS[name].venue_id, "landed_at"]
        rejected = broadcast_if_small(
            deliveries.filter(f"tbl = '{name}' AND bad_rows > 0").selectExpr(
                f"venue_no AS {join_keys[0]}",
                "landed_at",
                "concat('unreadable ', array_join(bad_columns, ', ')) AS reason",
            )
        )
        tables[f"accepted/{name}"] = feeds[name].join(rejected, join_keys, "left_anti")
        tables[f"rejected/{name}"] = feeds[name].join(rejected, join_keys)
    run_named_in_parallel(
        commit.spark,
        {table: partial(commit.replace, table, df) for table, df in tables.items()},
    )
    return deliveries


def summarize_by_source(deliveries: DataFrame) -> DataFrame:
    """Aggregate delivery validation results by feed and venue."""
    bad_columns = "array_distinct(flatten(collect_set(bad_columns)))"
    return deliveries.groupBy("tbl", "venue_no").agg(
        expr("count(*) AS deliveries"),
        expr("count_if(bad_rows > 0) AS rejected_deliveries"),
        expr("sum(bad_rows) AS bad_rows"),
        expr("sum(if(bad_rows = 0, delivered_rows, 0)) AS accepted_rows"),
        expr("sum(if(bad_rows > 0, delivered_rows, 0)) AS rejected_rows"),
        expr(f"nullif(array_join(sort_array({bad_columns}), ','), '') AS bad_columns"),
        expr("min(landed_at) FILTER (WHERE bad_rows > 0) AS first_rejected_at"),
    )
