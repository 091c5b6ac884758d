"""Profiling raw text columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.sources.feeds import FEEDS, Feeds
from tillroll.sources.tables import create_literal_df


def profile_text_columns(feeds: Feeds, feed_names: Sequence[str]) -> DataFrame:
    """Compute exact statistics for each text column of the given feeds, scanning each feed once.

    Values are counted first, so even a value that fills an entire column is shuffled only once per task.
    """
    columns = [(name, column) for name in feed_names for column in FEEDS[name].texts]
    labels = create_literal_df(
        feeds.spark,
        [(index, *label) for index, label in enumerate(columns)],
        "slot int, tbl string, column_name string",
    )

    def unpivot_feed(feed_name: str) -> DataFrame:
        stack_args = [
            f"{index}, {column}"
            for index, (table, column) in enumerate(columns)
            if table == feed_name
        ]
        return feeds[feed_name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, value)"
        )

    count_exprs = {
        "n": "sum(count)",
        "null_values": "sum(if(value IS NULL, count, 0))",
        "blank_values": "sum(if(trim(value) = '', count, 0))",
        "padded_values": "sum(if(trim(value) NOT IN ('', value), count, 0))",
        "distinct_values": "count(value)",
    }
    profile = (
        union_all(map(unpivot_feed, feed_names))
        .groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(struct(-count AS rank, value, count)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    return labels.join(profile, "slot", "left").selectExpr(
        "tbl",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "max_length",
        "top.value AS top_value",
        "top.count AS top_count",
    )
