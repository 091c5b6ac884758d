"""An append-only raw layer for incremental extracts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.operators.frames import union_all
from tillroll.session import run_named_in_parallel
from tillroll.sources.feeds import FEEDS, TRANSACTION_FEEDS, Feeds
from tillroll.sources.store import Commit, TableStore


def _raw_table_path(feed_name: str) -> str:
    return f"platform={FEEDS[feed_name].platform}/tbl={feed_name}"


def land(commit: Commit, feeds: Feeds) -> None:
    """Append a load's raw transactions, including duplicates, partitioned by platform, table and landing date."""

    def append_feed(name: str) -> None:
        df = feeds[name].selectExpr(
            "*", f"{commit.load} AS load_no", "date(landed_at) AS load_date"
        )
        # Rebalance to avoid both small files (one per task and date) and skew (one task writing a huge partition).
        commit.append(
            _raw_table_path(name),
            df.hint("rebalance", "load_date"),
            partitioned_by="load_date",
        )

    run_named_in_parallel(
        commit.spark, {name: partial(append_feed, name) for name in TRANSACTION_FEEDS}
    )


def build_raw_inventory(store: TableStore) -> DataFrame:
    """Return the row count and latest landing time for each raw layer partition and load."""
    landed = union_all(
        store.read(_raw_table_path(name)).selectExpr(
            f"'{FEEDS[name].platform}' AS platform",
            f"'{name}' AS tbl",
            "load_date",
            "load_no",
            "landed_at",
        )
        for name in TRANSACTION_FEEDS
    )
    return landed.groupBy("platform", "tbl", "load_date", "load_no").agg(
        count("*").alias("n"), F.max("landed_at").alias("last_landed_at")
    )
