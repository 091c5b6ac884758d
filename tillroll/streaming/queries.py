"""Streaming jobs that process all available feed data in a folder and return the stored result.

Given the ``output_dir`` of an earlier run, a job resumes from that run's checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.reports.scope import REPORT_YEAR
from tillroll.sources.feeds import TRANSACTION_FEEDS, Feeds
from tillroll.sources.store import TableStore
from tillroll.sources.tables import resolve_output_folder
from tillroll.streaming import runner


def _run_until_caught_up(
    build_flow: Callable[[Feeds], runner.StreamingFlow],
    feed_names: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> TableStore:
    store = TableStore(spark, resolve_output_folder(spark, output_dir))
    runner.start(
        build_flow(
            runner.replay_feeds(spark, data_dir, feed_names, f"{store.root}/landing")
        ),
        store,
    ).awaitTermination()
    return store
