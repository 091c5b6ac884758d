"""Read feeds as file streams and write streams to a table store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import run_named_in_parallel, temporary_settings
from tillroll.sources import files
from tillroll.sources.feeds import FEEDS, VENUE_FEEDS, Feeds
from tillroll.sources.loads import LOAD_CUTS
from tillroll.sources.store import Commit, TableStore
from tillroll.sources.tables import interim_scope, write_table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_REPLAY_BATCHES = len(LOAD_CUTS) + 1
# By default, Spark ignores files more than a week older than the newest file it has seen.
_NO_EXPIRY = "365000d"
# A stream copies the session config on startup, so streams that share a session must not start concurrently.
_START_LOCK = Lock()

STATE_PARTITIONS_SETTING = "spark.tillroll.statePartitions"


@dataclass(frozen=True)
class StreamingFlow:
    """A streaming DataFrame, the function that merges each micro-batch, and an optional idempotent post-batch hook."""

    rows: DataFrame
    merge: Callable[[Commit, DataFrame], object]
    output_mode: str = "append"
    afterwards: Callable[[TableStore], object] | None = None


def read_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed's Parquet files from a folder using its declared schema, regardless of file age."""
    options = {"recursiveFileLookup": True, "maxFileAge": _NO_EXPIRY}
    options |= {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(FEEDS[name].schema).options(**options).parquet(folder)
    )


def stream_feeds(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Feeds:
    """Stream the feeds directly from ``data_dir``. Venues and rates are read as static tables."""
    static_feeds = Feeds.in_folder(spark, data_dir)

    def open_feed(name: str) -> DataFrame:
        if name in (*VENUE_FEEDS, "rates_daily"):
            return static_feeds[name]
        return read_stream(spark, name, f"{data_dir}/{name}.parquet", files_per_batch)

    return Feeds(spark, open_feed)


def start(
    flow: StreamingFlow, store: TableStore, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a flow with a trigger interval such as ``"5 minutes"``, or with the ``availableNow`` trigger by default.

    Each micro-batch is one commit, tracked by batch ID, so a batch replayed after a restart isn't applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_load(batch_id):
            # The batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with interim_scope(store.spark), store.begin(batch_id) as commit:
                flow.merge(commit, batch_df)
        if flow.afterwards:
            flow.afterwards(store)

    writer = flow.rows.writeStream.outputMode(flow.output_mode).foreachBatch(
        process_batch
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, temporary_settings(store.spark, _state_settings(store.spark)):
        return writer.option("checkpointLocation", f"{store.root}/_checkpoint").start()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. State is never evicted, so it is kept on disk unless the session overrides this.

    A checkpoint permanently fixes the number of state partitions, so it comes from config, never from active executors.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if num_partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None):
        settings["spark.sql.shuffle.partitions"] = num_partitions
    return settings


def replay_feeds(
    spark: SparkSession, data_dir: str, feed_names: Sequence[str], landing_dir: str
) -> Feeds:
    """Return the feeds in ``data_dir``, replaying those in ``feed_names`` as streams of a few micro-batches.

    Unprocessed files are first staged under ``landing_dir``, split by landing date, and the streams always read from
    there. This gives each checkpoint a stable source, whether the feed is a single file or a growing folder.
    """

    def replay_feed(name: str) -> DataFrame:
        folder = f"{landing_dir}/{name}"
        # Use a glob pattern so that the source path can also be a single file.
        _land_by_load(
            read_stream(spark, name, f"{data_dir}/{{{name}}}.parquet"), folder
        )
        if not files.list_data_files(spark, folder):
            # Write an empty file, otherwise the stream would run no batches and create no tables.
            Feeds.of(spark)[name].write.mode("append").parquet(folder)
        return read_stream(
            spark,
            name,
            folder,
            ceil(len(files.list_data_files(spark, folder)) / _REPLAY_BATCHES),
        )

    streams = run_named_in_parallel(
        spark, {name: partial(replay_feed, name) for name in feed_names}
    )
    return Feeds.in_folder(spark, data_dir).replacing(**streams)


def _land_by_load(source_df: DataFrame, folder: str) -> None:
    """Stage a stream's new files exactly once, partitioned by load. A retried batch overwrites its own output."""
    load_expr = " + ".join(
        ["1", *(f"int(landed_at >= TIMESTAMP_NTZ '{cutoff}')" for cutoff in LOAD_CUTS)]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            batch_df.selectExpr("*", f"{load_expr} AS load"),
            folder,
            f"batch-{batch_id}",
            "load",
        )

    writer = source_df.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{folder}/_checkpoint"
    ).start().awaitTermination()
