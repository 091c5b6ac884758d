"""Jobs that land and validate deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingest import landing, validation
from tillroll.session import temporary_settings
from tillroll.sources.feeds import BOOKING_FEEDS, Feeds
from tillroll.sources.loads import LOAD_CUTS, apply_loads, split_into_loads
from tillroll.sources.store import TableStore
from tillroll.sources.tables import resolve_output_folder


def raw_landing_append(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[date] = LOAD_CUTS,
    output_dir: str | None = None
) -> DataFrame:
    """Append each load's transaction feeds to the raw layer and return its inventory. Load 2 is submitted twice."""
    loads = split_into_loads(Feeds.in_folder(spark, data_dir), cuts)
    store = TableStore(spark, resolve_output_folder(spark, output_dir))
    # By default Spark lists each date partition in a separate task, which takes longer than reading the data.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with temporary_settings(spark, listing_conf):
        return landing.build_raw_inventory(
            apply_loads(landing.land, store, loads[:2] + loads[1:])
        )


def source_contract_check(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every delivery against its feed's column types, reject those that fail, and report per venue."""
    with TableStore(spark, resolve_output_folder(spark, output_dir)).begin() as commit:
        deliveries = validation.route_deliveries(
            commit, Feeds.in_folder(spark, data_dir), (*BOOKING_FEEDS, "settlements")
        )
    return validation.summarize_by_source(deliveries)
