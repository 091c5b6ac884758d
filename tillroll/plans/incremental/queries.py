"""Jobs that replay the feeds as incremental loads, merge each load into stored tables, and return the result.

``cuts`` are the landing dates at which a new load starts. Given the ``output_dir`` of an earlier run, a job skips
the loads already completed there.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.incremental import months, quarantine, runs, snapshots, watermarks
from tillroll.plans.staging import stages
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.feeds import Feeds
from tillroll.sources.loads import LOAD_CUTS, apply_loads, split_into_loads
from tillroll.sources.store import TableStore
from tillroll.sources.tables import materialize, resolve_output_folder, write_output


def _open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore(spark, resolve_output_folder(spark, output_dir))


def warehouse_incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[date] = LOAD_CUTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each load into the warehouse and return row counts and check results. Load 2 is submitted twice."""
    loads = split_into_loads(Feeds.in_folder(spark, data_dir), cuts)
    warehouse_dir = resolve_output_folder(spark, output_dir)
    for load in loads[:2] + loads[1:]:
        runs.run_load(load, warehouse_dir)
    return (
        _open_store(spark, warehouse_dir)
        .read("run_log")
        .select("load_no", "kind", "item", "n", "total", "passed")
    )


def quarantine_promotion(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[date] = LOAD_CUTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return payments that landed before their booking, with the loads that quarantined and promoted each one."""
    loads = split_into_loads(Feeds.in_folder(spark, data_dir), cuts)
    store = apply_loads(
        quarantine.merge_payments, _open_store(spark, output_dir), loads
    )
    return quarantine.build_quarantine_history(
        store.read("payments"), store.read("quarantine")
    )


def affected_months_recompute(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[date] = LOAD_CUTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite only the affected months of the takings mart, and return the monthly venue totals each load changed."""
    loads = split_into_loads(Feeds.in_folder(spark, data_dir), cuts)
    return apply_loads(months.merge_mart, _open_store(spark, output_dir), loads).read(
        "month_changes"
    )


def watermark_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[date] = LOAD_CUTS,
    overlap: timedelta = watermarks.WATERMARK_OVERLAP,
    output_dir: str | None = None,
) -> DataFrame:
    """Pull reservation versions using per-operator watermarks, and count rows the overlap window reread or missed."""
    source = materialize(
        Warehouse.open(spark, data_dir, without=["operators"]).versions
    )
    store = _open_store(spark, output_dir)
    for load_no, cutoff in enumerate([*cuts, None], start=1):
        if not store.has_load(load_no):
            with store.begin(load_no) as commit:
                watermarks.pull(
                    commit,
                    (
                        source.filter(f"landed_at < TIMESTAMP_NTZ '{cutoff}'")
                        if cutoff
                        else source
                    ),
                    overlap,
                )
    return watermarks.summarize_pulls(store.read("watermarks"), source)


def snapshot_diff_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build SCD Type 2 ticket history by comparing consecutive nightly snapshots."""
    warehouse = Warehouse.open(spark, data_dir, without=["sites"])
    history = snapshots.build_scd2_from_snapshots(
        stages.tickets(warehouse.feeds["ticket_pulls"], warehouse.sites)
    )
    return write_output(history, output_dir, "ticket_history")
