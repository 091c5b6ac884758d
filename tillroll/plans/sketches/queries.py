"""Jobs that compute approximate metrics over one year's bookings at non-test venues, including cancelled bookings."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.reports.scope import REPORT_YEAR, filter_bookings_by_year
from tillroll.plans.sketches import summaries
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.tables import write_output


def approx_people_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    output_dir: str | None = None
) -> DataFrame:
    """Store a mergeable sketch of people per venue and month, and estimate distinct people at every coarser grain."""
    warehouse = Warehouse.open(spark, data_dir)
    sketches = summaries.people_sketches(
        filter_bookings_by_year(warehouse.fct_booking, warehouse.venues, year)
    )
    return summaries.estimate_distinct_people(
        write_output(sketches, output_dir, "people_sketches")
    )


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile booking lead times for each venue."""
    warehouse = Warehouse.open(spark, data_dir)
    return summaries.estimate_lead_time_percentiles(
        filter_bookings_by_year(warehouse.bookings, warehouse.venues, year)
    )
