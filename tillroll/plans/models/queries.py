"""Machine learning jobs on booking and customer data. Results are deterministic for the same input."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.core.bookings import with_person_key
from tillroll.plans.models import cancellation, forecast, linkage, segments
from tillroll.plans.reports.scope import (
    REPORT_YEAR,
    exclude_test_venues,
    filter_takings_by_year,
)
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.tables import materialize, resolve_output_folder, write_output


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2025, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a cancellation model on bookings before ``train_before``, then reload it to score the rest."""
    warehouse = Warehouse.open(spark, data_dir)
    model_path = f"{resolve_output_folder(spark, output_dir)}/cancellation_model"
    output_columns = ("booking_key", "venue_key", "activity_date_local", "is_cancelled")
    bookings = materialize(
        exclude_test_venues(warehouse.bookings, warehouse.venues)
        .filter("is_cancelled IS NOT NULL")
        .select(*output_columns, "platform", "party_size", "lead_time_days")
    )
    cancellation.train(
        bookings.filter(f"activity_date_local < DATE '{train_before}'")
    ).write().overwrite().save(model_path)
    holdout = bookings.filter(f"activity_date_local >= DATE '{train_before}'")
    return cancellation.score(PipelineModel.load(model_path), holdout).select(
        *output_columns, "cancel_probability"
    )


def venue_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast daily live bookings per non-test venue from the history before ``start``, alongside the actuals."""
    warehouse = Warehouse.open(spark, data_dir)
    demand = forecast.compute_daily_demand(
        exclude_test_venues(warehouse.bookings, warehouse.venues)
    )
    return forecast.forecast(demand, warehouse.venues, start, days)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_YEAR,
    count: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Segment a year's customers by recency, frequency and monetary value (RFM), and write the segment centroids."""
    warehouse = Warehouse.open(spark, data_dir)
    takings = with_person_key(
        filter_takings_by_year(warehouse.dollar_takings, year), warehouse.dim_customer
    )
    rfm = materialize(segments.compute_rfm(takings, as_of=date(year + 1, 1, 1)))
    segmented = segments.assign_segments(segments.standardize_features(rfm), count)
    write_output(segments.compute_centroids(segmented), output_dir, "segment_centres")
    return segmented.drop(*segments.FEATURES)


def learned_customer_linkage(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.8,
    most_surnames: int = linkage.MAX_SURNAMES,
    most_bearers: int = linkage.MAX_BLOCK_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Propose links from records without an email to known people, using a model trained on records with an email."""
    warehouse = Warehouse.open(spark, data_dir)
    records = materialize(
        linkage.build_customer_profiles(
            warehouse.dim_customer, warehouse.bookings, warehouse.venues
        )
    )
    name_variants = materialize(linkage.find_name_variants(records))
    links = linkage.build_candidate_links(
        records, name_variants, most_surnames, most_bearers
    )
    return write_output(
        linkage.link_records(records, name_variants, links, threshold),
        output_dir,
        "proposed_links",
    )
