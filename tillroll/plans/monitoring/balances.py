"""Monitor quarantined and unattributed payments, and reconcile settlements against site totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    to_date,
)

from tillroll.functions.money import round_amount_or_zero
from tillroll.operators.ranges import sum_within_ranges
from tillroll.plans.staging.stages import typed


def compute_daily_backlog(ledger: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Summarize the payments whose booking had not yet landed at the end of each UTC day.

    Payments are pre-aggregated into cohorts by landing date, so the number of exploded rows is bounded by the date
    range rather than the size of the ledger.
    """
    last_day = ledger.select(to_date(F.max("landed_at"))).scalar()
    backlog_intervals = (
        ledger.join(arrivals, "booking_key", "left")
        .withColumn("since", to_date("landed_at"))
        .withColumn("through", least(date_sub("booking_landed_at", 1), last_day))
        .filter("since <= through")
        .groupBy("platform", "currency", "since", "through")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    cohort_window = Window.partitionBy("platform", "currency", "since").orderBy(
        desc("through")
    )
    backlog_columns = {
        "payments": F.sum("payments").over(cohort_window),
        "amount": F.sum("amount").over(cohort_window),
        "unchanged_since": coalesce(
            date_add(lead("through").over(cohort_window), 1), "since"
        ),
    }
    return (
        backlog_intervals.withColumns(backlog_columns)
        .withColumn("backlog_date", explode(sequence("unchanged_since", "through")))
        .groupBy("backlog_date", "platform", "currency")
        .agg(
            F.sum("payments").alias("payments"),
            expr("sum(if(since = backlog_date, payments, 0)) AS new_payments"),
            round_amount_or_zero(F.sum("amount")).alias("amount"),
            datediff("backlog_date", F.min("since")).alias("oldest_days"),
        )
    )


def reconcile_till_batches(
    raw_batches: DataFrame, settlements: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Compare declared till batch totals with the settlements they cover, per site and closing date."""
    batches = typed(raw_batches, "settlement_batches")
    batch_totals = sum_within_ranges(
        batches,
        settlements.withColumn("settlement_rows", lit(1)),
        keys=["site_no"],
        bounds=("first_settle_no", "last_settle_no"),
        position="settle_no",
        values=["amount", "settlement_rows"],
        census=census,
    )
    return (
        batch_totals.groupBy("site_no", to_date("closed_local").alias("business_date"))
        .agg(
            count("*").alias("batches"),
            expr(
                "count_if(declared_value IS DISTINCT FROM amount) AS mismatched_batches"
            ),
            F.sum("settlement_rows").alias("settlement_rows"),
            round_amount_or_zero(F.sum("declared_value")).alias("declared_total"),
            round_amount_or_zero(F.sum("amount")).alias("loaded_total"),
        )
        .selectExpr("*", "loaded_total - declared_total AS difference")
    )


def money_destinations(
    ledger: DataFrame, bookings: DataFrame, venues: DataFrame
) -> DataFrame:
    """Break down ledger amounts by platform, currency and destination. The destinations sum to the ledger total.

    Reports include only real venues. Venues with a null ``is_test`` are also excluded, so they get their own category.
    """
    destination = expr("""CASE WHEN venue_key IS NULL THEN 'quarantine'
                WHEN is_listed IS NULL THEN 'unlisted venue'
                WHEN NOT is_test THEN 'real venue'
                WHEN is_test THEN 'test venue'
                ELSE 'unflagged venue' END""")
    return (
        ledger.join(bookings.select("booking_key", "venue_key"), "booking_key", "left")
        .join(
            venues.selectExpr("venue_key", "true AS is_listed", "is_test"),
            "venue_key",
            "left",
        )
        .groupBy("platform", "currency", destination.alias("destination"))
        .agg(
            count("*").alias("payments"),
            round_amount_or_zero(F.sum("amount")).alias("amount"),
        )
    )
