"""Measure the exposure of takings to missing, stale or restated exchange rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from tillroll.functions.clocks import format_year_month
from tillroll.functions.money import (
    convert_currency,
    round_amount,
    round_amount_or_zero,
)
from tillroll.plans.core.rates import with_fx_rate
from tillroll.plans.quality.checks import STALE_AFTER_DAYS


def compute_gap_exposure(
    daily_rates: DataFrame, takings: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return each gap of consecutive days without a published rate, with its booking count and net takings.

    All days in a gap are forward-filled from the same published rate, so ``published_on`` identifies the gap.
    """
    exposure = takings.groupBy(
        "currency", col("activity_date_local").alias("rate_date")
    ).agg(count("*").alias("bookings"), F.sum("net_takings").alias("net_takings"))
    gap_days = count("*").cast("int")
    status = (
        when(isnull("published_on"), "missing")
        .when(gap_days > stale_after_days, "stale")
        .otherwise("carried")
    )
    return (
        daily_rates.filter("is_carried_forward IS NOT FALSE")
        .join(exposure, ["currency", "rate_date"], "left")
        .groupBy("currency", "published_on")
        .agg(
            F.min("rate_date").alias("gap_start"),
            F.max("rate_date").alias("gap_end"),
            gap_days.alias("gap_days"),
            status.alias("status"),
            expr("coalesce(sum(bookings), 0) AS bookings"),
            round_amount_or_zero(F.sum("net_takings")).alias("net_takings"),
        )
        .drop("published_on")
    )


def compute_restatement_impact(mart: DataFrame, original_rates: DataFrame) -> DataFrame:
    """Compare USD takings at the originally published and current rates for each affected venue and month."""
    return (
        with_fx_rate(mart, original_rates, "activity_date_local", name="original_rate")
        .groupBy("venue_key", format_year_month("activity_date_local").alias("month"))
        .agg(
            expr("count_if(original_rate <> fx_rate) AS affected_bookings"),
            round_amount(F.sum(convert_currency("net_takings", "original_rate"))).alias(
                "usd_original"
            ),
            round_amount(F.sum("net_takings_usd")).alias("usd_restated"),
        )
        .filter("affected_bookings > 0")
        .selectExpr("*", "usd_restated - usd_original AS usd_change")
    )
