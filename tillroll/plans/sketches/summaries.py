"""Approximate distinct counts and quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tillroll.functions.clocks import format_year_month, seconds_between
from tillroll.operators.frames import expand_to_grains

# 2^14 registers give a standard error of 0.8%, at 16 kB per sketch at most.
HLL_LG_CONFIG_K = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

PEOPLE_GRAINS = {
    "venue_month": ("platform", "venue_key", "month"),
    "venue": ("platform", "venue_key"),
    "platform": ("platform",),
    "month": ("month",),
    "total": (),
}


def people_sketches(bookings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of people per venue and month, with an exact count of their bookings."""
    return (
        bookings.filter("person_key IS NOT NULL")
        .groupBy(
            "platform",
            "venue_key",
            format_year_month("activity_date_local").alias("month"),
        )
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg("person_key", HLL_LG_CONFIG_K).alias("people"),
        )
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate distinct people at every grain by merging the sketches, without rescanning the bookings."""
    return (
        expand_to_grains(sketches, PEOPLE_GRAINS)
        .groupBy("grain", *PEOPLE_GRAINS["venue_month"])
        .agg(
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"),
        )
    )


def estimate_lead_time_percentiles(bookings: DataFrame) -> DataFrame:
    """Estimate percentiles of lead time (seconds from booking to activity) for each venue."""
    quantiles = percentile_approx(
        "lead", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        bookings.withColumn(
            "lead", seconds_between("booked_at_utc", "activity_start_utc")
        )
        .groupBy("venue_key")
        .agg(
            count("lead").alias("bookings"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
        .filter("bookings > 0")
    )
