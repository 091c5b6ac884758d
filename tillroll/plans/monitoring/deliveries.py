"""Feed freshness, volume and lag metrics. Rows are aggregated per venue first; later steps use only the aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    isnull,
    lit,
    to_date,
    when,
)

from tillroll.functions.clocks import seconds_between
from tillroll.operators.frames import union_all
from tillroll.sources.feeds import FEEDS, VENUE_FEEDS, Feeds

FRESHNESS_THRESHOLD_HOURS = 168
LAG_THRESHOLD_HOURS = (24, 72, 168)
BASELINE_WEEKS = 4
ANOMALY_FACTOR = 3
MIN_SPIKE_ROWS = 10
MIN_BASELINE_FOR_DROP = 5


def get_landing_times(feeds: Feeds, feed_names: Sequence[str]) -> DataFrame:
    """Return ``tbl``, ``venue_no`` and ``landed_at`` for every row of the given feeds."""
    return union_all(
        feeds[name].selectExpr(
            f"'{name}' AS tbl", f"{FEEDS[name].venue_id} AS venue_no", "landed_at"
        )
        for name in feed_names
    )


def get_expected_sources(feeds: Feeds, feed_names: Sequence[str]) -> DataFrame:
    """Return ``tbl`` and ``venue_no`` for each listed venue and each given feed that its platform delivers."""

    def get_platform_sources(venue_feed: str) -> DataFrame:
        tables = [
            name
            for name in feed_names
            if FEEDS[name].platform == FEEDS[venue_feed].platform
        ]
        return (
            feeds[venue_feed]
            .select(explode(lit(tables)), FEEDS[venue_feed].venue_id)
            .toDF("tbl", "venue_no")
        )

    return union_all(map(get_platform_sources, VENUE_FEEDS))


def compute_freshness(
    landing_times: DataFrame,
    expected_sources: DataFrame,
    threshold_hours: int = FRESHNESS_THRESHOLD_HOURS,
) -> DataFrame:
    """Compute the hours since each source last landed, relative to the latest landing overall for reproducibility."""
    status = when(isnull("silent_hours"), "never").when(
        col("silent_hours") >= threshold_hours, "quiet"
    )
    return (
        union_all(
            [
                landing_times.withColumn("is_listed", lit(False)),
                expected_sources.withColumn("is_listed", lit(True)),
            ]
        )
        .groupBy("tbl", "venue_no")
        .agg(
            bool_or("is_listed").alias("is_listed"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn(
            "silent_hours",
            expr("(max(last_landed_at) OVER () - last_landed_at) div INTERVAL 1 HOUR"),
        )
        .withColumn("status", status.otherwise("fresh"))
    )


def detect_volume_anomalies(landing_times: DataFrame) -> DataFrame:
    """Compare each source's daily row count with its mean for the same weekday in the preceding weeks.

    Each daily count is exploded onto the later dates whose baseline includes it, which also surfaces days with no rows.
    """
    last_day = landing_times.select(to_date(F.max("landed_at"))).scalar()
    daily_counts = (
        landing_times.groupBy("tbl", "venue_no", to_date("landed_at").alias("day"))
        .count()
        .withColumn(
            "first_day", F.min("day").over(Window.partitionBy("tbl", "venue_no"))
        )
    )
    status = expr(
        f"""CASE WHEN n >= {MIN_SPIKE_ROWS} AND n > {ANOMALY_FACTOR} * usual THEN 'spike'
                 WHEN usual >= {MIN_BASELINE_FOR_DROP} AND usual > {ANOMALY_FACTOR} * n THEN 'drop'
                 ELSE 'normal' END"""
    )
    return (
        daily_counts.selectExpr("*", f"explode(sequence(0, {BASELINE_WEEKS})) AS weeks")
        .withColumn("load_date", expr("date_add(day, 7 * weeks)"))
        .filter(
            col("load_date").between(
                date_add("first_day", 7 * BASELINE_WEEKS), last_day
            )
        )
        .groupBy("tbl", "venue_no", "load_date")
        .agg(
            expr("sum(if(weeks = 0, count, 0)) AS n"),
            expr(f"sum(if(weeks > 0, count, 0)) / {BASELINE_WEEKS} AS usual"),
        )
        .withColumn("status", status)
    )


def compute_landing_lag(
    events: DataFrame, threshold_hours: Sequence[int] = LAG_THRESHOLD_HOURS
) -> DataFrame:
    """Per source, count rows whose landing lag from ``happened_at`` exceeds each threshold, and find the maximum lag."""
    lag = col("lag_seconds")
    return (
        events.withColumn("lag_seconds", seconds_between("happened_at", "landed_at"))
        .groupBy("tbl", "venue_no")
        .agg(
            count("*").alias("n"),
            count_if(lag.isNull()).alias("untimed_rows"),
            count_if(lag < 0).alias("early_rows"),
            *(
                count_if(lag > 3600 * hours).alias(f"over_{hours}h_rows")
                for hours in threshold_hours
            ),
            F.max(lag).alias("longest_lag_seconds"),
        )
    )
