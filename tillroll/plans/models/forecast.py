"""Multiplicative daily demand forecast: a venue's recent level times a weekday factor times a seasonal factor.

Most venues have too few bookings to estimate their own factors, so weekday factors are pooled across all venues and
seasonal factors by country. Only the first aggregation scans bookings; later steps run at venue-day grain.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, lit, weekday, when

from tillroll.operators.calendar import fill_days
from tillroll.sources.tables import materialize

LEVEL_HALF_LIFE_DAYS = 28
SEASON_SMOOTHING_WEEKS = 6
_WEEKS_PER_YEAR = 52

# Pseudo-count that shrinks each factor towards 1, as if this many expected bookings had shown no effect.
_FACTOR_PRIOR = 50


def compute_daily_demand(bookings: DataFrame) -> DataFrame:
    """Count non-cancelled bookings as ``actual`` per ``venue_key`` and ``day``, omitting days with none."""
    active_bookings = bookings.filter(
        "NOT is_cancelled AND activity_date_local IS NOT NULL"
    )
    return active_bookings.groupBy(
        "venue_key", col("activity_date_local").alias("day")
    ).agg(count("*").alias("actual"))


def forecast(
    demand: DataFrame, venues: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` for venues with prior demand. Later demand only fills ``actual``."""
    first_day, last_day = (
        expr(f"DATE '{day}'") for day in (start, start + timedelta(horizon_days - 1))
    )
    venue_window = Window.partitionBy("venue_key")
    series = materialize(
        fill_days(
            demand.filter(col("day") <= last_day),
            ["venue_key"],
            "day",
            col("observed_on"),
            last_day,
        )
        .withColumn("actual", expr("if(observed_on = day, actual, 0)"))
        .withColumn("seen", when(col("day") < first_day, col("actual")))
        .withColumn("mean", avg("seen").over(venue_window))
        .filter("mean IS NOT NULL")
        .join(
            venues.selectExpr("venue_key", "coalesce(country, '') AS country"),
            "venue_key",
        )
        .withColumns(
            {
                "weekday": weekday("day"),
                "week": expr(
                    f"least((dayofyear(day) - 1) div 7, {_WEEKS_PER_YEAR - 1})"
                ),
            }
        )
    )
    history = series.filter("seen IS NOT NULL")
    weekday_factors = history.groupBy("weekday").agg(
        _demand_factor(lit(1)).alias("weekday_factor")
    )
    with_factors = (
        series.join(weekday_factors, "weekday", "left")
        .join(_compute_seasonal_factors(history), ["country", "week"], "left")
        .withColumn(
            "shape", expr("coalesce(weekday_factor, 1) * coalesce(season_factor, 1)")
        )
    )
    decay_weight = when(
        col("day") < first_day,
        F.pow(0.5, datediff(first_day, "day") / LEVEL_HALF_LIFE_DAYS),
    )
    level = F.sum(decay_weight * col("seen")).over(venue_window) / F.sum(
        decay_weight * col("shape")
    ).over(venue_window)
    return (
        with_factors.withColumn("forecast", F.round(level * col("shape"), 4))
        .filter(col("day") >= first_day)
        .selectExpr("venue_key", "day AS forecast_date", "forecast", "actual")
    )


def _demand_factor(weight: Column) -> Column:
    """Return an aggregate expression for the smoothed ratio of observed bookings to those expected from venue means."""
    return (F.sum(weight * col("seen")) + _FACTOR_PRIOR) / (
        F.sum(weight * col("mean")) + _FACTOR_PRIOR
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """Compute a factor per country and week of year, smoothed over neighbouring weeks and wrapping at year end."""
    bandwidth = SEASON_SMOOTHING_WEEKS
    return (
        history.groupBy("country", "week")
        .agg(F.sum("seen").alias("seen"), F.sum("mean").alias("mean"))
        .selectExpr(
            "*", f"explode(sequence({1 - bandwidth}, {bandwidth - 1})) AS weeks_away"
        )
        .groupBy("country", expr(f"pmod(week + weeks_away, {_WEEKS_PER_YEAR}) AS week"))
        .agg(_demand_factor(1 - F.abs("weeks_away") / bandwidth).alias("season_factor"))
    )
