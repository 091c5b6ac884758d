"""Takings aggregated by month, day and payment pattern. Sums are exact and rounded once, at the end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    expr,
    lag,
    lit,
    to_date,
    when,
)

from tillroll.functions import money
from tillroll.functions.clocks import in_year, format_year_month, year_bounds
from tillroll.functions.parsing import ColumnKind, parse
from tillroll.operators.calendar import fill_days
from tillroll.operators.dedup import fingerprint
from tillroll.operators.frames import expand_to_grains, allow_skew_join_split, union_all
from tillroll.plans.core.dimensions import union_platforms
from tillroll.plans.core.rates import with_fx_rate
from tillroll.plans.reports.scope import filter_takings_by_year
from tillroll.sources.feeds import FEEDS
from tillroll.sources.tables import create_literal_df

ROLLUP_GRAINS = {
    "venue_month": ("platform", "venue_name", "month"),
    "venue": ("platform", "venue_name"),
    "platform_month": ("platform", "month"),
    "platform": ("platform",),
    "month": ("month",),
    "total": (),
}
TRAILING_DAYS = (7, 28)


def venue_sort_order() -> list[Column]:
    """Return the sort order for venues in reports."""
    return [asc("platform"), asc_nulls_last("venue_name")]


def aggregate_by_month(mart: DataFrame, year: int) -> DataFrame:
    """Aggregate bookings and net USD takings by venue name and activity month. Same-named venues on a platform are merged."""
    return (
        filter_takings_by_year(mart, year)
        .groupBy(
            "venue_name",
            "platform",
            format_year_month("activity_date_local").alias("month"),
        )
        .agg(
            count("*").alias("bookings"),
            money.round_amount(F.sum("net_takings_usd")).alias("net_takings_usd"),
        )
    )


def pivot_by_month(monthly: DataFrame, year: int) -> DataFrame:
    """Pivot the monthly report to one ``yyyy-MM`` column per month of the year. Months without takings are null."""
    months = [f"{year}-{month:02}" for month in range(1, 13)]
    month_columns = (
        expr(f"max(if(month = '{month}', net_takings_usd, NULL)) AS `{month}`")
        for month in months
    )
    return monthly.groupBy("venue_name", "platform").agg(*month_columns)


def with_subtotals(monthly: DataFrame) -> DataFrame:
    """Add subtotals to the monthly report. They sum the rounded values, so they match the displayed rows."""
    grand_total = create_literal_df(monthly.sparkSession, [("total",)], "grain string")
    return (
        union_all([expand_to_grains(monthly, ROLLUP_GRAINS), grand_total])
        .groupBy("grain", *ROLLUP_GRAINS["venue_month"])
        .agg(F.sum("net_takings_usd").alias("net_takings_usd"))
    )


def compute_daily_rolling_totals(mart: DataFrame, year: int) -> DataFrame:
    """Compute daily, trailing and year-to-date USD totals for every day of the year, per venue with a booking that year."""
    year_start, year_end = year_bounds(year)
    lookback_start = date_sub(year_start, max(TRAILING_DAYS) - 1)
    daily = (
        mart.filter("NOT is_test")
        .filter(col("activity_date_local").between(lookback_start, year_end))
        .groupBy("venue_key", col("activity_date_local").alias("activity_date"))
        .agg(count("*").alias("bookings"), F.sum("net_takings_usd").alias("usd"))
    )
    series = fill_days(
        daily, ["venue_key"], "activity_date", lookback_start, year_end
    ).withColumns(
        {
            name: expr(f"if(observed_on = activity_date, {name}, 0)")
            for name in ("bookings", "usd")
        }
    )
    venue_window = Window.partitionBy("venue_key").orderBy("activity_date")
    in_report_year = in_year("activity_date", year)
    totals = {
        "usd_day": col("usd"),
        **{
            f"usd_{days}d": col("so_far") - lag("so_far", days, 0).over(venue_window)
            for days in TRAILING_DAYS
        },
        "usd_ytd": F.sum(when(in_report_year, col("usd"))).over(venue_window),
    }
    is_reported = in_report_year & bool_or(in_year("observed_on", year)).over(
        Window.partitionBy("venue_key")
    )
    # A trailing total is the difference of two running totals. One spare digit of precision keeps the subtraction exact.
    return (
        series.withColumn(
            "so_far",
            coalesce(F.sum("usd").over(venue_window), lit(0)).cast("decimal(37,8)"),
        )
        .withColumns({"is_reported": is_reported, **totals})
        .filter("is_reported")
        .withColumns({name: money.round_amount_or_zero(col(name)) for name in totals})
        .select("venue_key", "activity_date", "bookings", *totals)
    )


def aggregate_cash_by_method(
    matched_payments: DataFrame, rates: DataFrame, year: int
) -> DataFrame:
    """Aggregate USD amounts by local payment month and method, using the FX rate on the payment date.

    Payments are summed by day before conversion. A wider UTC date filter is applied first, which Spark can push below
    the join to bookings. The exact year filter is then applied to the monthly totals.
    """
    daily = (
        matched_payments.filter(
            f"NOT is_test AND date(paid_at_utc) BETWEEN '{year - 1}-12-31' AND '{year + 1}-01-01'"
        )
        .groupBy(
            "venue_key",
            to_date("paid_at_local").alias("paid_on"),
            "currency",
            "method",
            "payment_type",
        )
        .agg(
            count("*").alias("payments"),
            count("amount").alias("valued"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        with_fx_rate(daily, rates, "paid_on")
        .withColumn("usd", money.convert_currency("amount", "fx_rate"))
        .groupBy("venue_key", format_year_month("paid_on").alias("month"), "method")
        .agg(
            F.sum("payments").alias("payments"),
            expr("sum(payments - if(fx_rate IS NULL, 0, valued)) AS unconverted"),
            money.round_amount_or_zero(money.collected("usd")).alias("collected_usd"),
            money.round_amount_or_zero(money.refunded("usd")).alias("refunded_usd"),
            money.round_amount_or_zero(F.sum("usd")).alias("net_usd"),
            bool_and(in_year("paid_on", year)).alias("is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def compute_month_end_prepayments(matched_payments: DataFrame, year: int) -> DataFrame:
    """Compute the prepaid balance for future activities at each month end, in the payment currency."""

    def month_index_sql(date_column: str) -> str:
        return f"(year({date_column}) - {year}) * 12 + month({date_column})"

    prepaid_period = {
        "held_from": expr(f"greatest({month_index_sql('paid_at_local')}, 1)"),
        "held_through": expr(
            f"least({month_index_sql('activity_date_local')} - 1, 12)"
        ),
    }
    return (
        allow_skew_join_split(matched_payments, "booking_key")
        .filter(
            "NOT is_test AND paid_at_local IS NOT NULL AND activity_date_local IS NOT NULL"
        )
        .withColumns(prepaid_period)
        .selectExpr(
            "*",
            "explode(if(held_from <= held_through, sequence(held_from, held_through), NULL)) AS month",
        )
        .groupBy(
            "venue_key",
            "currency",
            expr(f"last_day(make_date({year}, month, 1)) AS month_end"),
        )
        .agg(
            count_distinct("booking_key").alias("bookings"),
            money.round_amount_or_zero(F.sum("amount")).alias("prepaid"),
        )
    )


def summarize_payment_patterns(usd_takings: DataFrame) -> DataFrame:
    """Aggregate bookings at non-test venues by the reason their payments do or don't match the price."""
    pattern = expr("""CASE WHEN is_cancelled IS NULL THEN 'unknown status'
                WHEN refunded > collected THEN 'over-refunded'
                WHEN collected = 0 THEN 'unpaid'
                WHEN is_cancelled AND refunded = 0 THEN 'deposit kept'
                WHEN is_cancelled AND refunded < collected THEN 'fee kept'
                WHEN is_cancelled THEN 'fully refunded'
                WHEN refunded <> 0 THEN 'goodwill refund'
                WHEN net_takings = price_gross THEN 'paid in full'
                ELSE 'mismatch' END""")
    return (
        usd_takings.filter("NOT is_test")
        .groupBy("platform", pattern.alias("pattern"))
        .agg(
            count("*").alias("bookings"),
            expr("count_if(collections > 1) AS split_bookings"),
            money.round_amount(F.sum("net_takings_usd")).alias("net_takings_usd"),
        )
    )


def summarize_month_boundary_shifts(usd_takings: DataFrame) -> DataFrame:
    """Aggregate bookings and USD takings whose local activity month differs from the UTC month."""
    return (
        usd_takings.filter(
            "NOT is_test AND month(activity_start_utc) <> month(activity_start_local)"
        )
        .groupBy(
            "venue_key",
            format_year_month("activity_start_local").alias("local_month"),
            format_year_month("activity_start_utc").alias("utc_month"),
        )
        .agg(
            count("*").alias("bookings"),
            money.round_amount_or_zero(F.sum("net_takings_usd")).alias(
                "net_takings_usd"
            ),
        )
    )


def aggregate_by_delivery(
    movements: DataFrame,
    raw_settlements: DataFrame,
    bookings: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Aggregate the takings of the given bookings by payment delivery, venue and activity month.

    A resent settlement and its count of dropped duplicates are attributed to its first delivery.
    """
    feed = FEEDS["settlements"]
    settlements = (
        raw_settlements.groupBy(
            *feed.ids,
            parse("settle_value", ColumnKind.MONEY).alias("amount"),
            fingerprint(feed.content),
        )
        .agg(F.min("landed_at").alias("landed_at"), (count("*") - 1).alias("copies"))
        .withColumn("tbl", lit("settlements"))
    )
    tagged_movements = movements.selectExpr(
        "*", "0L AS copies", "'money_movements' AS tbl"
    )  # Movements are never resent.
    payments = union_platforms(tagged_movements, settlements, "booking_key")
    amount_usd = money.convert_currency("amount", "fx_rate")
    return (
        payments.select("booking_key", "tbl", "landed_at", "amount", "copies")
        .join(with_fx_rate(bookings, rates, "activity_date_local"), "booking_key")
        .withColumn("month", format_year_month("activity_date_local"))
        .groupBy("venue_key", "venue_name", "platform", "month", "tbl", "landed_at")
        .agg(
            count("*").alias("payments"),
            F.sum("copies").alias("copies_dropped"),
            count_if(amount_usd.isNull()).alias("unconverted"),
            coalesce(F.sum(amount_usd), lit(0))
            .cast("decimal(38,8)")
            .alias("net_takings_usd"),
        )
    )
