"""Venue, customer, person, date and product dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower

from tillroll.functions.clocks import format_year_month
from tillroll.functions.keys import pack_keys, person_key, unpack_keys, with_keys
from tillroll.operators.calendar import fill_days
from tillroll.operators.frames import union_all
from tillroll.plans.core.schemas import get_table_columns, select_table_columns
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.feeds import get_lineage_columns


def union_platforms(
    reservation_df: DataFrame, ticket_df: DataFrame, *id_cols: str
) -> DataFrame:
    """Union both platforms' rows, building ``id_cols`` from each platform's key templates."""
    return union_all(
        [
            with_keys(reservation_df, RESERVATION_PLATFORM, *id_cols),
            with_keys(ticket_df, TICKET_PLATFORM, *id_cols),
        ]
    )


def lineage_range_aggs(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a group's first and last arrival time and load number."""
    agg_funcs = {"first": "min", "last": "max"}
    return [
        expr(f"{func}({name}) AS {prefix}_{name}")
        for name in get_lineage_columns(df)
        for prefix, func in agg_funcs.items()
    ]


def count_platforms(condition: str = "true") -> Column:
    """Return an aggregate counting the platforms that match ``condition``, without a distinct count's extra shuffle."""
    platforms = (RESERVATION_PLATFORM, TICKET_PLATFORM)
    indicators = (
        f"least(count_if(platform = '{name}' AND {condition}), 1)" for name in platforms
    )
    return expr(" + ".join(indicators))


def venues(operators: DataFrame, sites: DataFrame) -> DataFrame:
    """Build the venue dimension from operators and sites. Test venues are flagged, not removed."""
    return select_table_columns(
        "dim_venue", union_platforms(operators, sites, "venue_key", "source_venue_id")
    )


def get_venue_join_keys(df: DataFrame) -> list[str]:
    """Return the venue join keys, preferring the source ID when available to avoid hashing every row."""
    return [
        "platform",
        "source_venue_id" if "source_venue_id" in df.columns else "venue_key",
    ]


def join_venues(df: DataFrame, venues_df: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to venues, adding ``venue_key`` and the given venue columns."""
    join_keys = get_venue_join_keys(df)
    venue_cols = [name for name in ("venue_key", *columns) if name not in join_keys]
    return df.drop(*venue_cols).join(
        venues_df.select(*join_keys, *venue_cols), join_keys
    )


def customers(patrons: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the customer dimension. ``person_key`` is a hash of the email, so no shuffle is needed."""
    records = union_platforms(
        patrons, profiles, "customer_key", "venue_key", "source_customer_id"
    )
    return records.withColumn("person_key", person_key()).selectExpr(
        *get_table_columns("dim_customer"), *get_lineage_columns(records)
    )


def people(customer_records: DataFrame) -> DataFrame:
    """Return one row per person with their match method, customer record count and platform count."""
    person_stats = (
        pack_keys(customer_records, "person_key")
        .groupBy("person_key", "email")
        .agg(
            expr("if(email IS NULL, 'unmatched', 'email') AS match_method"),
            count("*").alias("customer_records"),
            count_platforms().alias("platforms"),
            *lineage_range_aggs(customer_records),
        )
    )
    return unpack_keys(person_stats, "person_key")


def dates(bookings: DataFrame, published_rates: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last activity date, with calendar attributes and booking counts."""
    daily_counts = (
        bookings.groupBy(col("activity_date_local").alias("calendar_date"))
        .count()
        .dropna()
    )
    observed_on = col("observed_on")
    rate_days = published_rates.selectExpr(
        "rate_date AS calendar_date", "true AS is_rate_day"
    ).distinct()
    return (
        fill_days(
            daily_counts, [], "calendar_date", first=observed_on, last=observed_on
        )
        .join(rate_days, "calendar_date", "left")
        .withColumn("month", format_year_month("calendar_date"))
        .selectExpr(
            "calendar_date",
            "year(calendar_date) AS calendar_year",
            "quarter(calendar_date) AS calendar_quarter",
            "month",
            "extract(YEAROFWEEK FROM calendar_date) AS iso_year",
            "weekofyear(calendar_date) AS iso_week",
            "weekday(calendar_date) + 1 AS iso_weekday",
            "weekday(calendar_date) >= 5 AS is_weekend",
            "coalesce(is_rate_day, false) AS is_rate_day",
            "if(observed_on = calendar_date, count, 0) AS bookings",
        )
    )


def build_product_dimension(bookings: DataFrame) -> DataFrame:
    """Deduplicate each venue's products case-insensitively, using the most frequent spelling as the product name."""
    spellings = bookings.groupBy("venue_key", "product").agg(
        count("*").alias("uses"),
        F.min("activity_date_local").alias("first"),
        F.max("activity_date_local").alias("last"),
    )
    return (
        spellings.filter("product <> ''")
        .groupBy("venue_key", lower("product").alias("product_code"))
        .agg(
            expr("min_by(product, struct(-uses, product)) AS product_name"),
            F.sum("uses").alias("bookings"),
            count("*").alias("spellings"),
            F.min("first").alias("first_activity_date"),
            F.max("last").alias("last_activity_date"),
        )
        .selectExpr(
            "md5(concat(venue_key, '|product|', product_code)) AS product_key", "*"
        )
    )
