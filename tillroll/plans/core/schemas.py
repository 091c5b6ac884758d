"""Schemas of the analyst-facing core tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

# Reports cover one year, so tables with an activity date are partitioned by year.
YEAR_PARTITION = "activity_year"

CORE_TABLES = {
    "dim_venue": """venue_key string, platform string, source_venue_id string, venue_name string, vertical string,
        country string, currency string, tz string, is_test boolean""",
    "dim_customer": """customer_key string, platform string, venue_key string, source_customer_id string,
        email string, first_name string, last_name string, registered_at_utc timestamp_ntz, person_key string""",
    "dim_person": "person_key string, email string, match_method string, customer_records bigint, platforms bigint",
    "dim_fx_daily": """rate_date date, currency string, usd_per_unit decimal(18,6), published_on date,
        is_carried_forward boolean""",
    "fct_booking": """booking_key string, platform string, venue_key string, customer_key string,
        source_booking_id string, product string, party_size int, price_gross decimal(13,2), currency string,
        booked_at_utc timestamp_ntz, booked_at_local timestamp_ntz, activity_start_utc timestamp_ntz,
        activity_start_local timestamp_ntz, is_cancelled boolean, cancelled_at_utc timestamp_ntz,
        cancelled_at_local timestamp_ntz, version_count bigint, person_key string, activity_date_local date,
        lead_time_days bigint""",
    "fct_booking_version": """booking_key string, version_no bigint, valid_from_utc timestamp_ntz,
        valid_to_utc timestamp_ntz, is_current boolean, is_cancelled boolean, party_size int,
        price_gross decimal(13,2), currency string, is_inferred boolean, landed_at timestamp_ntz""",
    "fct_payment": """payment_key string, booking_key string, venue_key string, platform string,
        source_payment_id string, payment_type string, amount decimal(12,2), currency string, method string,
        memo string, paid_at_utc timestamp_ntz, paid_at_local timestamp_ntz, landed_at timestamp_ntz""",
    "mart_booking_takings": """booking_key string, platform string, venue_key string, venue_name string,
        is_test boolean, activity_date_local date, is_cancelled boolean, currency string, collected decimal(18,2),
        refunded decimal(18,2), net_takings decimal(18,2), fx_rate decimal(18,6), net_takings_usd decimal(37,8)""",
    "orphan_payments": """payment_key string, booking_key string, platform string, source_payment_id string,
        source_booking_id string, payment_type string, amount decimal(12,2), currency string, method string,
        memo string, paid_at_utc timestamp_ntz, landed_at timestamp_ntz, reason string""",
}


def get_table_columns(table_name: str) -> list[str]:
    """Return a core table's column names in schema order."""
    return CORE_TABLES[table_name].split()[::2]


def select_table_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Select a core table's columns in schema order."""
    return df.selectExpr(*get_table_columns(table_name))


def prepare_for_storage(df: DataFrame) -> tuple[DataFrame, str | None]:
    """Return the DataFrame to write and its partition column (None if the table is unpartitioned)."""
    if "activity_date_local" not in df.columns:
        return df, None
    return df.withColumn(YEAR_PARTITION, year("activity_date_local")), YEAR_PARTITION
