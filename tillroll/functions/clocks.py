"""Helpers for UTC and venue-local timestamps. Both are ``timestamp_ntz``, so the session time zone has no effect."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import col, convert_timezone, expr, lit

_AREA_LOCATION_PATTERN = r"^(?!SystemV)[A-Z]\w+(/[\w+-]+)+\z"


@cache
def _get_single_part_timezones() -> str:
    return ",".join(
        sorted({"UTC", *(name for name in available_timezones() if "/" not in name)})
    )


def valid_timezone_or_null(column: str) -> Column:
    """Return the time zone if it is an exact IANA name that Spark supports, else null. Offsets and PST are rejected."""
    is_iana_name = f"{column} RLIKE r'{_AREA_LOCATION_PATTERN}' OR find_in_set({column}, '{_get_single_part_timezones()}') > 0"
    is_supported = f"try_cast(concat('2000-01-01 00:00:00 ', {column}) AS timestamp_ltz) IS NOT NULL"
    return expr(f"if(({is_iana_name}) AND {is_supported}, {column}, NULL)")


def to_local(utc_ts: Column | str, tz_col: str = "tz") -> Column:
    """Convert a UTC timestamp to local time in each row's time zone."""
    return convert_timezone(lit("UTC"), col(tz_col), utc_ts)


def to_utc(local_ts: Column | str, tz_col: str = "tz") -> Column:
    """Convert local time to UTC. Ambiguous times use the first occurrence; times in a DST gap shift forward."""
    return convert_timezone(col(tz_col), lit("UTC"), local_ts)


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which would apply the session time zone."""
    return expr(
        f"timestampadd(HOUR, hour({ts_col}), CAST(date({ts_col}) AS timestamp_ntz))"
    )


def format_year_month(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return expr(f"left(string({date_col}), 7)")


def year_bounds(year: int) -> tuple[Column, Column]:
    """Return the first and last dates of a year."""
    return expr(f"DATE '{year}-01-01'"), expr(f"DATE '{year}-12-31'")


def in_year(date_col: str, year: int) -> Column:
    """Check whether a date falls in a year, using a range to allow Parquet predicate pushdown."""
    return col(date_col).between(*year_bounds(year))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return whole seconds from start to end. Avoids ``timestampdiff``, which would apply the session time zone."""
    return expr(f"({end_col} - {start_col}) div INTERVAL 1 SECOND")
