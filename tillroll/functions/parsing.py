"""Parse numbers, dates and timestamps from the string columns of extracts."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    when,
)


class ColumnKind(Enum):
    """Logical type of a string column."""

    WHOLE = "a whole number"
    LONG = "a 64-bit whole number"
    MONEY = "an amount of money"
    RATE = "an exchange rate"
    DATE = "a date"
    LOCAL = "a wall-clock time"
    UTC = "a UTC time"


_NUMBER_TYPES = {
    ColumnKind.WHOLE: "int",
    ColumnKind.LONG: "bigint",
    ColumnKind.MONEY: "decimal(12,2)",
    ColumnKind.RATE: "decimal(18,6)",
}


def parse(column: str, kind: ColumnKind) -> Column:
    """Parse a string column as ``kind``, returning null for malformed or out-of-range values."""
    quoted_col = f"`{column}`"
    if kind in _NUMBER_TYPES:
        return expr(f"try_cast({quoted_col} AS {_NUMBER_TYPES[kind]})")
    # Spark's casts also accept partial values such as '2025' or '09:30', so check the separators first.
    has_date = f"instr(trim({quoted_col}), '-') = 5"
    if kind is ColumnKind.DATE:
        return expr(
            f"CASE WHEN {has_date} AND length(trim({quoted_col})) = 10 THEN try_cast({quoted_col} AS date) END"
        )
    parsed_ts = f"try_cast({quoted_col} AS timestamp_ntz)"
    if kind is ColumnKind.UTC:
        # Casting to timestamp_ntz drops any offset. Epoch microseconds apply it regardless of the session time zone.
        epoch_micros = f"unix_micros(try_cast({quoted_col} AS timestamp_ltz))"
        utc_ts = (
            f"timestampadd(MICROSECOND, {epoch_micros}, TIMESTAMP_NTZ '1970-01-01')"
        )
        parsed_ts = f"if(endswith({quoted_col}, 'Z') OR {quoted_col} NOT RLIKE ':.*[+-]', {parsed_ts}, {utc_ts})"
    return expr(
        f"CASE WHEN {has_date} AND instr(trim({quoted_col}), ':') = 14 THEN {parsed_ts} END"
    )


def is_unparseable(column: str, kind: ColumnKind) -> Column:
    """Check whether a value is non-null and cannot be parsed as ``kind``."""
    return isnotnull(column) & isnull(parse(column, kind))


def require_parseable(column: str, kind: ColumnKind) -> Column:
    """Return a filter that keeps every row but fails the job on an unparseable value, even if the column is unused."""
    error_message = format_string(
        f"Unreadable {column}: '%s' is not {kind.value}", column
    )
    return when(is_unparseable(column, kind), raise_error(error_message)).otherwise(
        True
    )
