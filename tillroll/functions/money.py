"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, when

# Decimal places for currencies whose minor unit is not one hundredth.
CURRENCY_EXPONENTS = {"ISK": 0, "JPY": 0, "KRW": 0, "BHD": 3, "JOD": 3, "KWD": 3}
DEFAULT_EXPONENT = 2


def get_currency_exponent(currency_col: str) -> Column:
    """Return the number of decimal places for a currency, or null if the currency is null."""
    exponent = when(isnull(currency_col), None)
    for code, decimals in CURRENCY_EXPONENTS.items():
        exponent = exponent.when(col(currency_col) == code, decimals)
    return exponent.otherwise(DEFAULT_EXPONENT)


def to_major_units(minor_units: Column, exponent_col: str) -> Column:
    """Convert minor units to major units exactly, for currency exponents from 0 to 3."""
    return (minor_units * expr(f"CAST(pow(10, -{exponent_col}) AS decimal(4,3))")).cast(
        "decimal(22,3)"
    )


def convert_currency(amount_col: str, rate_col: str) -> Column:
    """Multiply an amount by an exchange rate, preserving all eight decimal places.

    Spark reduces the scale of a product whose precision could exceed 38, so the amount is downcast first.
    """
    return expr(f"CAST({amount_col} AS decimal(18,2)) * {rate_col}")


def round_amount(amount: Column) -> Column:
    """Round an amount to two decimal places for reporting, with ties rounded away from zero."""
    return amount.cast("decimal(38,2)")


def round_amount_or_zero(amount: Column) -> Column:
    """Apply :func:`round_amount`, replacing null (such as an empty sum) with zero."""
    return coalesce(round_amount(amount), expr("CAST(0 AS decimal(38,2))"))


def collected(amount_col: str) -> Column:
    """Sum the payments collected from guests."""
    return expr(f"sum(CASE payment_type WHEN 'collection' THEN {amount_col} END)")


def refunded(amount_col: str) -> Column:
    """Sum the refunds issued to guests, as a positive amount."""
    return expr(f"sum(CASE payment_type WHEN 'refund' THEN -{amount_col} END)")
