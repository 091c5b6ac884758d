"""Daily USD exchange rates for every currency, and rate lookups for currency conversion."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tillroll.operators.calendar import fill_days
from tillroll.plans.staging.stages import REPORTING_CURRENCY

_BYTES_PER_DAILY_RATE = 32


@dataclass(frozen=True)
class RateCalendar:
    """The date range and number of currencies covered by the published rates."""

    first: date | None
    last: date | None
    currencies: int

    @classmethod
    def of(cls, published_rates: DataFrame) -> "RateCalendar":
        """Compute the date range and currency count of staged rates. Both dates are None if the input is empty."""
        return cls(
            *published_rates.selectExpr(
                "min(rate_date)", "max(rate_date)", "count(DISTINCT currency)"
            ).collect()[0]
        )

    @property
    def table_bytes(self) -> int:
        """An upper bound on the daily table's size, which can't be estimated from its sparse source files."""
        num_days = (self.last - self.first).days + 1 if self.first else 0
        return num_days * (self.currencies + 1) * _BYTES_PER_DAILY_RATE


def forward_fill_rates(published_rates: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Forward-fill published rates over missing days. Days before a currency's first rate stay null.

    A dense table turns every downstream as-of lookup into an equi-join. The USD rate is always 1.
    """
    start_date, end_date = (
        lit(day and str(day)).cast("date") for day in (calendar.first, calendar.last)
    )
    foreign_rates = published_rates.filter(col("currency") != REPORTING_CURRENCY)
    filled_rates = fill_days(
        foreign_rates, ["currency"], "rate_date", start_date, end_date
    ).selectExpr(
        "rate_date",
        "currency",
        "if(observed_on <= rate_date, usd_per_unit, NULL) AS usd_per_unit",
        "if(observed_on <= rate_date, observed_on, NULL) AS published_on",
    )
    date_spine = published_rates.sparkSession.range(0, 1, 1, 1).select(
        explode(sequence(start_date, end_date)).alias("rate_date")
    )
    usd_rates = date_spine.selectExpr(
        "rate_date",
        f"'{REPORTING_CURRENCY}'",
        "CAST(1 AS decimal(18,6))",
        "rate_date AS own_day",
    )
    return filled_rates.union(usd_rates).selectExpr(
        "*", "published_on <> rate_date AS is_carried_forward"
    )


def with_fx_rate(
    rows: DataFrame, rates: DataFrame, date_col: str, name: str = "fx_rate"
) -> DataFrame:
    """Add the exchange rate for each row's ``currency`` and ``date_col``, or null if there is none."""
    rate_lookup = rates.selectExpr(
        "currency", f"rate_date AS {date_col}", f"usd_per_unit AS {name}"
    )
    return rows.join(rate_lookup, ["currency", date_col], "left")
