"""Data quality check suite. Each check is declared once and used both to count failures and to trace them to bookings."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from tillroll.operators.frames import union_all
from tillroll.plans.quality import evidence
from tillroll.plans.quality.evidence import (
    its_customer,
    its_history,
    its_money,
    its_rate,
)
from tillroll.plans.warehouse import Warehouse
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.session import run_in_parallel
from tillroll.sources.tables import create_literal_df

STALE_AFTER_DAYS = 5


@dataclass(frozen=True)
class Check:
    """A data quality check evaluated on each row of ``evidence``.

    ``failures`` is a SQL expression giving a failure condition or count; null counts as a pass. Booking checks can set
    ``needs`` to join additional evidence. If ``nets`` is set, the check sums signed amounts instead and reports a single
    failure if the total is nonzero.
    """

    name: str
    evidence: Callable[[Warehouse], DataFrame]
    failures: str
    needs: Callable[[DataFrame, Warehouse], DataFrame] | None = None
    severity: str = "error"
    nets: bool = False


def _booking_check(
    name: str, failures: str, needs: Callable | None = None, **kwargs
) -> Check:
    return Check(name, evidence.bookings, failures, needs, **kwargs)


KEY_CHECKS = (
    Check("dim_venue key unique", evidence.venue_keys, "surplus"),
    Check("dim_customer key unique", evidence.customer_keys, "surplus"),
    Check("dim_fx_daily key unique", evidence.rate_keys, "surplus"),
    Check("fct_booking key unique", evidence.booking_claims, "surplus"),
    Check("fct_booking_version key unique", evidence.version_keys, "surplus"),
    Check(
        "fct_payment key unique",
        evidence.repeated_payments,
        "earlier IS NOT NULL OR payment_id IS NULL",
    ),
)

VENUE_COMPLETENESS_CHECK = Check(
    "venue has timezone and currency", evidence.venues, "isnull(tz) OR isnull(currency)"
)

RELATIONSHIP_CHECKS = (
    _booking_check("booking has venue", "NOT has_venue"),
    _booking_check(
        "booking has customer", "is_booked AND NOT has_customer", its_customer
    ),
    _booking_check(
        "customer belongs to booking venue", "customer_venue != venue_id", its_customer
    ),
    VENUE_COMPLETENESS_CHECK,
)

TIME_CHECKS = (
    _booking_check(
        "booking has local activity time",
        "is_booked AND (isnull(activity_start_utc) OR isnull(activity_start_local))",
    ),
    _booking_check("booked before activity", "activity_start_utc < booked_at_utc"),
    _booking_check("cancelled after booked", "cancelled_at_utc < booked_at_utc"),
)

CURRENCY_CHECKS = (
    _booking_check("booking currency = venue currency", "currency != venue_currency"),
    _booking_check(
        "payment currency = booking currency",
        "aggregate(paid_in, 0L, (n, paid) -> n + if(has_venue AND paid.currency != currency, paid.payments, 0))",
        its_money,
    ),
    _booking_check(
        "FX rate exists for every activity date",
        "has_venue AND fx_rate IS NULL",
        its_rate,
    ),
    Check(
        f"FX rate not stale (carried > {STALE_AFTER_DAYS} days)",
        evidence.rates,
        f"datediff(rate_date, published_on) > {STALE_AFTER_DAYS}",
    ),
)

HISTORY_CHECKS = (
    _booking_check(
        "versions numbered 1..n without gaps",
        "first_version != 1 OR last_version != versions",
        its_history,
    ),
    _booking_check(
        "exactly one current version per booking",
        "is_booked AND nvl(current_versions, 0) != 1",
        its_history,
    ),
    _booking_check(
        "current version status = booking status",
        "CASE is_cancelled WHEN true THEN current_live WHEN false THEN current_cancelled END",
        its_history,
    ),
    _booking_check(
        "cancelled bookings are never reinstated", "reinstatements", its_history
    ),
)

MONEY = (
    _booking_check(
        "collections positive, refunds negative",
        "if(has_venue, wrong_signs, 0)",
        its_money,
    ),
    _booking_check(
        "refunds do not exceed collections",
        "has_venue AND nvl(refunded, 0) > nvl(collected, 0)",
        its_money,
    ),
    _booking_check(
        f"{TICKET_PLATFORM}: money collected = ticket value",
        f"has_venue AND platform = '{TICKET_PLATFORM}' AND nvl(collected, 0) != price_gross",
        its_money,
    ),
    _booking_check(
        f"{RESERVATION_PLATFORM}: live booking with no refund nets to price",
        f"""has_venue AND platform = '{RESERVATION_PLATFORM}' AND NOT is_cancelled
            AND nvl(refunded, 0) = 0 AND nvl(net_takings, 0) != price_gross""",
        its_money,
    ),
    _booking_check(
        "no money lost between staging and core",
        "unaccounted * 100",
        its_money,
        nets=True,
    ),
)

WARNING_CHECKS = (
    _booking_check(
        "payments quarantined (booking not in extract)",
        "quarantined",
        its_money,
        severity="warn",
    ),
    Check(
        "customers with no usable email (cannot be matched)",
        evidence.customer_keys,
        "without_email",
        severity="warn",
    ),
)

ERROR_CHECKS = (
    KEY_CHECKS
    + RELATIONSHIP_CHECKS
    + TIME_CHECKS
    + CURRENCY_CHECKS
    + HISTORY_CHECKS
    + MONEY
)
ALL_CHECKS = ERROR_CHECKS + WARNING_CHECKS


def _find_failures(warehouse: Warehouse, checks: Sequence[Check]) -> list[DataFrame]:
    """Return the failing rows per evidence source as ``check_name``, ``failures`` and, if available, ``booking_id``."""
    check_groups = defaultdict(list)
    for check in checks:
        # Re-reading stored bookings is cheaper than carrying all their columns through the customer join.
        check_groups[
            check.evidence, warehouse.stores_keys and check.needs is its_customer
        ].append(check)

    def evaluate_group(group: Sequence[Check], source: Warehouse) -> DataFrame:
        df, count_exprs = group[0].evidence(source), {}
        for enrichment in (None, *evidence.BOOKING_EVIDENCE_PARTS):
            if ready_checks := [check for check in group if check.needs is enrichment]:
                # Evaluate each check as early as possible, so its input columns are pruned from later joins.
                checks_by_column = {
                    f"failures_{len(count_exprs) + i}": check
                    for i, check in enumerate(ready_checks)
                }
                failure_exprs = (
                    f"bigint({check.failures}) AS {column}"
                    for column, check in checks_by_column.items()
                )
                if count_exprs and enrichment is its_customer:
                    df, count_exprs = _pack_failure_counts(df, count_exprs)
                df = (enrichment(df, source) if enrichment else df).selectExpr(
                    "*", *failure_exprs
                )
                count_exprs |= {
                    f"`{check.name}`": column
                    for column, check in checks_by_column.items()
                }
        id_columns = ["booking_id"] if "booking_id" in df.columns else []
        return (
            df.filter(_any_failure_sql(count_exprs))
            .selectExpr(
                *id_columns,
                *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
            )
            .unpivot(id_columns, None, "check_name", "failures")
            .filter("failures != 0")
        )

    platform_warehouses = warehouse.per_platform()
    tasks = (
        partial(evaluate_group, group, source)
        for group in check_groups.values()
        for source in (
            platform_warehouses
            if group[0].evidence in evidence.PER_PLATFORM_EVIDENCE
            else [warehouse]
        )
    )
    return run_in_parallel(warehouse.spark, *tasks)


def _any_failure_sql(count_exprs: dict[str, str]) -> str:
    return " OR ".join(f"{expr} != 0" for expr in count_exprs.values())


def _pack_failure_counts(
    df: DataFrame, count_exprs: dict[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Pack the failure counts into one array column, and return the DataFrame and the SQL to read each count.

    The array is null for passing rows, which reduces shuffle size.
    """
    packed = df.selectExpr(
        "*",
        f"if({_any_failure_sql(count_exprs)}, array({', '.join(count_exprs.values())}), NULL) AS counts",
    )
    return packed, {name: f"counts[{i}]" for i, name in enumerate(count_exprs)}


def run(warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """Run the checks and return ``severity``, ``check_name`` and ``failures`` for each, including those that pass."""
    return summarize_failures(count_failures(warehouse, checks), checks)


def count_failures(
    warehouse: Warehouse, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Return ``check_name`` and ``failures`` for each failing row.

    The counts can be added and subtracted before they are passed to :func:`summarize_failures`.
    """
    return union_all(df.drop("booking_id") for df in _find_failures(warehouse, checks))


def summarize_failures(
    failure_counts: DataFrame, checks: Sequence[Check] = ALL_CHECKS
) -> DataFrame:
    """Aggregate the output of :func:`count_failures` into one row per check, as returned by :func:`run`."""
    default_rows = [
        (check.name, 0, check.severity == "warn", check.nets) for check in checks
    ]
    schema = "check_name string, failures bigint, warns boolean, nets boolean"
    return (
        union_all(
            [
                create_literal_df(failure_counts.sparkSession, default_rows, schema),
                failure_counts,
            ]
        )
        .groupBy("check_name")
        .agg(
            F.sum("failures").alias("failures"),
            bool_or("warns").alias("warns"),
            bool_or("nets").alias("nets"),
        )
        .withColumn("failures", F.expr("if(nets, bigint(failures != 0), failures)"))
        .selectExpr("if(warns, 'warn', 'error') AS severity", "check_name", "failures")
    )


def failing_bookings(
    warehouse: Warehouse, checks: Sequence[Check] = ERROR_CHECKS
) -> DataFrame:
    """Return failure counts per check and booking, with source system IDs, for checks traceable to bookings."""
    failure_dfs = _find_failures(
        warehouse, [check for check in checks if not check.nets]
    )
    booking_failures = union_all(df for df in failure_dfs if "booking_id" in df.columns)
    totals = booking_failures.groupBy("check_name", "booking_id").agg(
        F.sum("failures").alias("failures")
    )
    return evidence.with_booking_keys(totals, warehouse).select(
        "check_name",
        "booking_key",
        "platform",
        "venue_key",
        "source_booking_id",
        "failures",
    )
