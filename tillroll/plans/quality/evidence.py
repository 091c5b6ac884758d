"""Input datasets (evidence) for data quality checks. Checks that share a dataset are evaluated in a single pass.

Most checks use one row per booking, enriched with only the :data:`BOOKING_EVIDENCE_PARTS` they need.

The join keys are ``booking_id``, ``customer_id`` and so on, which map one-to-one to the hashed keys and are much
cheaper to shuffle: they hold either the bytes of a stored key or the source id that the key is derived from. In a
single-platform model, bookings are joined on the feeds' numeric bucket columns, so those joins need no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    substring,
    unhex,
)

from tillroll.functions import money
from tillroll.functions.keys import KEY_TEMPLATES, build_identifier, with_keys
from tillroll.operators.buckets import in_buckets
from tillroll.operators.frames import union_all
from tillroll.operators.ordered import (
    PreviousRow,
    RunningSum,
    find_hot_keys,
    with_window_measures,
)
from tillroll.operators.sizing import prepare_for_skew_join, broadcast_if_small
from tillroll.plans.core.bookings import conform_bookings
from tillroll.plans.core.dimensions import (
    union_platforms,
    get_venue_join_keys,
    join_venues,
)
from tillroll.plans.core.rates import with_fx_rate
from tillroll.plans.warehouse import Warehouse
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.feeds import BOOKING_FEEDS, PAYMENT_FEEDS
from tillroll.sources.tables import materialize


def _id_source_column(warehouse: Warehouse, entity: str) -> str:
    return f"{entity}_key" if warehouse.stores_keys else f"source_{entity}_id"


def _with_ids(rows: DataFrame, warehouse: Warehouse, *entities: str) -> DataFrame:
    """Add an ``<entity>_id`` column for each entity. ``venue_id`` is unique only within a platform."""
    to_id = unhex if warehouse.stores_keys else col
    return rows.withColumns(
        {
            f"{entity}_id": to_id(_id_source_column(warehouse, entity))
            for entity in entities
        }
    )


def _booking_id_columns(warehouse: Warehouse) -> list[str]:
    return list(warehouse.booking_ids) or ["booking_id"]


def _get_delivered_booking_ids(warehouse: Warehouse, *feed_names: str) -> DataFrame:
    return _with_ids(
        warehouse.delivered_keys(_id_source_column(warehouse, "booking"), *feed_names),
        warehouse,
        "booking",
    )


def _customers_with_ids(warehouse: Warehouse) -> DataFrame:
    if warehouse.stores_keys:
        df = warehouse.dim_customer
    else:
        df = union_platforms(
            warehouse.patrons,
            warehouse.profiles,
            "source_customer_id",
            "source_venue_id",
        )
    return _with_ids(df, warehouse, "customer", "venue")


def _bookings_with_ids(warehouse: Warehouse) -> DataFrame:
    if warehouse.stores_keys:
        df = warehouse.bookings
    else:
        df = conform_bookings(
            warehouse.platform_bookings, "source_customer_id", *warehouse.booking_ids
        )
    return _with_ids(df, warehouse, "booking", "customer", "venue")


def with_booking_keys(violations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the booking's platform, keys and source id to each violation. Keys are hashed only for these bookings."""
    if warehouse.stores_keys:
        return violations.join(_bookings_with_ids(warehouse), "booking_id")
    by_platform = warehouse.platform_bookings
    source_bookings = union_platforms(
        by_platform[RESERVATION_PLATFORM],
        by_platform[TICKET_PLATFORM],
        "source_booking_id",
    )
    keys = {
        key: coalesce(*(build_identifier(platform, key) for platform in KEY_TEMPLATES))
        for key in ("booking_key", "venue_key")
    }
    return violations.join(
        _with_ids(source_bookings, warehouse, "booking"), "booking_id"
    ).withColumns(keys)


def _count_key_violations(
    rows: DataFrame, *keys: str, also: tuple[str, ...] = ()
) -> DataFrame:
    """Count the rows beyond the first for each key as ``surplus``. If the first key column is null, every row counts."""
    return rows.groupBy(*keys).agg(
        expr(f"count(*) - if({keys[0]} IS NULL, 0, 1) AS surplus"), *map(expr, also)
    )


def venues(warehouse: Warehouse) -> DataFrame:
    """Return the venue dimension."""
    return warehouse.dim_venue


def venue_keys(warehouse: Warehouse) -> DataFrame:
    """Count key violations per venue key."""
    return _count_key_violations(warehouse.dim_venue, "venue_key")


def customer_keys(warehouse: Warehouse) -> DataFrame:
    """Count key violations and null emails per customer key."""
    return _count_key_violations(
        _customers_with_ids(warehouse),
        "customer_id",
        also=("count_if(email IS NULL) AS without_email",),
    )


def rates(warehouse: Warehouse) -> DataFrame:
    """Return all daily FX rates, including those that no booking uses."""
    return warehouse.dim_fx_daily


def rate_keys(warehouse: Warehouse) -> DataFrame:
    """Count key violations per rate date and currency."""
    return _count_key_violations(warehouse.dim_fx_daily, "rate_date", "currency")


def booking_claims(warehouse: Warehouse) -> DataFrame:
    """Find booking key conflicts: reservations with multiple owners and tickets with multiple rows."""
    versions, tickets = (
        warehouse.by_booking.get(name, warehouse.feeds[name]) for name in BOOKING_FEEDS
    )
    owners = versions.select("reservation_key", "operator_key", "patron_key").distinct()
    violations = {
        RESERVATION_PLATFORM: _count_key_violations(owners, "reservation_key"),
        TICKET_PLATFORM: _count_key_violations(tickets, "ticket_no", "site_no"),
    }
    source_column = _id_source_column(warehouse, "booking")
    conflicts = union_all(
        with_keys(df.filter("surplus > 0"), platform, source_column)
        for platform, df in violations.items()
    )
    return _with_ids(conflicts, warehouse, "booking").select("booking_id", "surplus")


def _rank_versions(warehouse: Warehouse) -> DataFrame:
    """Return each version with its row number within the booking (``place``) and a running count of ``cancellations``.

    A null ``booking_id`` is replaced with an empty value, and every column is part of the sort. This prevents Spark
    from pruning the plan differently for each consumer, so they all reuse a single shuffle.
    """
    empty_id = lit(b"" if warehouse.stores_keys else "")
    versions = _with_ids(warehouse.history, warehouse, "booking").select(
        coalesce("booking_id", empty_id).alias("booking_id"),
        *warehouse.booking_ids,
        "version_no",
        expr("int(is_cancelled) AS cancellation"),
        "is_current",
    )
    if warehouse.booking_ids:
        hot_key_source = union_all(warehouse.feeds[name] for name in BOOKING_FEEDS)
    else:
        hot_key_source = _get_delivered_booking_ids(warehouse, "reservation_versions")
    return with_window_measures(
        versions.withColumn("one", lit(1)),
        keys=_booking_id_columns(warehouse),
        order=["version_no", "cancellation", "is_current"],
        measures={
            "place": RunningSum("one"),
            "cancellations": RunningSum("cancellation"),
        },
        census=hot_key_source,
    )


def version_keys(warehouse: Warehouse) -> DataFrame:
    """Count key violations per booking and version number. Every row without a booking key is a violation."""
    if warehouse.booking_ids:
        versions = _with_ids(warehouse.history, warehouse, "booking")
        return _count_key_violations(
            versions, "booking_id", *warehouse.booking_ids, "version_no"
        )
    violation_count = expr(
        "max(place) - min(place) + if(length(booking_id) = 0, 1, 0) AS surplus"
    )
    return (
        _rank_versions(warehouse)
        .groupBy("booking_id", "version_no")
        .agg(violation_count)
    )


def repeated_payments(warehouse: Warehouse) -> DataFrame:
    """Return matched payments with a possibly duplicated key, each with that key's previous row by landing time, if any.

    The first six bytes of a stored key are enough to rule out the other payments. Few candidates remain, so only
    their bookings are built to check that they match a booking and venue.
    """
    payments = (
        warehouse.fct_payment if "fct_payment" in warehouse.stored else warehouse.ledger
    )
    keyed = _with_ids(payments, warehouse, "payment", "booking")
    keyed = keyed.withColumn(
        "mark",
        substring("payment_id", 1, 6) if warehouse.stores_keys else col("payment_id"),
    )
    duplicate_keys = prepare_for_skew_join(
        _count_key_violations(keyed, "mark")
        .filter("surplus > 0")
        .toDF("repeated", "surplus")
    )
    collisions = keyed.join(
        duplicate_keys, col("mark").eqNullSafe(col("repeated")), "left_semi"
    )
    matched = candidates = materialize(
        collisions.select("payment_id", "booking_id", "booking_key", "landed_at")
    )
    if "fct_payment" not in warehouse.stored:
        candidate_bookings = _bookings_with_ids(warehouse).join(
            broadcast_if_small(candidates), "booking_id", "left_semi"
        )
        matched = candidates.join(
            join_venues(candidate_bookings, warehouse.venues), "booking_id", "left_semi"
        )
    return with_window_measures(
        matched,
        keys=["payment_id"],
        order=["landed_at", "booking_key"],
        measures={"earlier": PreviousRow(["landed_at"])},
        census=candidates,
    )


def bookings(warehouse: Warehouse) -> DataFrame:
    """Return each booking with a flag for whether its venue exists, and the venue's currency."""
    df = _bookings_with_ids(warehouse)
    join_keys = get_venue_join_keys(df)
    venue_lookup = warehouse.venues.selectExpr(
        *join_keys, "true AS is_listed", "currency AS venue_currency"
    )
    joined = df.join(venue_lookup, join_keys, "left")
    return joined.selectExpr(
        "*", "true AS is_booked", "is_listed IS NOT NULL AS has_venue"
    )


def its_rate(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the FX rate for each booking's activity date."""
    return with_fx_rate(rows, warehouse.rates, "activity_date_local")


def its_customer(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a flag for whether each booking's customer exists, and the customer's venue."""
    customers = _customers_with_ids(warehouse).selectExpr(
        "customer_id", "true AS is_known", "venue_id AS customer_venue"
    )
    return rows.join(customers, "customer_id", "left").withColumn(
        "has_customer", isnotnull("is_known")
    )


def its_history(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a summary of each booking's versions.

    A non-cancelled version counts as one reinstatement for each earlier cancelled version. A running count gives the
    number of these pairs without a self-join.
    """
    versions = _rank_versions(warehouse).withColumn(
        "is_cancelled", col("cancellation") == 1
    )
    summaries = versions.groupBy(*_booking_id_columns(warehouse)).agg(
        expr("min(version_no) AS first_version"),
        expr("max(version_no) AS last_version"),
        expr("count(*) AS versions"),
        expr("count_if(is_current) AS current_versions"),
        expr("count_if(is_current AND is_cancelled) AS current_cancelled"),
        expr("count_if(is_current AND NOT is_cancelled) AS current_live"),
        expr("sum(if(NOT is_cancelled, cancellations, 0)) AS reinstatements"),
    )
    # Force a sort-merge join: buckets compress so well that Spark could underestimate the summaries and broadcast them.
    return rows.join(
        summaries.hint("merge") if warehouse.booking_ids else summaries,
        _booking_id_columns(warehouse),
        "left",
    )


def its_money(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a summary of each booking's payments, plus rows for ``quarantined`` payments and ``unaccounted`` amounts.

    Stored payments are reconciled against the staged ledger. If payments aren't stored, a single full outer join
    accounts for the entire ledger.
    """
    if "fct_payment" not in warehouse.stored:
        ledger = _with_ids(warehouse.ledger, warehouse, "booking")
        hot_key_source = _get_delivered_booking_ids(warehouse, *PAYMENT_FEEDS)
        return rows.join(
            _aggregate_ledger_by_booking(ledger, warehouse, hot_key_source),
            _booking_id_columns(warehouse),
            "full",
        ).selectExpr(
            "*",
            "if(NOT has_venue, net_takings, NULL) AS unaccounted",
            "if(is_booked, NULL, payments) AS quarantined",
        )
    payments = _with_ids(warehouse.fct_payment, warehouse, "booking")
    booking_totals = rows.join(
        _aggregate_ledger_by_booking(payments, warehouse, census=payments),
        "booking_id",
        "left",
    )
    staged_total = warehouse.ledger.selectExpr("sum(amount) AS unaccounted")
    stored_total = warehouse.fct_payment.selectExpr("-sum(amount) AS unaccounted")
    orphan_total = warehouse.orphan_payments.selectExpr(
        "-sum(amount) AS unaccounted", "count(*) AS quarantined"
    )
    return union_all([booking_totals, staged_total, stored_total, orphan_total])


# Join customers last: it is the only join not keyed by booking, and by then few columns are left to shuffle.
BOOKING_EVIDENCE_PARTS = (its_rate, its_history, its_money, its_customer)

# Datasets that are grouped by booking, and are therefore built separately from each platform's buckets.
PER_PLATFORM_EVIDENCE = (bookings, version_keys)


def _aggregate_ledger_by_booking(
    ledger: DataFrame, warehouse: Warehouse, census: DataFrame
) -> DataFrame:
    id_columns = _booking_id_columns(warehouse)
    if warehouse.booking_ids:
        ledger = in_buckets(
            ledger.select(*id_columns, "payment_type", "amount", "currency"),
            id_columns,
            warehouse.buckets,
        )
    elif find_hot_keys(census, id_columns) is None:
        # Most bookings have one or two payments, so shuffling the rows once is cheaper than shuffling aggregates twice.
        ledger = ledger.repartition(*id_columns)
    wrong_sign = "CASE payment_type WHEN 'collection' THEN amount <= 0 WHEN 'refund' THEN amount >= 0 END"
    totals = {
        "payments": count("*"),
        "wrong_signs": expr(f"count_if({wrong_sign})"),
        "collected": money.collected("amount"),
        "refunded": money.refunded("amount"),
        "net_takings": F.sum("amount"),
    }
    currency_counts = collect_list(struct("currency", "payments")).alias("paid_in")
    return (
        ledger.groupBy(*id_columns, "currency")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .groupBy(*id_columns)
        .agg(*(F.sum(name).alias(name) for name in totals), currency_counts)
    )
