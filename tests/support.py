"""Helpers for building small test feeds and comparing results. All people, addresses and venues are synthetic."""

import csv
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime, timedelta
from hashlib import md5
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll import Feeds, Warehouse, build_session
from tillroll.sources.feeds import FEEDS, UPDATE_FEEDS, WAREHOUSE_FEEDS

Tables = dict[str, list[dict]]

LANDED_AT = datetime(2025, 3, 1, 12)

# One valid row per feed. The rows satisfy referential integrity, and payment amounts match booking prices.
VALID_ROWS = {
    "operators": dict(
        operator_key=1,
        trading_name="Otter Climbing",
        vertical="Climbing",
        iso_country="GB",
        iso_currency="GBP",
        tz_name="Europe/London",
        is_sandbox="false",
    ),
    "sites": dict(
        site_no=3,
        site_title="Heron Karts",
        iso_country="US",
        iso_currency="USD",
        olson_tz="America/Phoenix",
        is_training="0",
    ),
    "patrons": dict(
        patron_key=10,
        operator_key=1,
        contact_email="ava@example.com",
        given_name="Ava",
        family_name="Lind",
        registered_ts="2025-01-05T10:00:00Z",
    ),
    "site_profiles": dict(
        site_no=3,
        profile_no=1,
        mail="ava@example.com",
        forename="Ava",
        surname="Lind",
        joined_local="2025-01-06 10:00:00",
    ),
    "reservation_versions": dict(
        reservation_key=100,
        version_seq=1,
        operator_key=1,
        patron_key=10,
        offering="Bouldering",
        session_start_ts="2025-03-08T14:00:00Z",
        booked_ts="2025-03-01T09:00:00Z",
        valid_from_ts="2025-03-01T09:00:00Z",
        lifecycle="LIVE",
        party_size="2",
        price_net="50.00",
        price_tax="10.00",
        iso_currency="GBP",
    ),
    "money_movements": dict(
        movement_key=1000,
        reservation_key=100,
        direction="IN",
        moved_value="60.00",
        iso_currency="GBP",
        moved_ts="2025-03-01T09:01:00Z",
        rail="card",
        memo=None,
    ),
    "tickets": dict(
        site_no=3,
        ticket_no=17,
        profile_no=1,
        opened_local="2025-03-01 09:00:00",
        session_local="2025-03-07 20:00:00",
        product_label="Sprint",
        head_count="3",
        gross_minor="9000",
        outcome="FULFILLED",
        withdrawn_local=None,
    ),
    "settlements": dict(
        site_no=3,
        settle_no=1,
        ticket_no=17,
        settle_value="90.00",
        settle_local="2025-03-01 09:01:00",
        instrument="CARD",
    ),
    "rates_daily": dict(
        as_of="2025-03-07", base_ccy="GBP", quote_ccy="USD", usd_per_unit="1.250000"
    ),
    "settlement_batches": dict(
        batch_id=1,
        site_no=3,
        first_settle_no=1,
        last_settle_no=1,
        closed_local="2025-03-01 22:00:00",
        declared_value="90.00",
    ),
    "erasure_requests": dict(
        request_id=1, email="ava@example.com", requested_ts="2025-06-01T00:00:00Z"
    ),
}
VALID_ROWS["ticket_pulls"] = VALID_ROWS["tickets"]
VALID_ROWS |= {
    update_feed: VALID_ROWS[name] for name, update_feed in UPDATE_FEEDS.items()
}


def row(feed: str, days_late: int = 0, **changes) -> dict:
    """Return the feed's default valid row with the given column overrides."""
    load_metadata = (
        {"landed_at": LANDED_AT + timedelta(days_late)} if FEEDS[feed].lands else {}
    )
    return {**VALID_ROWS[feed], **load_metadata, **changes}


def make_valid_tables(**overrides: list[dict]) -> Tables:
    """Return feeds that pass every data quality check, replacing any given in ``overrides``."""
    rates = [row("rates_daily", as_of=str(date(2025, 3, day))) for day in (6, 7, 10)]
    return (
        {name: [row(name)] for name in WAREHOUSE_FEEDS}
        | {"rates_daily": rates}
        | overrides
    )


def hash_key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def crowd(num_bookings: int) -> Tables:
    """Generate valid feeds with ``num_bookings`` paid bookings, half on each platform and two per customer."""
    booking_ids = range(num_bookings // 2)
    names = [hash_key(str(i))[:10] for i in range(num_bookings // 4)]
    return make_valid_tables(
        patrons=[
            row(
                "patrons",
                patron_key=i,
                contact_email=f"{name}@example.com",
                family_name=name,
            )
            for i, name in enumerate(names)
        ],
        site_profiles=[
            row(
                "site_profiles",
                profile_no=i,
                mail=f"{name}@example.com" if i % 9 else None,
                surname=name,
            )
            for i, name in enumerate(names)
        ],
        reservation_versions=[
            row(
                "reservation_versions",
                reservation_key=i,
                version_seq=version,
                patron_key=i // 2,
            )
            for i in booking_ids
            for version in (1, 2)
        ],
        money_movements=[
            row("money_movements", movement_key=i, reservation_key=i)
            for i in booking_ids
        ],
        tickets=[row("tickets", ticket_no=i, profile_no=i // 2) for i in booking_ids],
        settlements=[row("settlements", settle_no=i, ticket_no=i) for i in booking_ids],
    )


def start_session() -> SparkSession:
    """Start a local session in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(feed: str, rows: list[dict]) -> pa.Table:
    arrow_types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    columns = (column.split() for column in FEEDS[feed].schema.split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, arrow_types[dtype]) for name, dtype in columns])
    )


def make_feeds(spark: SparkSession, tables: Tables) -> Feeds:
    return Feeds(
        spark,
        lambda name: spark.createDataFrame(
            make_arrow_table(name, tables.get(name, [])), FEEDS[name].schema
        ),
    )


def make_warehouse(spark: SparkSession, **overrides: list[dict]) -> Warehouse:
    return Warehouse(make_feeds(spark, make_valid_tables(**overrides)))


def write_feeds(output_dir: Path, tables: Tables) -> str:
    """Write every feed as a Parquet file. Feeds missing from ``tables`` are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in FEEDS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def write_extracts(output_dir: Path, tables: Tables) -> str:
    for name, rows in tables.items():
        write_csv(output_dir / f"{name}.csv", rows)
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all), sorted nulls first. Return scalars if one is given, else tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda record: [(value is not None, value) for value in record],
    )
    return [record[0] for record in sorted_rows] if len(columns) == 1 else sorted_rows


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in FEEDS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""

    def count_rows(table: pa.Table) -> Counter:
        records = (record.values() for record in table.to_pylist())
        return Counter(
            tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in cells)
            for cells in records
        )

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from storage, according to stage metrics."""
    return sum_stage_metrics(spark, action, "inputRecords")


def sum_stage_metrics(
    spark: SparkSession, action: Callable[[], object], *metrics: str
) -> int:
    """Run ``action`` and sum the given metrics across all of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()

    def get_totals_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = jvm_context.statusStore().stageList(
            empty_list, False, False, no_quantiles, empty_list
        )
        return {
            stage.stageId(): sum(getattr(stage, metric)() for metric in metrics)
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_totals_by_stage(), default=-1)
    action()
    return sum(
        total
        for stage_id, total in get_totals_by_stage().items()
        if stage_id > last_stage_id
    )
