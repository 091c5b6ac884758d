"""Tests for column expressions. The email addresses, secrets and malformed values are synthetic."""

import hmac
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tillroll.functions import clocks, keys, money, personal
from tillroll.functions.parsing import ColumnKind, require_parseable, parse
from tillroll.platforms import RESERVATION_PLATFORM, TICKET_PLATFORM
from tillroll.sources.tables import create_literal_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, schema="text string"):
        rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
        return [
            value
            for (value,) in create_literal_df(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    "kind, readings",
    [
        (
            ColumnKind.WHOLE,
            {
                " 7 ": 7,
                "-2": -2,
                "2147483648": None,
                "1.5": None,
                "n/a": None,
                "": None,
                None: None,
            },
        ),
        (
            ColumnKind.MONEY,
            {
                "12.5": Decimal("12.50"),
                "-3.005": Decimal("-3.01"),
                "10000000000": None,
                "#ERR": None,
            },
        ),
        (
            ColumnKind.DATE,
            {
                " 2025-03-01 ": date(2025, 3, 1),
                "2025": None,
                "2025-03": None,
                "2025-02-30": None,
            },
        ),
        (
            ColumnKind.LOCAL,
            {
                "2025-10-05 02:15:00": datetime(2025, 10, 5, 2, 15),
                "0000-00-00 00:00:00": None,
                "09:30": None,
            },
        ),
        (
            ColumnKind.UTC,
            {
                "2025-03-01T09:30:00Z": datetime(2025, 3, 1, 9, 30),
                " 2025-03-01T00:30:00+02:00 ": datetime(2025, 2, 28, 22, 30),
                "2025-03-01T09:30:00-05:00": datetime(2025, 3, 1, 14, 30),
                "2025-03-01 09:30:00": datetime(2025, 3, 1, 9, 30),
                "2025-13-41 25:61:00": None,
            },
        ),
    ],
)
def test_parse_returns_typed_value_or_null(evaluate, kind, readings):
    assert evaluate(parse("text", kind), readings) == list(readings.values())


def test_require_parseable_allows_nulls_and_reports_invalid_value_in_unused_column(
    spark,
):
    def count_validated_rows(*texts) -> int:
        return (
            create_literal_df(spark, zip(texts), "text string")
            .filter(require_parseable("text", ColumnKind.WHOLE))
            .count()
        )

    assert count_validated_rows("3", None) == 2
    with pytest.raises(
        SparkRuntimeException, match="Unreadable text: 'tbc' is not a whole number"
    ):
        count_validated_rows("3", "tbc")


def test_timezone_validation_accepts_only_exact_iana_names(evaluate):
    valid = ["Europe/London", "UTC", "Etc/GMT+5", "Japan"]
    invalid = [
        "europe/london",
        "Europe/London\n",
        " UTC",
        "PST",
        "+02:00",
        "Mars/Base",
        None,
    ]
    assert evaluate(clocks.valid_timezone_or_null("text"), valid + invalid) == valid + [
        None
    ] * len(invalid)


def test_to_utc_uses_first_occurrence_in_dst_overlap_and_shifts_forward_in_dst_gap(
    evaluate,
):
    cases = {
        ("2025-07-01T20:00:00", "America/Phoenix"): datetime(2025, 7, 2, 3),
        ("2025-10-26T01:30:00", "Europe/London"): datetime(2025, 10, 26, 0, 30),
        ("2025-03-30T01:30:00", "Europe/London"): datetime(2025, 3, 30, 1, 30),
        ("2025-03-30T01:30:00", None): None,
    }
    assert evaluate(
        clocks.to_utc("time"), cases, "time timestamp_ntz, tz string"
    ) == list(cases.values())


def test_to_local_crosses_year_boundary(evaluate):
    rows = [("2024-12-31T23:30:00", "Australia/Sydney")]
    assert evaluate(clocks.to_local("time"), rows, "time timestamp_ntz, tz string") == [
        datetime(2025, 1, 1, 10, 30)
    ]


def test_seconds_between_ignores_session_timezone_dst(evaluate):
    dst_gap_rows = [("2025-10-05T02:15:00", "2025-10-05T02:45:00")]
    assert evaluate(
        clocks.seconds_between("a", "b"),
        dst_gap_rows,
        "a timestamp_ntz, b timestamp_ntz",
    ) == [1800]


def test_identifiers_are_stable(evaluate):
    def evaluate_identifier(platform, name):
        schema = "reservation_key bigint, site_no bigint, ticket_no bigint"
        return evaluate(
            keys.build_identifier(platform, name),
            [(8800001, 3, 17), (None, 3, None)],
            schema,
        )

    assert evaluate_identifier(RESERVATION_PLATFORM, "booking_key") == [
        "a39582ebcacaa15c16fb296d1d74b89c",
        None,
    ]
    assert evaluate_identifier(TICKET_PLATFORM, "booking_key") == [
        "ed7e9b0ed26d9e5b698d5a425e9a26d1",
        None,
    ]
    assert (
        evaluate_identifier(TICKET_PLATFORM, "venue_key")
        == ["a13068dc719296f56ed328fd1851612c"] * 2
    )
    assert evaluate_identifier(TICKET_PLATFORM, "source_booking_id") == ["3-17", None]


def test_emails_are_normalized_and_placeholders_become_null(evaluate):
    cases = {
        " Ava@Example.COM ": "ava@example.com",
        "É@x\t": "é@x\t",
        " ": None,
        "NONE@none.com": None,
        None: None,
    }
    assert evaluate(personal.usable_email_or_null("text"), cases) == list(
        cases.values()
    )
    assert evaluate(
        personal.usable_email_or_null("text", ["desk@x"]), ["Desk@x", "none@none.com"]
    ) == [None, "none@none.com"]


@pytest.mark.parametrize("secret", ["", "clé", "k" * 64, "k" * 65])
def test_hmac_sha256_matches_standard_library(spark, evaluate, secret):
    expected = hmac.digest(secret.encode(), "zoë@mail.example".encode(), "sha256").hex()
    assert evaluate(
        personal.hmac_sha256(spark, "text", secret), ["zoë@mail.example", None]
    ) == [expected, None]


def test_hmac_secret_is_not_exposed_in_query_plan(spark, capsys):
    hashed_df = create_literal_df(spark, [("a",)], "text string").select(
        personal.hmac_sha256(spark, "text", "hush")
    )
    hashed_df.explain(extended=True)
    assert "3636363636" not in capsys.readouterr().out


def test_currency_conversion_preserves_precision_and_rounds_half_away_from_zero(
    evaluate,
):
    schema = "amount decimal(22,2), rate decimal(18,6)"
    assert evaluate(
        money.convert_currency("amount", "rate"), [("12.37", "1.266288")], schema
    ) == [Decimal("15.66398256")]
    rounding_cases = [("0.01", "0.5"), ("-0.05", "0.5"), ("1.00", None)]
    rounded = money.round_amount_or_zero(money.convert_currency("amount", "rate"))
    assert evaluate(rounded, rounding_cases, schema) == [
        Decimal("0.01"),
        Decimal("-0.03"),
        0,
    ]


def test_to_major_units_uses_currency_exponent(spark):
    currencies_df = create_literal_df(
        spark, [("JPY",), ("GBP",), ("KWD",), (None,)], "currency string"
    )
    prices_df = currencies_df.withColumn(
        "exponent", money.get_currency_exponent("currency")
    ).select(money.to_major_units(lit(1999), "exponent"))
    assert [price for (price,) in prices_df.collect()] == [
        1999,
        Decimal("19.99"),
        Decimal("1.999"),
        None,
    ]
