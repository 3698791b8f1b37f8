"""Unit tests for column expressions. All contact details and malformed lines are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankstrata.functions import dates, money, parsing, text
from tests.archives import INF, NAN
from tests.compare import assert_rows_equal


@pytest.fixture
def check(frame):
    """Assert that an expression over column ``x`` maps each input to its expected output."""

    def assert_mapping(data_type, expression, expected):
        input_df = frame(f"x {data_type}", [(value,) for value in expected])
        assert_rows_equal(input_df.select("x", expression.alias("y")), expected.items())

    return assert_mapping


def test_normalize_label_trims_only_ascii_spaces(check):
    expected = {
        " große  bank ": "GROSSE  BANK",
        "\tfee\xa0": "\tFEE\xa0",
        "  ": "",
        None: None,
    }
    check("string", text.normalize_label("x"), expected)
    check("string", text.normalize_label("x", "UNKNOWN"), expected | {None: "UNKNOWN"})


def test_valid_phone_requires_exactly_ten_characters(check):
    check(
        "int",
        text.valid_phone("x"),
        {2147483647: 2147483647, -123456789: -123456789, 12345: None, None: None},
    )
    check(
        "string",
        text.valid_phone("x"),
        {"0001234567": "0001234567", "555-000-1234": None},
    )


def test_email_pattern_is_anchored_at_start(check):
    addresses = {
        "a@b.c": "a@b.c",
        "a@b.c d": "a@b.c",
        "a@@b.c": "a@@b.c",
        "a@b": "",
        " a@b.c": "",
        None: None,
    }
    check("string", text.extract_email("x"), addresses)
    check(
        "string",
        text.valid_email("x"),
        {email: email if match else None for email, match in addresses.items()},
    )


def test_normalize_date_requires_month_first_and_four_digit_year(check):
    invalid = [
        "2/30/2020",
        "13/1/2020",
        "2020-01-05",
        "1/5/20",
        "1/5/2020 10:00",
        " 1/5/2020",
        "1/5/2020\n",
    ]
    invalid += ["001/5/2020", "1/5/-2020", "1/5/0000", "2/29/1900", "", None]
    valid = {
        "1/5/2020": "01/05/2020",
        "01/05/2020": "01/05/2020",
        "2/29/2024": "02/29/2024",
    }
    check("string", dates.normalize_date("x"), valid | dict.fromkeys(invalid))


def test_ntz_conversions_ignore_session_time_zone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    micros = (dst_gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    check(
        "timestamp_ntz",
        F.unix_micros(dates.ntz_to_timestamp("x")),
        {dst_gap_time: micros},
    )
    check(
        "timestamp_ntz",
        dates.month_start("x"),
        {datetime(2024, 3, 1): date(2024, 3, 1), None: None},
    )


def test_aware_datetimes_convert_to_naive_utc():
    noon = datetime(2024, 3, 1, 12)
    assert (
        dates.to_naive_utc(noon) == dates.to_naive_utc(noon.replace(tzinfo=UTC)) == noon
    )
    assert (
        dates.to_naive_utc(
            datetime(2024, 3, 1, 14, tzinfo=timezone(timedelta(hours=2)))
        )
        == noon
    )


def test_round_to_cents_uses_shortest_decimal_representation(check):
    check(
        "double",
        money.round_to_cents("x"),
        {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 0.004: Decimal("0.00")},
    )
    check(
        "double",
        money.is_valid_amount("x"),
        {-9.9e14: True, 1e15: False, NAN: False, -INF: False},
    )


def test_debt_income_ratio_is_null_for_zero_or_null_income(check):
    check(
        "double",
        money.debt_income_ratio(F.lit(500.0), F.col("x")),
        {12000.0: 0.5, 0.0: None, None: None},
    )


def test_sum_finite_ignores_nan_infinity_and_null(frame):
    amounts = frame(
        "k int, x double", [(1, 2.0), (1, NAN), (1, INF), (1, None), (2, -INF)]
    )
    assert_rows_equal(
        amounts.groupBy("k").agg(money.sum_finite("x")), [(1, 2.0), (2, 0.0)]
    )


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("int", {"+12": 12, "-007": -7}, ["12.50", "3000000000", "$12", " 12", "1e3"]),
        (
            "decimal(10,2)",
            {"12.505": Decimal("12.51"), "-.5": Decimal("-0.50")},
            ["99999999.995", "1,250.00", "1e3"],
        ),
        (
            "double",
            {"1.5E+3": 1500.0, "5.": 5.0, "NaN": NAN},
            ["$5", "5d", "Infinity", "nan", "0x1p3"],
        ),
        (
            "timestamp_ntz",
            {"2025-01-05T10:00:00.25": datetime(2025, 1, 5, 10, 0, 0, 250000)},
            ["1/5/2025 10:00", "2025", "2025-02-30 10:00:00", "2025-01-05 24:00:00"],
        ),
    ],
)
def test_parse_as_returns_null_for_invalid_input(
    check, data_type, readable, unreadable
):
    check(
        "string",
        parsing.parse_as(F.col("x"), data_type),
        readable | dict.fromkeys(unreadable),
    )


def test_split_csv_line_preserves_empty_and_quoted_fields(check):
    expected = {
        ",a,,": ["", "a", "", ""],
        r'"a,b","say \"hi\"","",c\d,': ["a,b", 'say "hi"', "", r"c\d", ""],
        r'"ends with \\",x': ["ends with \\", "x"],
        ' "padded",5" nail': [' "padded"', '5" nail'],
        f'"{"x," * 50_000}"': ["x," * 50_000],
    }
    check("string", parsing.split_csv_line(F.col("x")), expected)


def test_is_json_object_requires_exactly_one_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]} ', '{"a": 1, "a": "twice"}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "12",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    check(
        "string",
        parsing.is_json_object(F.col("x")),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
