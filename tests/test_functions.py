"""Test column expressions against plain Python. All edge-case strings are synthetic."""

import json
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit, struct

from loadmark.errors import SettingsError
from loadmark.functions import amounts, convert, dates, payloads, text
from tests.support import evaluate_expression, overridden


def apply_conversion(spark, inputs, conversion):
    """Map each input string to its converted value, or to "failed" if the conversion fails."""

    def build_result_struct(column):
        result = conversion(column)
        return struct(result.value.alias("value"), result.failed.alias("failed"))

    results = evaluate_expression(spark, "string", inputs, build_result_struct)
    return {
        raw: "failed" if row["failed"] else row["value"]
        for raw, row in zip(inputs, results, strict=True)
    }


def test_strip_matches_python_whitespace_handling(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    inputs = [f"{space}a{space}b{space}" for space in [*spaces, "\u200b", "\0"]] + [
        "".join(spaces)
    ]
    expected = [value.strip() or None for value in inputs]
    assert evaluate_expression(spark, "string", [*inputs, None], text.strip) == [
        *expected,
        None,
    ]


def test_backslashes_are_replaced_or_escaped(spark):
    inputs = ["a\\b\\\\", "", None]
    assert evaluate_expression(spark, "string", inputs, text.replace_backslashes) == [
        "ab",
        "",
        None,
    ]
    assert evaluate_expression(spark, "string", inputs, text.escape_backslashes) == [
        "a\\\\b\\\\\\\\",
        "",
        None,
    ]


def test_sanitize_collapses_text_to_single_line(spark):
    cases = {
        "a\r\n\tb\n": "a b ",
        "\n": " ",
        "": None,
        "nan": None,
        "None": "None",
        None: None,
    }
    assert evaluate_expression(spark, "string", cases, text.sanitize) == list(
        cases.values()
    )
    assert evaluate_expression(
        spark, "string", ["a\tb"], lambda column: text.sanitize(column, "$1\\")
    ) == ["a$1\\b"]


def test_full_match_requires_entire_string(spark):
    inputs = ["ab", "ab\n", "xab", "c"]
    matches = evaluate_expression(
        spark, "string", inputs, lambda column: text.is_full_match(column, "ab|c")
    )
    assert matches == [True, False, False, True]


@pytest.mark.parametrize("integer_type, bits", [("bigint", 64), ("int", 32)])
def test_to_integer_is_exact_across_notations(spark, integer_type, bits):
    limit = 2 ** (bits - 1)
    integer_parts = [
        "0",
        "007",
        "10",
        "9007199254740993",
        str(limit - 1),
        str(limit),
        str(limit + 1),
    ]
    fractional_parts = [
        "",
        ".",
        ".0",
        ".5",
        ".50",
        ".99999999999999999999",
        "." + "0" * 45 + "1",
    ]
    exponents = ["", "e0", "E+1", "e-1", "e3", "e19", "e46", "e-50"]
    inputs = [
        "".join(parts)
        for parts in product(
            ["", "-", " +"], integer_parts, fractional_parts, exponents
        )
    ]

    def parse_exact(literal):
        number = Fraction(literal)
        return (
            int(number)
            if number.denominator == 1 and -limit <= number < limit
            else "failed"
        )

    results = apply_conversion(
        spark, inputs, lambda column: convert.to_integer(column, integer_type)
    )
    assert results == {literal: parse_exact(literal) for literal in inputs}


def test_to_integer_rejects_invalid_input(spark):
    invalid_inputs = [
        " ",
        "abc",
        "nan",
        "inf",
        "0x2f",
        "1,5",
        "2f",
        "7\n",
        "\t7",
        "٧",
        ".",
        "1e",
        "--1",
    ]
    invalid_inputs += ["1e999999999999", "1e-999999999", "1e2147483647"]
    valid_cases = {"": None, None: None, " 7 ": 7, ".5e1": 5, "0e999999999999": 0}
    cases = dict.fromkeys(invalid_inputs, "failed") | valid_cases
    assert apply_conversion(spark, cases, convert.to_integer) == cases


def test_floats_must_be_finite_decimal_numbers(spark):
    cases = dict.fromkeys(
        ["nan", "Infinity", "2.5f", "1e400", "0x1p3", "1,5", "1\n"], "failed"
    )
    cases |= {
        "": None,
        " \t\xa0": None,
        None: None,
        " 1e3 ": 1000,
        "-.5": -0.5,
        "1e-400": 0,
    }
    assert apply_conversion(spark, cases, convert.to_float) == cases


def test_to_date_rejects_invalid_dates(spark):
    invalid_inputs = [
        "2025-02-29",
        "2025",
        "2025-1-1",
        " 2025-01-01",
        "0000-01-01",
        "2025-01-01 24:00:00",
    ]
    leap_day = date(2024, 2, 29)
    cases = dict.fromkeys(invalid_inputs, "failed") | {
        "": None,
        None: None,
        "2024-02-29": leap_day,
    }
    cases |= {"2024-02-29T23:59:59": leap_day, "2024-02-29 23:59:59Z": "failed"}
    assert apply_conversion(spark, cases, convert.to_date) == cases


def test_timestamp_without_time_zone_defaults_to_utc(spark):
    cases = {
        "2025-03-01": dates.utc(2025, 3, 1),
        "2025-03-01 10:30:00": dates.utc(2025, 3, 1, 10, 30),
        "2025-03-01T10:30:00+02:00": dates.utc(2025, 3, 1, 8, 30),
        "yesterday": "failed",
    }
    assert apply_conversion(spark, cases, convert.to_instant) == cases


TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    dates.utc(2025, 3, 9, 5, 45),
    datetime(2025, 12, 31, 23, 59, 59, 1, UTC),
]


def test_strftime_matches_python(spark):
    pattern = "%Y-%m-%d %H:%M:%S.%f%z %Z, %a %A %b %B %y %j 'at' 100%%"
    formatted = evaluate_expression(
        spark,
        "timestamp",
        [*TIMESTAMPS, None],
        lambda column: dates.strftime(column, pattern),
    )
    assert formatted == [
        *(timestamp.strftime(pattern) for timestamp in TIMESTAMPS),
        None,
    ]
    with pytest.raises(SettingsError, match="%Q"):
        dates.strftime(lit(None), "%Q")


def test_date_arithmetic_ignores_session_time_zone(spark):
    def build_date_fields(timestamp):
        day = dates.utc_date(timestamp)
        fields = (
            dates.midnight(day),
            dates.truncate_to_hour(timestamp),
            dates.add_days(timestamp, -1),
        )
        return struct(*fields, dates.date_key_to_month(dates.date_key(day)))

    for timestamp, actual in zip(
        TIMESTAMPS,
        evaluate_expression(spark, "timestamp", TIMESTAMPS, build_date_fields),
    ):
        hour = timestamp.replace(minute=0, second=0, microsecond=0)
        day_before = timestamp - timedelta(days=1)
        month = timestamp.date().replace(day=1)
        assert list(actual.values()) == [hour.replace(hour=0), hour, day_before, month]


def test_today_and_yesterday(spark):
    start_date = dates.utc_now().date()
    today, yesterday = spark.range(1).select(dates.today(), dates.yesterday()).first()
    assert start_date <= today <= dates.utc_now().date()
    assert today - yesterday == timedelta(days=1)


def test_today_and_yesterday_use_supplied_time(spark):
    now = dates.utc(2025, 3, 1, 1)
    days = spark.range(1).select(dates.today(now), dates.yesterday(now)).first()
    assert days == (date(2025, 3, 1), date(2025, 2, 28))


def test_to_date_uses_first_format_yielding_valid_date(spark):
    expected = {
        "2025-03-04 10:00:00": date(2025, 3, 4),
        "03/04/2025": date(2025, 3, 4),
        "13/04/2025": date(2025, 4, 13),
        "4.3.0001": date(1, 3, 4),
        **dict.fromkeys(
            ["02/30/2025", "3/4/2025", "03/04/0000", "03/04/2025\n", "4x3x2025", ""]
        ),
    }
    formats = "MM/dd/yyyy", "dd/MM/yyyy", "d.M.yyyy"
    actual = evaluate_expression(
        spark, "string", expected, lambda column: convert.to_date(column, formats).value
    )
    assert actual == list(expected.values())
    with pytest.raises(SettingsError, match="yy/MM"):
        convert.to_date(lit(""), ["yy/MM/dd"])


def test_clock_duration_does_not_wrap_at_24_hours(spark):
    micros = [999_999, 3_661_000_000, 360_000_000_000, None]
    formatted = evaluate_expression(spark, "bigint", micros, dates.clock_duration)
    assert formatted == ["00:00:00", "01:01:01", "100:00:00", None]


def test_amount_arithmetic_preserves_decimal_scale(spark):
    large = Decimal("1234567890123456789.123456789012345678")
    tiny = Decimal("1e-18")

    def add_and_subtract(amount):
        other = lit(tiny)
        return array(
            amounts.add_amounts(amount, other), amounts.subtract_amounts(other, amount)
        )

    assert evaluate_expression(
        spark, amounts.AMOUNT_TYPE, [large, None], add_and_subtract
    ) == [
        [
            Decimal("1234567890123456789.123456789012345679"),
            Decimal("-1234567890123456789.123456789012345677"),
        ],
        [tiny, tiny],
    ]


def test_payload_must_be_single_strict_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "[]",
        "1",
        '"a"',
        "{",
        '{"a":1',
        '{"a":"b',
        "{a:1}",
        "{'a':1}",
    ]
    malformed += [
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\n"}',
        '{"a":1} x',
        "{}{}",
        "{},{}",
    ]
    malformed += [
        '{},{"end":0}]}',
        '{"a":1}]}',
        '{"a":"\\x"}',
        '[{"a":1}]',
        '{"a":{"b":}}',
    ]
    valid = [
        "{}",
        ' {"a":1}\n',
        '{"a":1,"a":2}',
        '{"a":{"b":1,"b":2}}',
        '{"a\\"":"\\\\"}',
    ]

    def is_parsed(payload):
        return payloads.parse_json_object(payload).isNotNull()

    cases = dict.fromkeys(malformed, False) | dict.fromkeys(valid, True)
    assert (
        dict(zip(cases, evaluate_expression(spark, "string", cases, is_parsed)))
        == cases
    )


def test_json_fields_are_not_implicitly_coerced(spark):
    values = [
        7,
        -(2**63),
        2**63,
        7.0,
        "7",
        "-7",
        "true",
        True,
        None,
        [1, None],
        {},
        '\xe9"\\',
    ]

    def extract_typed_values(payload):
        value = payloads.get_json_field(payloads.parse_json_object(payload), "m")
        integer_columns = payloads.as_integer(value), payloads.as_integer(
            value, quoted_too=True
        )
        other_columns = (
            payloads.as_string(value),
            payloads.as_boolean(value),
            payloads.array_length(value),
        )
        return struct(*integer_columns, *other_columns)

    def compute_expected(value):
        def get_if_type(expected_type, result=value):
            return result if type(value) is expected_type else None

        integer = value if get_if_type(int) and -(2**63) <= value < 2**63 else None
        return [
            integer,
            7 if value == "7" else integer,
            get_if_type(str),
            get_if_type(bool),
            get_if_type(list, 2),
        ]

    inputs = [json.dumps({"M": 0, "m": value}) for value in values]
    actual = [
        list(row.values())
        for row in evaluate_expression(spark, "string", inputs, extract_typed_values)
    ]
    assert actual == [compute_expected(value) for value in values]


def test_json_fields_are_deduplicated_and_quoted_digits_stay_strings(frame):
    payload = '{"n":1e3,"s":"1","\\u0062":false,"z":null,"a":[],"o":{},"":"{","n":2}'
    fields_df = frame("payload string", [(payload,)]).select(
        payloads.explode_json_fields(payloads.parse_json_object(col("payload")))
    )
    types_df = fields_df.select(
        payloads.as_string(fields_df.key), payloads.json_type(fields_df.value)
    )
    assert types_df.count() == 7
    assert dict(types_df.collect()) == {
        "n": "number",
        "s": "string",
        "b": "boolean",
        "z": "null",
        "a": "array",
        "o": "object",
        "": "string",
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_amounts_preserve_precision_and_raise_on_overflow(spark, ansi):
    max_amount = Decimal("9" * 20 + "." + "9" * 18)
    tiny = Decimal("1e-18")
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        values = [max_amount.copy_negate(), Decimal("2e19")]
        actual = evaluate_expression(
            spark, amounts.AMOUNT_TYPE, values, partial(amounts.add_amounts, lit(tiny))
        )
        assert actual == [
            Decimal("-" + "9" * 20 + "." + "9" * 17 + "8"),
            Decimal(f"2{1:037}e-18"),
        ]
        for overflowing_op in amounts.sum_or_zero, lambda amount: amounts.add_amounts(
            amount, amount
        ):
            with pytest.raises(Exception, match="(?i)too large|overflow|out_of_range"):
                evaluate_expression(
                    spark, amounts.AMOUNT_TYPE, [max_amount] * 2, overflowing_op
                )
