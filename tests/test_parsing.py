"""Tests for parsing dates, times, numbers and CSV lines. All malformed inputs are synthetic."""

import csv
import io
import random
from itertools import product
from shiftsignal.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_time,
)
from shiftsignal.functions.text import format_decimal, literal
from tests.builders import day, make_df, parse_time_seconds, values


def parse_texts(spark, texts, expression):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(values(df, "text", expression))


def test_date_format_detection_prefers_month_first_and_rejects_invalid_dates(spark):
    expected = {
        "2025-1-5": day("2025-01-05"),
        "02/03/2025": day("2025-02-03"),
        "13/02/2025": day("2025-02-13"),
        "31.12.2024": day("2024-12-31"),
        "29-02-2024": day("2024-02-29"),
    }
    expected |= dict.fromkeys(
        ["2025-02-30", "0000-01-01", "2025-01-05\n", "2025-01", "", None]
    )
    assert parse_texts(spark, expected, parse_date("text")) == expected


def test_date_hint_restricts_format_and_unknown_hint_returns_null(spark):
    expected_by_hint = {"dd/mm/yyyy": day("2025-03-02"), None: day("2025-02-03")}
    expected_by_hint |= dict.fromkeys(["yyyy-mm-dd", "x"])
    assert (
        parse_texts(spark, expected_by_hint, parse_date("'02/03/2025'", "text"))
        == expected_by_hint
    )


def test_parses_every_minute_in_12_and_24_hour_formats(spark):
    expected = {}
    for hour, minute in product(range(24), range(60)):
        seconds = hour * 3600 + minute * 60
        expected[f"{hour}:{minute}"] = seconds
        expected[f"{hour:02}:{minute:02}:07.49"] = seconds + 7
        expected[f"{hour % 12 or 12}:{minute:02} {'ap'[hour // 12]}m"] = seconds
        expected[f"{hour % 12 or 12:02}:{minute}:7.5{'AP'[hour // 12]}M"] = seconds + 8
    assert parse_texts(spark, expected, parse_time("text")) == expected


def test_invalid_times_are_null_and_rounding_clamps_to_end_of_day(spark):
    invalid = ["24:00", "25:99", "9:60", "0:10 AM", "13:00 PM", "9:00  AM", "9", None]
    expected = dict.fromkeys(invalid)
    expected["23:59:59.9"] = parse_time_seconds("23:59:59")
    assert parse_texts(spark, expected, parse_time("text")) == expected


def test_numbers_are_parsed_strictly(spark):
    invalid = dict.fromkeys(
        ["", "NaN", "Infinity", "40%", "0,6", "1d", "0x10", "\t1", ".", "1e999"]
    )
    integers = invalid | {
        "+20": 20,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.5": None,
    }
    decimals = invalid | {".35": 0.35, "2.4e2": 240.0, "-1.": -1.0}
    assert parse_texts(spark, integers, parse_integer("text")) == integers
    assert parse_texts(spark, decimals, parse_decimal("text")) == decimals


def test_format_decimal_rounds_half_up_from_shortest_representation(spark):
    expected = {
        "7.25": "7.3",
        "0.15": "0.2",
        "-0.25": "-0.3",
        "3": "3.0",
        "1e300": "1.0E300",
    }
    assert parse_texts(spark, expected, format_decimal("double(text)", 1)) == expected


def test_literal_escapes_quotes_backslashes_and_variable_substitution(spark):
    text = "o'dd \\' \\n \" ${spark.app.name} --"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
