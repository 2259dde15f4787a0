"""Tests for the column functions that parse raw values. Malformed inputs are synthetic."""

from collections.abc import Callable
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from scorewire.functions import encoding, json_text, text, times
from scorewire.settings import session_settings
from tests.compare import collect_rows


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper that asserts a column function's output per input, including null to null."""

    def assert_values(function: Callable[[Column], Column], expected: dict) -> None:
        expected = {None: None, **expected}
        input_df = spark.createDataFrame(
            [(value,) for value in expected], "given string"
        )
        assert (
            dict(collect_rows(input_df.select("given", function(col("given")))))
            == expected
        )

    return assert_values


@pytest.fixture(params=["UTC", "Pacific/Kiritimati"])
def any_zone(request, spark):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_base64_allows_missing_padding_and_ignores_whitespace(check):
    check(
        encoding.base64_text,
        {
            "aGk=": "hi",
            "aGk": "hi",
            "aG\r\nk=": "hi",
            "aGk=\n": "hi",
            "": "",
            "/w==": "�",
        },
    )


def test_invalid_base64_is_null(check):
    invalid = ["a", "aGk==", "aA=", "a=Gk", "aGk=aGk=", "a-_k", "="]
    check(encoding.base64_text, dict.fromkeys(invalid))


def test_only_finite_json_numbers_are_numeric(check):
    valid = {"4.50": 4.5, "-3": -3.0, "1e2": 100.0, "2.5E-1": 0.25, "-0.0": 0.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "4,5",
        "+1",
        "01",
        "1.",
        ".5",
        " 1",
        "1\n",
        "1d",
        "",
        "٣",
    ]
    check(text.finite_number, valid | dict.fromkeys(invalid))


def test_lines_split_only_on_lf_crlf_and_cr(check):
    check(
        text.split_lines,
        {
            "": [],
            "\n\n": ["", ""],
            "a\r\nb\rc\nd": ["a", "b", "c", "d"],
            "a\r\n": ["a"],
            "a\n\r": ["a", ""],
            "a\u2028b\x0b\x85": ["a\u2028b\x0b\x85"],
        },
    )


def test_birth_year_is_prefix_before_first_hyphen(check):
    prefixes = {
        "1950-03-14": "1950",
        "03/14/1950": "03/14/1950",
        " 1950-1": " 1950",
        "-5": "",
        "": "",
    }
    check(text.birth_year_text, prefixes)
    check(
        text.birth_year,
        dict.fromkeys(prefixes) | {"1950-03-14": 1950, "0050": 50, "19500-1": None},
    )


def test_loose_email_lowercases_only_ascii_and_trims_only_spaces(check):
    check(text.loose_email, {" Ann@X ": "ann@x", "\tÉVA": "\tÉva"})


def test_calendar_date_parses_date_prefix_without_time_zone_conversion(check, any_zone):
    valid = dict.fromkeys(
        ["2024-03-05", "2024-03-05T23:30:00-09:00", "2024-03-05 or so"],
        date(2024, 3, 5),
    )
    invalid = ["2024-02-30", "2024/03/05", "2024-03-051", "1709596800000", "today"]
    check(times.calendar_date, valid | dict.fromkeys(invalid))


def test_instant_requires_full_timestamp_with_time_zone(check, any_zone):
    valid = {
        "2024-03-05T10:00:00Z": utc(2024, 3, 5, 10),
        "2024-03-05T10:00:00.000001+05:30": utc(2024, 3, 5, 4, 30, 0, 1),
    }
    invalid = [
        "2024-03-05",
        "2024-03-05T10:00:00",
        "2024-03-05 10:00:00Z",
        "2024-03-05T24:00:00Z",
        "2024-03-05T10:00:60Z",
        "2023-02-29T10:00:00Z",
        "2024-03-05T10:00:00.0000001Z",
    ]
    check(times.instant, valid | dict.fromkeys(invalid))


def test_day_and_week_boundaries_use_utc(check, any_zone):
    check(
        lambda column: times.week_start(times.utc_date(times.instant(column))),
        {
            "2024-03-10T23:59:59Z": date(2024, 3, 4),
            "2024-03-10T23:59:59-01:00": date(2024, 3, 11),
            "1969-12-28T23:59:59.999999Z": date(1969, 12, 22),
        },
    )


def test_milliseconds_are_rounded_down(check):
    check(
        lambda column: times.millis_between(
            lit(utc(2024, 3, 5)), times.instant(column)
        ),
        {"2024-03-05T00:00:00.001999Z": 1, "2024-03-04T23:59:59.999999Z": -1},
    )


def test_json_tail_keeps_nested_braces(check):
    check(
        json_text.json_tail,
        {'é {"a":{}} {x': '{"a":{}} {x', "{": "{", "no brace": None},
    )


def test_field_names_returns_top_level_keys_of_complete_object(check):
    valid = {'{"a":null,"B":{"c":1}} tail': ["a", "B"], '\n{\n"a":1}': ["a"], "{}": []}
    check(
        json_text.field_names,
        valid | dict.fromkeys(['{"a":1', '[{"a":1}]', '{"a":"\t"}', ""]),
    )
