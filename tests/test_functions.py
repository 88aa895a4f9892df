"""Tests for column expressions. Malformed strings are synthetic."""

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import assert_rows, evaluate_expression, make_df
from yearline.functions import json_text, numbers, text, times


def test_parse_int_accepts_only_sign_digits_and_surrounding_spaces(spark):
    valid = {"2020": 2020, " 2020 ": 2020, "+7": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = [
        None,
        "",
        "2020Q1",
        "2020.5",
        "2020.",
        "\t2020",
        "2020\n",
        "2147483648",
        "٢٠",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(
            spark, lambda col: numbers.parse_number(col, "int"), expected
        )
        == expected
    )


def test_parse_double_accepts_exponent_but_rejects_suffix(spark):
    valid = {
        "1.5E12": 1.5e12,
        " -3 ": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        "-Infinity": -math.inf,
    }
    expected = valid | dict.fromkeys(
        [None, "", "..", "1,234", "1d", "0x1p3", "1e", "inf"]
    )
    assert (
        evaluate_expression(
            spark, lambda col: numbers.parse_number(col, "double"), expected
        )
        == expected
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})

    def parse_strict(col):
        return numbers.parse_number(col, "int", strict=True)

    assert evaluate_expression(spark, parse_strict, ["1", None]) == {"1": 1, None: None}
    with pytest.raises(PySparkException, match="Cannot read '2020Q1' as int"):
        evaluate_expression(spark, parse_strict, ["2020Q1"])


def test_percent_change_divides_by_signed_base(spark):
    cases = [
        (125, 100, 25),
        (0, 100, -100),
        (-25, -50, -50),
        (5, 0, None),
        (None, 4, None),
    ]
    df = make_df(spark, "now double, base double", [case[:2] for case in cases])
    assert_rows(df.select("*", numbers.percent_change(df["now"], df["base"])), cases)


def test_floor_divide_rounds_toward_negative_infinity(spark):
    expected = {str(number): number // 10 for number in (-11, -10, -1, 0, 9, 2**62 + 7)}
    assert (
        evaluate_expression(spark, lambda col: numbers.floor_divide(col, 10), expected)
        == expected
    )


def test_parse_code_and_label_ignores_json_formatting(spark):
    valid = {
        '{"id":" AA ","value":"Alpha"}': [" AA ", "Alpha"],
        '{"id":"","value":""}': ["", ""],
        ' { "value": "Alpha", "id": "AA" } ': ["AA", "Alpha"],
        r'{"id":"AA","value":"The \"Old\" Côte"}': ["AA", 'The "Old" Côte'],
        '{"id":7,"value":null}': ["7", None],
        '{"id":"AA","value":"x","m":{"a":1,"a":2}}': ["AA", "x"],
        '{"id":"AA","id":"BB"}': ["AA", None],
    }
    malformed = [
        None,
        "",
        "{bad",
        '{"id":"AA","value":"Al',
        '{"id":"AA"} x',
        "{'id':'AA'}",
        "[]",
    ]
    malformed += ['{"id":"AA"},{"id":"BB"}', '{"id":"AA","id":"BB"} x']
    expected = valid | dict.fromkeys(malformed, [None, None])
    assert (
        evaluate_expression(
            spark, lambda col: F.array(*json_text.parse_code_and_label(col)), expected
        )
        == expected
    )


def test_is_json_object_requires_exactly_one_object(spark):
    invalid = [
        "",
        "null",
        "1",
        '"{}"',
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a":1,}',
        '{"a":NaN}',
    ]
    expected = dict.fromkeys(["{}", ' {"a": [1, {}]} '], True) | dict.fromkeys(
        invalid, False
    )
    assert evaluate_expression(spark, json_text.is_json_object, expected) == expected


def test_member_kinds_distinguishes_strings_from_other_json_types(spark):
    line = json.dumps(
        {"a": "1", "b": 1, "c": "{}", "d": {}, "e": [""], "f": True, "g": None}
    )
    expected_types = ["string", "number", "string", "object", "array", "boolean", None]
    assert evaluate_expression(spark, json_text.member_kinds, [line]) == {
        line: expected_types
    }


def test_append_json_fields_replaces_only_top_level_field(spark):
    def append_fields(col):
        fields = F.struct(
            F.lit("new").alias("d"), F.lit(None).cast("string").alias("e")
        )
        return json_text.append_json_fields(col, fields, replacing="d")

    suffix = '"d":"new","e":null}'
    expected = {
        "{}": "{" + suffix,
        '{"d":-1.5E3}': "{" + suffix,
        '{"a":{"d":1},"d":null,"b":[2]}': '{"a":{"d":1},"b":[2],' + suffix,
        r'{"a":"$1,\"d\":2,","d":"0"}': r'{"a":"$1,\"d\":2,",' + suffix,
        '{"a":[{"d":1}],"d":2}': '{"a":[{"d":1}],"d":2,' + suffix,
    }
    assert evaluate_expression(spark, append_fields, expected) == expected


def test_protect_numbers_round_trips_and_preserves_json_validity(spark):
    valid = [
        '{"a": 1.50, "b": [-0, 1E+2 ,7], "c": "1.0, \\"2.0]", "d": {"e": true}}',
        "{}",
    ]
    malformed = [
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":.5}',
        '{"a":--1.5}',
        "{1.5:2}",
        '{"a":1.5 2.5}',
    ]

    def round_trip(col):
        protected = json_text.protect_numbers(col)
        return F.struct(
            json_text.restore_numbers(protected), json_text.is_json_object(protected)
        )

    expected = {line: (line, line in valid) for line in valid + malformed}
    assert evaluate_expression(spark, round_trip, expected) == expected


def test_json_functions_handle_very_long_strings(spark):
    line = json.dumps({"note": 'a"\\' * 100_000, "d": 1}, separators=(",", ":"))

    def get_types_after_append(col):
        return json_text.member_kinds(
            json_text.append_json_fields(
                col, F.struct(F.lit("1").alias("d")), replacing="d"
            )
        )

    assert evaluate_expression(spark, get_types_after_append, [line])[line] == [
        "string",
        "string",
    ]


def test_only_ascii_spaces_are_trimmed(spark):
    expected = {" a b ": "a b", "  ": None, "\ta": "\ta", "a ": "a ", None: None}
    assert evaluate_expression(spark, text.trimmed_or_null, expected) == expected


def test_iso_micros_requires_utc_offset(spark):
    valid = {
        "1970-01-01T00:00:01Z": 1_000_000,
        " 1970-01-01T05:30:00.25+05:30 ": 250_000,
        "1969-12-31T15:59:59.999999-08:00": -1,
    }
    invalid = [None, "1970-01-01T00:00:00", "1970-01-01", "1970-02-30T00:00:00Z", "now"]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, times.iso_micros, expected) == expected


def test_utc_functions_ignore_session_timezone_in_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 4, 30, 0, 1, tzinfo=timezone(timedelta(hours=2)))
    micros = times.utc_micros(times.utc_literal(timestamp))
    assert_rows(
        spark.range(1).select(
            times.utc_literal(timestamp), micros, times.utc_date(micros)
        ),
        [(datetime(2025, 3, 9, 2, 30, 0, 1), 1_741_487_400_000_001, date(2025, 3, 9))],
    )
