"""Tests for cleaning, lineage metadata and conforming records. Malformed rows are synthetic."""

import uuid
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import assert_rows, bronze_row, load_time, make_df
from yearline.operators import cleaning
from yearline.operators.conform import (
    conform_records,
    keyed_values,
    get_missing_key_rows,
)
from yearline.operators.lineage import (
    FETCH_METADATA_COLUMNS,
    add_fetch_metadata,
    add_load_metadata,
)
from yearline.schemas import (
    BRONZE_SCHEMA,
    DOUBLE,
    INT,
    SILVER_SCHEMA,
    VALUE,
    build_schema,
)


def test_trim_strings_trims_string_columns_regardless_of_name(spark):
    df = make_df(
        spark, "`a.b` string, n int, tags array<string>", [(" \tx ", 1, [" y "])]
    )
    assert tuple(cleaning.trim_strings(df).first()) == ("\tx", 1, [" y "])


def test_cast_to_schema_selects_reorders_and_casts_columns(spark):
    df = make_df(
        spark, "extra int, value string, year string", [(0, "1.5", "x"), (0, None, "7")]
    )
    schema = build_schema(year=INT, value=DOUBLE)
    assert_rows(cleaning.cast_to_schema(df, schema), [(None, 1.5), (7, None)])
    with pytest.raises(PySparkException, match="Cannot cast year: x"):
        cleaning.cast_to_schema(df, schema, strict=True).collect()


def test_stringify_nullable_distinguishes_zero_from_null(spark):
    df = make_df(spark, "decimal int", [(0,), (None,)])
    result_df = cleaning.stringify_nullable(df, ["decimal", "absent"])
    assert_rows(result_df, [("0", None), (None, None)])


def test_filter_equals_never_matches_null(spark):
    df = make_df(spark, "name string", [("a",), ("A",), (None,)])
    assert_rows(cleaning.filter_equals(df, "name", "a"), [("a",)])
    assert_rows(cleaning.filter_equals(df, "name", None), [])


def test_split_by_quality_accepts_only_exact_ok_flag(spark):
    rows = list(enumerate(["ok", "OK", "ok ", "", None]))
    accepted_df, rejected_df = cleaning.split_by_quality(
        make_df(spark, "id int, dq_flag string", rows)
    )
    assert_rows(accepted_df, [(0,)])
    assert_rows(rejected_df, rows[1:])


def test_default_fetch_metadata_is_constant_across_batch(spark):
    result_df = add_fetch_metadata(spark.range(50, numPartitions=4), "api", "I1")
    ((fetched_at, source, indicator, batch_id),) = set(
        result_df.select(*FETCH_METADATA_COLUMNS).collect()
    )
    assert (source, indicator) == ("api", "I1")
    assert uuid.UUID(batch_id).version == 4
    assert datetime.fromisoformat(fetched_at).utcoffset().total_seconds() == 0


def test_load_metadata_includes_timestamp_and_source(spark):
    assert_rows(
        add_load_metadata(spark.range(1), "feed", load_time(3)),
        [(0, load_time(3), "feed")],
    )


def test_conform_records_flattens_casts_and_trims(spark):
    bronze_rows = [
        bronze_row(" AA ", " 2020 ", "1.5E12", _indicator=" I9 "),
        bronze_row("BB", "2020Q1", "..", _indicator=None),
        bronze_row("CC", 2020, None, _indicator="  "),
        bronze_row("DD", 2020, 1) | {"country": "{bad"},
    ]
    conformed_df = conform_records(make_df(spark, BRONZE_SCHEMA, bronze_rows))
    assert conformed_df.schema == SILVER_SCHEMA
    assert_rows(
        conformed_df.select(
            "country_code", "country_name", "indicator_code", "year", VALUE
        ),
        [
            ("AA", "Land  AA", "I9", 2020, 1.5e12),
            ("BB", "Land BB", "I1", None, None),
            ("CC", "Land CC", "", 2020, None),
            (None, None, "I1", 2020, 1.0),
        ],
    )


def test_strict_conform_raises_on_unparseable_date(spark):
    bronze_df = make_df(spark, BRONZE_SCHEMA, [bronze_row("AA", "2020Q1", 1)])
    with pytest.raises(PySparkException, match="2020Q1"):
        conform_records(bronze_df, strict=True).collect()


def test_rows_have_complete_key_or_are_flagged_with_first_null_key_column(spark):
    no_indicator = {"_indicator": None, "indicator": None}
    bronze_rows = [
        bronze_row(None, "x", 1, **no_indicator),
        bronze_row("AA", "x", 2, **no_indicator),
        bronze_row("AA", "x", 3),
        bronze_row("", 2020, "NaN"),
    ]
    bronze_df = make_df(spark, BRONZE_SCHEMA, bronze_rows)
    assert_rows(
        get_missing_key_rows(conform_records(bronze_df)).select(VALUE, "dq_flag"),
        [(1, "null_country"), (2, "null_indicator"), (3, "null_year")],
    )
    assert_rows(keyed_values(bronze_df, (VALUE,)), [("", "I1", 2020, None)])
