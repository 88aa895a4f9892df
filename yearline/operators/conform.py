"""Parse raw bronze strings into typed rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.json_text import parse_code_and_label
from yearline.functions.numbers import finite_or_null, parse_number
from yearline.functions.text import first_non_null
from yearline.operators.cleaning import (
    all_not_null,
    with_pushdown_barrier,
    trim_strings,
)
from yearline.operators.latest import keep_latest
from yearline.schemas import (
    BRONZE_SCHEMA,
    KEY_COLUMNS,
    DEDUP_ORDER,
    SILVER_SCHEMA,
    VALUE,
)

# Quarantine reason for each null key column; the first match takes precedence.
MISSING_KEY_FLAGS = {
    "country_code": "null_country",
    "indicator_code": "null_indicator",
    "year": "null_year",
}


def select_raw_fields(bronze: DataFrame) -> DataFrame:
    """Select the columns needed for conforming, as a batch handler cannot prune a stream's scan."""
    return bronze.select(BRONZE_SCHEMA.names).drop("decimal", "_source", "source")


def indicator_code() -> Column:
    """Return the `_indicator` metadata, even if blank, or the payload's code if it is null."""
    payload_code, _ = parse_code_and_label(F.col("indicator"))
    return F.trim(first_non_null("_indicator", payload_code))


@cache
def _parsed_columns(strict: bool = False) -> dict[str, Column]:
    """Build the parsing expressions for silver columns. Cached because every batch needs them."""
    country_code, country_name = parse_code_and_label(F.col("country"))
    _, indicator_name = parse_code_and_label(F.col("indicator"))
    return {
        "country_code": F.trim(country_code),
        "country_name": country_name,
        "indicator_code": indicator_code(),
        "indicator_name": indicator_name,
        "year": parse_number(F.col("date"), "int", strict),
        VALUE: parse_number(F.col("value"), "double", strict),
    }


def _key_columns() -> list[Column]:
    return [_parsed_columns()[name].alias(name) for name in KEY_COLUMNS]


def conform_records(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten, cast and trim each bronze row into the ten silver columns.

    An unparseable date or value becomes null, or fails the job if `strict`.
    """
    return trim_strings(
        bronze.withColumns(_parsed_columns(strict)).select(SILVER_SCHEMA.names)
    )


def find_rejected_fetches(bronze: DataFrame) -> DataFrame:
    """Return fetches with unparseable dates or values, with a failing row count and one example."""
    parsed_columns = _parsed_columns()
    failures = (
        F.when(
            F.col(name).isNotNull() & parsed_value.isNull(),
            F.struct(
                F.lit(name).alias("failing_column"), F.col(name).alias("failing_text")
            ),
        )
        for name, parsed_value in [
            ("date", parsed_columns["year"]),
            ("value", parsed_columns[VALUE]),
        ]
    )
    return (
        with_pushdown_barrier(
            bronze.select("_batch_id", first_non_null(*failures).alias("failure"))
        )
        .filter("failure IS NOT NULL")
        .groupBy("_batch_id")
        .agg(F.count("*").alias("failing_rows"), F.min("failure").alias("failure"))
        .select("_batch_id", "failing_rows", "failure.*")
    )


def get_keyed_records(bronze: DataFrame) -> DataFrame:
    """Return the conformed bronze rows with no null key columns."""
    return with_pushdown_barrier(conform_records(bronze)).filter(
        all_not_null(KEY_COLUMNS)
    )


def select_record_keys(bronze: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the key columns of every bronze row, even if null, followed by `extra_columns`."""
    return bronze.select(*_key_columns(), *extra_columns)


def keyed_values(
    bronze: DataFrame, columns: tuple[str, ...] = DEDUP_ORDER
) -> DataFrame:
    """Select the key followed by `columns` from bronze rows with no null key columns.

    `gdp_value` is parsed and set to null unless finite; other columns pass through unchanged.
    """
    extra_columns = (
        _parsed_columns()[name].alias(name) if name == VALUE else name
        for name in columns
    )
    keyed_df = with_pushdown_barrier(select_record_keys(bronze, *extra_columns)).filter(
        all_not_null(KEY_COLUMNS)
    )
    return (
        keyed_df.withColumn(VALUE, finite_or_null(F.col(VALUE)))
        if VALUE in columns
        else keyed_df
    )


def get_latest_values(df: DataFrame) -> DataFrame:
    """Return the value and timestamps of the latest typed row for each complete key."""
    return keep_latest(
        df.select(*KEY_COLUMNS, *DEDUP_ORDER).filter(all_not_null(KEY_COLUMNS)),
        KEY_COLUMNS,
        DEDUP_ORDER,
    )


def get_missing_key_rows(conformed_df: DataFrame) -> DataFrame:
    """Return rows with a null key column, which no merge can match, and the reason in `dq_flag`."""
    reasons = (
        F.when(F.col(key).isNull(), flag) for key, flag in MISSING_KEY_FLAGS.items()
    )
    return conformed_df.filter(~all_not_null(KEY_COLUMNS)).withColumn(
        "dq_flag", first_non_null(*reasons)
    )
