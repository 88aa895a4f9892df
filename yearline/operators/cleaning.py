"""Row-level cleaning and filtering. None of these transformations shuffle."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from yearline.functions.text import named
from yearline.functions.times import utc_micros, utc_time

ACCEPTED_FLAG = "ok"


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every top-level string column."""
    string_columns = set(get_string_columns(df))
    return df.select(
        [
            F.trim(named(name)).alias(name) if name in string_columns else named(name)
            for name in df.columns
        ]
    )


def cast_to_schema(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Select, order and cast columns to match `schema`.

    A value that cannot be cast becomes null, or fails the job if `strict`. Timestamps without a
    time zone are treated as UTC, regardless of the session time zone.
    """
    input_schema = df.schema

    def cast_field(field) -> Column:
        column = named(field.name)
        if input_schema[field.name].dataType == field.dataType:
            return column
        if {input_schema[field.name].dataType, field.dataType} == {
            TimestampType(),
            TimestampNTZType(),
        }:
            if field.dataType == TimestampType():
                return F.timestamp_micros(utc_micros(column)).alias(field.name)
            return utc_time(F.unix_micros(column)).alias(field.name)
        cast = column.try_cast(field.dataType)
        if strict:
            message = F.concat(
                F.lit(f"Cannot cast {field.name}: "), column.cast("string")
            )
            cast = F.coalesce(cast, F.when(column.isNotNull(), F.raise_error(message)))
        return cast.alias(field.name)

    return df.select([cast_field(field) for field in schema])


def stringify_nullable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to string, preserving nulls. Missing columns are added as null."""
    return df.withColumns(
        {
            name: (named(name) if name in df.columns else F.lit(None)).cast("string")
            for name in columns
        }
    )


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value`. Null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def split_by_quality(
    df: DataFrame, flag_column: str = "dq_flag"
) -> tuple[DataFrame, DataFrame]:
    """Split into rows flagged exactly 'ok' (flag dropped) and all other rows (flag retained)."""
    accepted_df = filter_equals(df, flag_column, ACCEPTED_FLAG).drop(flag_column)
    return accepted_df, df.filter(~F.col(flag_column).eqNullSafe(ACCEPTED_FLAG))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown into expensive upstream projections, leaving the rows unchanged.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse every row twice. It does not push filters through a nondeterministic projection.
    """
    return (
        df.select("*", F.spark_partition_id().alias("_task"))
        .filter("_task >= 0")
        .drop("_task")
    )
