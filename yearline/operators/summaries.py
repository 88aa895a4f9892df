"""Totals, counts and samples that avoid shuffling all rows of a large group into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.operators.skew import reduce_by_group

PREVIEW_ROWS = 10


def sum_by(df: DataFrame, keys: Sequence[str], measure_col: str) -> DataFrame:
    """Sum `measure_col` per key, keeping its name. The sum is null if all values are null."""
    return df.groupBy(*keys).agg(F.sum(measure_col).alias(measure_col))


def row_count(
    df: DataFrame, keys: Sequence[str] = (), output_col: str = "row_count"
) -> DataFrame:
    """Count rows per key, or all rows if no keys are given."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the inputs, with `rows_before` and `rows_after`."""
    is_after = F.col("_is_after")
    combined_df = before_df.withColumn("_is_after", F.lit(False)).union(
        after_df.select("*", F.lit(True))
    )
    count_exprs = F.count_if(~is_after).alias("rows_before"), F.count_if(
        is_after
    ).alias("rows_after")
    keys = before_df.columns
    counts_df = reduce_by_group(
        combined_df, keys, lambda df: df.groupBy(*keys).agg(*count_exprs)
    )
    return counts_df.filter("rows_before != rows_after")


def high_water_mark(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return one row with the latest timestamp as `mark`, which is null if there is none."""
    return df.agg(F.max(timestamp_col).alias("mark"))


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `num_rows` arbitrary rows, scanning as few partitions as possible."""
    return df.limit(num_rows)
