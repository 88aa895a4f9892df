"""Utilities for exploding numeric ranges into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every number from `start` to `end`, inclusive.

    An empty or null range produces no rows. Ranges are chunked and repartitioned before they are
    exploded, so a huge range is spread across many tasks and never materialized as a single array.
    """
    start, end = start.cast("long"), end.cast("long")
    chunks_df = df.filter(start <= end).select(
        "*",
        end.alias("_last"),
        F.explode(F.sequence(start, end, F.lit(_CHUNK_SIZE))).alias("_start"),
    )
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (_CHUNK_SIZE - 1), "_last")
    )
    return chunks_df.repartition(*chunks_df.columns).select(
        *df.columns, F.explode(chunk_values).alias(output_col)
    )
