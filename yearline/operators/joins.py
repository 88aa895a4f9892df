"""Joins that keep partitions balanced when join keys are skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from yearline.functions.text import named
from yearline.operators.skew import SALT_COLUMN, PartitionPlan, plan_partitions
from yearline.session import checkpoint_rows

BROADCAST_BYTES = 16 * 2**20


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using null-safe equality.

    No broadcast is forced: Spark broadcasts the table if it is small enough, and otherwise splits
    skewed partitions of `df` across tasks. Skew splitting requires both sides to come directly from
    a shuffle, which is not the case for a just-aggregated table in a plain equi-join. Null-safe
    equality hashes the keys differently, which guarantees that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in key_aliases.items())
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted `lookup_join` for stored or raw rows with unbounded duplicates per key.

    Spark detects skew by compressed size, and duplicate rows compress to almost nothing, so hot
    keys are detected by row count here. Their rows are salted across several tasks, and only the
    matching rows of `table` are replicated for each salt value.
    """
    plan = plan_partitions(df, keys)
    if plan.tasks > 1 and how in ("left_semi", "left_anti"):
        return _filter_by_keys(df, table.select(*keys), how, plan)
    if hot_keys := plan.hot:
        return lookup_join(
            hot_keys.dealt(df), hot_keys.copied(table), [*keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)
    return lookup_join(df, table, keys, how)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str, plan: PartitionPlan
) -> DataFrame:
    """Semi or anti join a large DataFrame, avoiding a shuffle if `keys_df` can be broadcast.

    Otherwise a window over the union of both sides finds the matches in tasks of bounded size.
    There are always few hot keys, so their rows avoid the shuffle in either case.
    """
    keys = keys_df.columns
    keys_df, size_bytes = materialize_with_size(keys_df)
    if size_bytes <= BROADCAST_BYTES:
        return lookup_join(df, F.broadcast(keys_df), keys, how)
    if (hot_keys := plan.hot) is None:
        return _filter_by_keys_windowed(df, keys_df, how, plan)
    unskewed_df = _filter_by_keys_windowed(
        df.filter(~hot_keys.contains), keys_df, how, plan
    )
    hot_keys_df = broadcast_if_small(keys_df.filter(hot_keys.contains))
    return unskewed_df.unionByName(
        lookup_join(df.filter(hot_keys.contains), hot_keys_df, keys, how)
    )


def _filter_by_keys_windowed(
    df: DataFrame, keys_df: DataFrame, how: str, plan: PartitionPlan
) -> DataFrame:
    union_df = df.unionByName(
        keys_df.withColumn("_entry", F.lit(True)), allowMissingColumns=True
    )
    has_match = F.count("_entry").over(Window.partitionBy(*keys_df.columns)) > 0
    should_keep = F.col("_entry").isNull() & (
        has_match if how == "left_semi" else ~has_match
    )
    return (
        plan.placed(union_df)
        .withColumn("_kept", should_keep)
        .filter("_kept")
        .drop("_entry", "_kept")
    )


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and return it with an upper bound on its size in bytes."""
    checkpointed_df = checkpoint_rows(table)
    return (
        checkpointed_df,
        checkpointed_df.agg(F.sum(_estimate_row_bytes(checkpointed_df))).first()[0]
        or 0,
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as 16 bytes per column plus the length of each variable-width value."""
    size_bytes = F.lit(16 * len(df.columns)).cast("long")
    for field in df.schema:
        value = named(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            value = F.to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            continue
        size_bytes += F.coalesce(F.octet_length(value), F.lit(0))
    return size_bytes


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a table and add a broadcast hint if its size is at most `max_bytes`.

    Without this, Spark only learns the size of an aggregate after shuffling the other join side.
    """
    checkpointed_df, size_bytes = materialize_with_size(table)
    return F.broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df


def build_range_filter(keys_df: DataFrame) -> Column:
    """Build a min/max predicate selecting a superset of rows that match `keys_df` on all columns.

    Unlike a join, it is pushed down to the Parquet scan, which uses statistics to skip files.
    """
    ranges = keys_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in keys_df.columns)
    ).first()
    predicates = (
        F.col(name).isNull() | F.col(name).between(*bounds)
        for name, bounds in zip(keys_df.columns, ranges, strict=True)
    )
    return reduce(operator.and_, predicates)
