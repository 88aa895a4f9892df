"""Deduplication and top-N selection without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.operators.joins import lookup_join
from yearline.operators.skew import reduce_by_group

_ROW_NUMBER_COLUMN = "_place"


def _top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their row numbers in `_place`.

    Catalyst applies the limit both before and after the shuffle, so each input partition emits at
    most `n` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order))
    return rows.withColumn(_ROW_NUMBER_COLUMN, F.row_number().over(window)).filter(
        F.col(_ROW_NUMBER_COLUMN) <= n
    )


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key (null-safe), keeping the first row by `order` descending, nulls last."""
    return _top_n_per_key(rows, keys, order, 1).drop(_ROW_NUMBER_COLUMN)


def keep_latest_with_count(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count_column: str
) -> DataFrame:
    """Deduplicate like `keep_latest` and add the input row count for each key."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *other_columns)).alias("_latest")
    row_count = F.count("*").alias(count_column)
    aggregated_df = reduce_by_group(
        rows, keys, lambda df: df.groupBy(*keys).agg(latest, row_count)
    )
    return aggregated_df.select(*keys, "_latest.*", count_column).select(
        *rows.columns, count_column
    )


def keep_latest_n(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return up to `n` rows per key by `order` descending, breaking ties arbitrarily."""
    return _top_n_per_key(rows, keys, order, n).drop(_ROW_NUMBER_COLUMN)


def top_ranked_values(
    rows: DataFrame,
    group_keys: Sequence[str],
    measure: str,
    max_rank: int,
    rank_column: str,
) -> DataFrame:
    """The distinct values that rank at most `places` in each group, and their ranks.

    The first `places` rows of a group already show all values that make the cut. Null is unranked.
    """
    top_df = _top_n_per_key(
        rows.filter(F.col(measure).isNotNull()), group_keys, [measure], max_rank
    )
    return top_df.groupBy(*group_keys, measure).agg(
        F.min(_ROW_NUMBER_COLUMN).alias(rank_column)
    )


def top_ranked_rows(
    rows: DataFrame,
    group_keys: Sequence[str],
    measure: str,
    max_rank: int,
    rank_column: str,
) -> DataFrame:
    """Return the rows ranked at most `max_rank` in each group, including ties.

    Ranks are joined back by value, so ties of any size are neither truncated nor sorted in one task.
    """
    non_null_df = rows.filter(F.col(measure).isNotNull())
    ranks_df = top_ranked_values(
        non_null_df, group_keys, measure, max_rank, rank_column
    )
    return lookup_join(non_null_df, ranks_df, [*group_keys, measure])
