"""Window functions that stay parallel when group sizes are skewed.

A standard window sorts each group in one task, as `apply_window_functions` does for unskewed
groups. Hot groups are range-partitioned into slices, each slice is windowed independently, and its
results are then adjusted by a carry from the preceding slices. The carry needs only the last row
of each slice, so it stays small regardless of group size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.skew import (
    plan_partitions,
    deterministic_salt,
    cap_shuffle_partitions,
)
from yearline.session import checkpoint_rows

_SLICE_COLUMN = "_slice"
_SLICE_POSITION_COLUMN = "_position_in_slice"

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    `local` evaluates the function within a slice. `carry` runs over the last row of each slice in a
    group, given its local result, and computes the state each slice needs from the others.
    `combine` merges a row's local result with its slice's carry to give the whole-group result.
    """

    local: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_preceding(amount: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(amount).over(_preceding_frame(window)), F.lit(0))


def position() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group."""
    return SlicedWindowFunction(
        local=lambda window: F.row_number().over(window).cast("long"),
        carry=_sum_preceding,
        combine=lambda local, carry: local + carry,
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in each group."""
    return SlicedWindowFunction(
        local=lambda window: F.count("*").over(_unbounded_frame(window)),
        carry=lambda local, carry_window: F.sum(local).over(
            _unbounded_frame(carry_window)
        ),
        combine=lambda local, carry: carry,
    )


def running_sum(column: str) -> SlicedWindowFunction:
    """Compute the cumulative sum of a non-null column, including the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.sum(column).over(_cumulative_frame(window)),
        carry=_sum_preceding,
        combine=lambda local, carry: local + carry,
    )


def running_max(column: str) -> SlicedWindowFunction:
    """Compute the cumulative maximum of a column, including the current row."""
    return SlicedWindowFunction(
        local=lambda window: F.max(column).over(_cumulative_frame(window)),
        carry=lambda local, carry_window: F.max(local).over(
            _preceding_frame(carry_window)
        ),
        combine=F.greatest,
    )


def lag(column: str) -> SlicedWindowFunction:
    """Get the column's value from the preceding row, even if null. The first row gets null."""
    return SlicedWindowFunction(
        local=lambda window: F.lag(column).over(window),
        carry=lambda local, carry_window: F.lag(column).over(carry_window),
        combine=lambda local, carry: F.when(
            F.col(_SLICE_POSITION_COLUMN) == 1, carry
        ).otherwise(local),
    )


def rank(column: str) -> SlicedWindowFunction:
    """Compute the 1-based rank, with gaps after ties, in a group ordered only by `column`."""
    value = F.col(column)

    def compute_carry(local: Column, carry_window: WindowSpec) -> Column:
        # A tie can span several slices; it keeps the rank from the slice where it started.
        row_offset = _sum_preceding(F.col(_SLICE_POSITION_COLUMN), carry_window)
        prev_value = F.lag(value).over(carry_window)
        starts_new_rank = (row_offset == 0) | ~value.eqNullSafe(prev_value)
        prev_rank = F.max(F.when(starts_new_rank, row_offset + local)).over(
            _preceding_frame(carry_window)
        )
        return F.struct(
            row_offset.alias("rows"), prev_value.alias("value"), prev_rank.alias("rank")
        )

    def combine(local: Column, carry: Column) -> Column:
        tied_rank = F.when(value.eqNullSafe(carry["value"]), carry["rank"])
        return F.coalesce(tied_rank, carry["rows"] + local).cast("int")

    return SlicedWindowFunction(
        lambda window: F.rank().over(window), compute_carry, combine
    )


def apply_window_functions(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    window_functions: dict[str, SlicedWindowFunction],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one column per window function, partitioned by `group_keys` and sorted by `order`.

    Skew detection requires a lightweight scan of the group keys. If `df` is expensive to compute,
    pass the materialized DataFrame it was reduced from as `sized_by` to scan that instead.
    """

    def apply_standard_windows(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order)
        return input_df.withColumns(
            {name: func.local(window) for name, func in window_functions.items()}
        )

    if sized_by is not None:
        plan = plan_partitions(sized_by, group_keys)
        if plan.hot is None:
            return apply_standard_windows(plan.placed(df))
        df = checkpoint_rows(df)
    plan = plan_partitions(df, group_keys)
    if (hot_keys := plan.hot) is None:
        return apply_standard_windows(plan.placed(df))
    num_slices = cap_shuffle_partitions(
        df.sparkSession, hot_keys.total_slices, plan.tasks
    )
    sliced_df = _apply_sliced_windows(
        df.filter(hot_keys.contains), group_keys, order, window_functions, num_slices
    )
    return apply_standard_windows(
        plan.placed(df.filter(~hot_keys.contains))
    ).unionByName(sliced_df)


def _apply_sliced_windows(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    window_functions: dict[str, SlicedWindowFunction],
    num_slices: int,
) -> DataFrame:
    local_window = Window.partitionBy(_SLICE_COLUMN, *group_keys).orderBy(*order)
    # Range boundaries are sampled, so checkpoint to ensure both consumers see the same slices.
    windowed_df = checkpoint_rows(
        df.withColumn("_tiebreak", deterministic_salt())
        .repartitionByRange(num_slices, *group_keys, *order, "_tiebreak")
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        .drop("_tiebreak")
        .repartitionById(num_slices, _SLICE_COLUMN)
        .withColumns(
            {
                **{
                    name: func.local(local_window)
                    for name, func in window_functions.items()
                },
                _SLICE_POSITION_COLUMN: F.row_number().over(local_window),
                "_ends_slice": F.lead(_SLICE_COLUMN).over(local_window).isNull(),
            }
        )
    )
    carry_window = Window.partitionBy(*group_keys).orderBy(_SLICE_COLUMN)
    carry_df = windowed_df.filter("_ends_slice").select(
        *group_keys,
        _SLICE_COLUMN,
        *(
            func.carry(F.col(name), carry_window).alias(f"_carry_{name}")
            for name, func in window_functions.items()
        ),
    )
    # Slices are contiguous ranges, so there is at most one carry per slice plus one per hot group.
    return lookup_join(
        windowed_df, broadcast_if_small(carry_df), [*group_keys, _SLICE_COLUMN]
    ).select(
        *df.columns,
        *(
            func.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
            for name, func in window_functions.items()
        ),
    )


def rank_within_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    measure: str,
    rank_column: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Rank the rows in each group by `measure` descending.

    Ties share a rank and leave a gap, NaN ranks first and nulls tie for last place.
    """
    order = [F.desc_nulls_last(measure)]
    return apply_window_functions(
        df, group_keys, order, {rank_column: rank(measure)}, sized_by
    )


def with_previous_value(
    df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[str],
    measure: str,
    lag_column: str,
) -> DataFrame:
    """Add the preceding row's `measure` within each series, ordered ascending with nulls first."""
    return apply_window_functions(df, series_keys, order, {lag_column: lag(measure)})


def exact_medians(
    df: DataFrame,
    group_keys: Sequence[str],
    measure: str,
    median_column: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median and `value_count` of each group's non-null values.

    For an even count, the two middle values are averaged. Unlike Spark's `median`, this never holds
    all the values of a group in memory.
    """
    non_null_df = df.select(*group_keys, measure).filter(F.col(measure).isNotNull())
    window_functions = {"_place": position(), "_size": group_size()}
    numbered_df = apply_window_functions(
        non_null_df, group_keys, [measure], window_functions, sized_by
    )
    middle_df = numbered_df.filter((2 * F.col("_place") - F.col("_size")).between(0, 2))
    return middle_df.groupBy(*group_keys).agg(
        F.avg(measure).alias(median_column), F.max("_size").alias("value_count")
    )


def sort_with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls first and prepend a 1-based `position` column.

    Rows are numbered within each partition; only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint_rows(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    row_index = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = F.lit(list(offsets)).cast("array<bigint>")[partition_id]
    return sorted_df.select(
        (partition_offset + row_index).alias("position"), *df.columns
    )
