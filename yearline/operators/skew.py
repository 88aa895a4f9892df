"""Partition planning, skew detection and salting for groups that are too large for one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_ROWS_SETTING = "spark.yearline.hotGroupRows"
DEFAULT_HOT_ROWS = 400_000

TASK_ROWS_SETTING = "spark.yearline.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Only the largest groups are treated as hot; any other group holds under 1/10,000 of the rows.
MAX_HOT_GROUPS = 10_000
MAX_SLICES = 40_000

SALT_COLUMN = "_salt"

_SAMPLED_ROWS_AT_THRESHOLD = 50
_SLICES_AT_THRESHOLD = 8
_COARSE_COLUMNS = 2
_MAX_TASK_GROWTH = 8


@dataclass(frozen=True)
class HotGroups:
    """The hot (skewed) groups of a DataFrame and the number of slices (salt buckets) for each."""

    group_hash: Column
    slices_by_hash: dict[int, int]

    @cached_property
    def contains(self) -> Column:
        """Whether a row belongs to a hot group; never null."""
        return self.group_hash.isin(list(self.slices_by_hash))

    @property
    def slices(self) -> Column:
        """The number of salt buckets for a row's group, which is 1 unless the group is hot."""
        slices_map = F.create_map(
            *map(F.lit, chain.from_iterable(self.slices_by_hash.items()))
        )
        return F.when(self.contains, slices_map[self.group_hash]).otherwise(1)

    @property
    def total_slices(self) -> int:
        """The number of salt buckets across all hot groups, at most MAX_SLICES + MAX_HOT_GROUPS."""
        return sum(self.slices_by_hash.values())

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its group's salt buckets, stored in `SALT_COLUMN`."""
        return df.withColumn(SALT_COLUMN, F.pmod(deterministic_salt(), self.slices))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row across its group's salt buckets, to join with the output of `dealt`."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.slices - 1))
        )


def deterministic_salt() -> Column:
    """Hash each row with its input partition ID, so duplicates in different partitions differ.

    Unlike a random number or a row counter, the salt is stable across task retries.
    """
    return F.xxhash64("*", F.spark_partition_id())


@dataclass(frozen=True)
class PartitionPlan:
    """The partitioning columns, task count and hot groups for a grouped operation."""

    columns: tuple[str, ...]
    tasks: int
    hot: HotGroups | None

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition non-skewed rows so that a window or aggregation needs no further shuffle."""
        return df.repartition(self.tasks, *self.columns) if self.tasks > 1 else df


def plan_partitions(df: DataFrame, group_cols: Sequence[str]) -> PartitionPlan:
    """Plan partitions by row count. `group_cols` must be ordered from coarse to fine.

    Spark sizes tasks by compressed bytes, a poor estimate of memory use for repetitive text. Rows
    are partitioned by the first two columns, such as a series key, unless that would overload a
    task. This co-locates rows that share most of their text, so shuffles and files compress well.
    """
    coarse_plan = _estimate_partition_plan(df, group_cols[:_COARSE_COLUMNS])
    if coarse_plan.hot is None or len(group_cols) <= _COARSE_COLUMNS:
        return coarse_plan
    return _estimate_partition_plan(df, group_cols)


def reduce_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `reduce_fn` in tasks of bounded size. It must process each group independently.

    Hot groups are not repartitioned, so `reduce_fn` can shrink them map-side before its shuffle.
    """
    plan = plan_partitions(df, group_cols)
    if plan.hot is None or plan.tasks == 1:
        return reduce_fn(plan.placed(df))
    non_skewed_df = reduce_fn(plan.placed(df.filter(~plan.hot.contains)))
    return non_skewed_df.union(reduce_fn(df.filter(plan.hot.contains)))


def compute_num_tasks(spark: SparkSession, row_count: float) -> int:
    """Return the task count: one if the rows fit in a single task, otherwise at least one per core.

    Above the bypass merge threshold a shuffle buffers whole input partitions in memory, so tasks
    grow to several times their target size before the task count is allowed to exceed it.
    """
    target_tasks = math.ceil(row_count / get_rows_per_task(spark))
    if target_tasks <= 1:
        return 1
    min_tasks = math.ceil(target_tasks / _MAX_TASK_GROWTH)
    return max(
        cap_shuffle_partitions(spark, target_tasks, min_tasks),
        spark.sparkContext.defaultParallelism,
    )


def cap_shuffle_partitions(
    spark: SparkSession, target_partitions: int, min_partitions: int
) -> int:
    """Cap `target_partitions` at the larger of the bypass merge threshold and `min_partitions`.

    Up to that threshold, a shuffle writes rows straight to disk regardless of input task size.
    """
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(target_partitions, max(threshold, min_partitions))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def find_hot_groups(df: DataFrame, group_cols: Sequence[str]) -> HotGroups | None:
    """Return the groups large enough to skew a shuffle, or None if there are none.

    A hot group has more than `spark.yearline.hotGroupRows` rows, and more than half as many as an
    average shuffle partition. Sizes are estimated from a small sample of the group columns. The
    estimate only affects how a group is processed, never the result.
    """
    return _estimate_partition_plan(df, group_cols).hot


def _estimate_partition_plan(df: DataFrame, group_cols: Sequence[str]) -> PartitionPlan:
    spark = df.sparkSession
    hot_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    detection_threshold = min(hot_threshold, get_rows_per_task(spark))
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / detection_threshold)
    sampled_threshold = hot_threshold * fraction
    # Cast first: hashes depend on types, and the filter is also used on the other side of joins.
    group_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in group_cols)
    )
    # Unlike `sample`, a filter is pushed down below projections, so only sampled rows are parsed.
    sampled_counts = dict(
        df.filter(F.rand(seed=0) < fraction)
        .rollup(group_hash)
        .count()
        .filter(F.col("count") > detection_threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_GROUPS + 1)
    )
    sampled_total = sampled_counts.pop(None, 0)
    num_tasks = compute_num_tasks(spark, sampled_total / fraction)
    num_partitions = max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    skew_cutoff = max(sampled_threshold, sampled_total / num_partitions / 2)
    hot_counts = {
        key_hash: count
        for key_hash, count in sampled_counts.items()
        if count > skew_cutoff
    }
    if not hot_counts:
        return PartitionPlan(tuple(group_cols), num_tasks, None)
    slice_limit = min(4 * num_partitions, MAX_SLICES)
    slice_size = max(
        sampled_threshold / _SLICES_AT_THRESHOLD, sum(hot_counts.values()) / slice_limit
    )
    slices_by_hash = {
        key_hash: math.ceil(hot_counts[key_hash] / slice_size)
        for key_hash in hot_counts
    }
    return PartitionPlan(
        tuple(group_cols), num_tasks, HotGroups(group_hash, slices_by_hash)
    )
