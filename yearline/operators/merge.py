"""Key-based upserts and group replacement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.operators.cleaning import all_not_null, with_pushdown_barrier
from yearline.operators.joins import (
    BROADCAST_BYTES,
    broadcast_if_small,
    salted_lookup_join,
)
from yearline.operators.skew import SALT_COLUMN, plan_partitions


def _match_updates(
    union_df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return target (`_stored`) rows and unmatched source rows, with any `_update` for their key."""
    source_first_window = Window.partitionBy(*keys).orderBy("_stored")
    cumulative_window = source_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_source = F.col("_stored").isNull()
    has_key = all_not_null(keys)
    first_values = F.struct(
        *(F.first(name).over(cumulative_window).alias(name) for name in value_columns)
    )
    has_source_match = has_key & F.first("_stored").over(cumulative_window).isNull()
    match_columns = {
        "_update": F.when(is_source, F.struct(*value_columns)).when(
            has_source_match, first_values
        ),
        "_matched": is_source
        & has_key
        & F.lead("_stored").over(source_first_window).isNotNull(),
    }
    return union_df.withColumns(match_columns).filter(~F.col("_matched"))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    if_greater: Sequence[str] = (),
    source_bytes: int | None = None,
) -> DataFrame:
    """Upsert `source`, which must have one row per key, into `target` and return the result.

    Every matched target row is updated with all source values, even older or null ones, so target
    duplicates are all updated and retained. With `if_greater`, a row is updated only if the source
    row is greater in those columns. Keys containing a null never match. Unmatched source rows are
    inserted, and nothing is deleted. Columns missing from the source keep their target values.

    If `source_bytes` is within the broadcast threshold, the source is broadcast and the target is
    not shuffled. Otherwise the merge uses a full outer join or, for large inputs, a window over the
    union of both sides, which unlike a join can keep each series in one task. Target rows with hot
    keys are instead salted evenly across several tasks, with their source row replicated to each.
    """
    keys = list(keys)
    value_columns = [
        name for name in target.columns if name in source.columns and name not in keys
    ]
    update = F.col("_update")
    should_update = update.isNotNull()
    if if_greater:
        source_version = F.struct(*(update[name].alias(name) for name in if_greater))
        should_update &= F.col("_stored").isNull() | (
            source_version > F.struct(*if_greater)
        )
    merged_columns = {
        name: F.when(should_update, update[name]).otherwise(F.col(name))
        for name in value_columns
    }

    def merge_with_join(
        target_df: DataFrame, source_df: DataFrame, how: str, on: list[str] = keys
    ) -> DataFrame:
        updates_df = source_df.select(*on, F.struct(*value_columns).alias("_update"))
        joined_df = target_df.withColumn("_stored", F.lit(True)).join(
            updates_df, on, how
        )
        return joined_df.withColumns(merged_columns).select(target.columns)

    if source_bytes is not None and source_bytes <= BROADCAST_BYTES:
        matched_keys_df = target.select(keys).join(
            F.broadcast(source.select(keys)), keys, "left_semi"
        )
        inserts_df = source.select(*keys, *value_columns).join(
            F.broadcast(matched_keys_df.distinct()), keys, "left_anti"
        )
        updated_df = merge_with_join(target, F.broadcast(source), "left")
        return updated_df.unionByName(inserts_df, allowMissingColumns=True)

    # The source is only materialized, and therefore cheap to rescan, if its size was measured.
    sizing_df = (
        target
        if source_bytes is None
        else target.select(keys).union(source.select(keys))
    )
    plan = plan_partitions(sizing_df, keys)

    def merge_full_outer(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        if plan.tasks == 1 or target.isEmpty():
            return merge_with_join(target_df, source_df, "full")
        union_df = target_df.withColumn("_stored", F.lit(True)).unionByName(
            source_df.select(*keys, *value_columns), allowMissingColumns=True
        )
        with_updates_df = _match_updates(plan.placed(union_df), keys, value_columns)
        return with_updates_df.withColumns(merged_columns).select(target.columns)

    if (hot_keys := plan.hot) is None:
        return merge_full_outer(target, source)
    # The pushdown barrier lets the skewed and unskewed branches reuse the source's shuffle.
    source, hot_target_df = with_pushdown_barrier(source), target.filter(
        hot_keys.contains
    )
    hot_keys_df = broadcast_if_small(hot_target_df.select(keys).distinct())
    unskewed_df = merge_full_outer(
        target.filter(~hot_keys.contains), source.join(hot_keys_df, keys, "left_anti")
    )
    salted_df = hot_keys.dealt(hot_target_df)
    replicated_df = hot_keys.copied(source.filter(hot_keys.contains))
    return unskewed_df.union(
        merge_with_join(salted_df, replicated_df, "left", [*keys, SALT_COLUMN])
    )


def replace_groups(
    target: DataFrame, groups_df: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    """Remove the groups listed in `groups_df` from `target` and append `replacement_df`.

    Groups are matched on all columns of `groups_df` using null-safe equality.
    """
    return salted_lookup_join(
        target, groups_df, groups_df.columns, "left_anti"
    ).unionByName(replacement_df)
