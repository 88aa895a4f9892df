"""Upsert batches and streams into stored tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from yearline.operators.joins import materialize_with_size
from yearline.operators.latest import keep_latest
from yearline.operators.merge import replace_groups, upsert
from yearline.operators.skew import reduce_by_group
from yearline.session import checkpoint_rows, new_work_dir
from yearline.sources.tables import PartitionedTable
from yearline.streaming.runs import process_available_batches


def upsert_table(
    source_df: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    order: Sequence[str],
    if_greater: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest source row for each key into a table, and return those rows.

    The table is created if it does not exist. Matched rows are always updated unless `if_greater`
    is set, in which case the source must be greater on those columns. The source is read once, and
    only the affected partitions are read and rewritten.
    """
    latest_df, source_bytes = materialize_with_size(
        reduce_by_group(source_df, keys, lambda df: keep_latest(df, keys, order))
    )
    table.rewrite(
        latest_df,
        partial(upsert, keys=keys, if_greater=if_greater, source_bytes=source_bytes),
    )
    return latest_df


def stream_upsert(
    stream_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    table: PartitionedTable,
    keys: Sequence[str],
    order: Sequence[str],
    checkpoint: str,
) -> None:
    """Transform and upsert each available micro-batch.

    Within a batch, `order` selects the latest row per key; across batches, the later batch takes
    precedence. Reprocessing a batch is idempotent as long as its keys contain no nulls.
    """
    table.ensure()
    process_available_batches(
        stream_df,
        checkpoint,
        lambda batch_df, _: upsert_table(transform_fn(batch_df), table, keys, order),
    )


def replay(
    stream_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    table: PartitionedTable,
    keys: Sequence[str],
    order: Sequence[str],
) -> None:
    """Upsert a stream's full history as one batch, including previously processed rows.

    The replay starts from a new checkpoint, so the regular checkpoint remains usable.
    """
    stream_upsert(
        stream_df,
        transform_fn,
        table,
        keys,
        order,
        new_work_dir(stream_df.sparkSession),
    )


def stream_aggregate(
    aggregated_df: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    checkpoint: str,
) -> None:
    """Keep a table in sync with a streaming aggregation, replacing only the changed groups."""

    def replace_changed_groups(
        existing_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        return replace_groups(existing_df, changes_df.select(*keys), changes_df)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        # Checkpoint the batch so that each pass does not reload and update the state store.
        table.rewrite(checkpoint_rows(batch_df), replace_changed_groups)

    table.ensure()
    process_available_batches(aggregated_df, checkpoint, write_batch, "update")
