"""Run streaming queries with the `availableNow` trigger until the backlog is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from yearline.session import checkpoint_rows
from yearline.sources.tables import AppendTable


def process_available_batches(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` on each available micro-batch, blocking until all are processed.

    The next run with the same checkpoint resumes where this one stopped. An interrupted batch is
    retried under the same name, so `batch_handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{epoch_id:08d}")

    (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def append_stream(
    stream_df: DataFrame,
    table: AppendTable,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Append available rows exactly once, creating the table or evolving its schema as needed.

    In 'update' output mode, an aggregation appends a new version of each changed group.
    """
    table.widen(stream_df.schema)

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        # A duplicate append is skipped, but the batch must still run to commit its state.
        table.append(
            batch_df if output_mode == "append" else checkpoint_rows(batch_df),
            batch_name,
        )

    process_available_batches(stream_df, checkpoint, append_batch, output_mode)
