"""Ingestion job that lands fetched pages as JSON Lines and loads the append-only bronze table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearline.functions.json_text import (
    parse_document,
    restore_numbers,
    append_json_fields,
)
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.lineage import (
    FETCH_METADATA_COLUMNS,
    add_fetch_metadata,
    add_load_metadata,
)
from yearline.operators.skew import get_rows_per_task, compute_num_tasks
from yearline.operators.summaries import preview
from yearline.schemas import LOAD_METADATA_SCHEMA, STRING, build_schema
from yearline.session import checkpoint_rows
from yearline.sources import envelopes, landing
from yearline.sources.folders import Folder
from yearline.sources.tables import AppendTable
from yearline.streaming.runs import process_available_batches

logger = logging.getLogger(__name__)

# Source labels recorded in each record's fetch and load metadata.
FETCH_SOURCE = "stats_api"
LOAD_SOURCE = "stats_feed"

_PARTS_PER_TASK = 8


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run.

    Holds the failed fetches that were skipped, each fetch's reported `totals` reconciled against
    its stored rows, and the bronze table's row count and a sample.
    """

    failed_fetches: DataFrame
    totals: DataFrame
    row_count: int
    sample: DataFrame


def to_landing_lines(responses_df: DataFrame, source: str = FETCH_SOURCE) -> DataFrame:
    """Return one JSON `line` per record of valid responses, with all fields plus fetch metadata.

    `decimal` is written as a string, so its type does not depend on whether a fetch populated it.
    """
    record = F.col("record")
    parsed_record = parse_document(record, build_schema(decimal=STRING))
    records_df = envelopes.extract_protected_records(responses_df).withColumns(
        {"sent": parsed_record, "record": restore_numbers("record")}
    )
    with_metadata_df = add_fetch_metadata(
        records_df,
        source,
        indicator=F.col("indicator_code"),
        batch_id=F.col("batch_id"),
        fetched_at=F.col("fetched_at"),
    )
    # A record that is not a JSON object has no fields, so only its metadata is written.
    payload = F.when(F.col("sent").isNotNull(), record).otherwise("{}")
    decimal = restore_numbers("sent.decimal").alias("decimal")
    line = append_json_fields(
        payload, F.struct(decimal, *FETCH_METADATA_COLUMNS), replacing="decimal"
    )
    return with_metadata_df.select("batch_id", line.alias("line"))


def _warn_failed_fetches(failed_df: DataFrame) -> None:
    if examples := preview(failed_df.select("batch_id", "first_failure")).collect():
        details = ", ".join(f"{batch_id} ({failure})" for batch_id, failure in examples)
        logger.warning(
            "%d fetches failed and are left out, among them %s",
            failed_df.count(),
            details,
        )


def _repartition_responses(responses_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Return the responses for pending pages, in partitions sized by record count.

    A small fetch stays in one partition and is written as a single file. A large fetch is split
    into parts smaller than a task, to balance the load across tasks.
    """
    spark = responses_df.sparkSession
    join_keys = ["batch_id", "page", "response_id"]
    total_records = F.sum("record_count")
    rows_per_part = get_rows_per_task(spark) / _PARTS_PER_TASK
    part_counts_df = pending_df.groupBy("batch_id").agg(
        F.ceil(total_records / rows_per_part).alias("_parts")
    )
    part_id = F.pmod(F.xxhash64("page"), F.col("_parts")).alias("_part")
    parts_df = broadcast_if_small(
        lookup_join(pending_df, part_counts_df, ["batch_id"]).select(
            *join_keys, part_id
        )
    )
    num_tasks = compute_num_tasks(spark, pending_df.agg(total_records).first()[0] or 0)
    num_tasks = max(num_tasks, spark.sparkContext.defaultParallelism)
    return (
        responses_df.join(parts_df, join_keys)
        .repartition(num_tasks, "batch_id", "_part")
        .drop("_part")
    )


def land_fetches(
    responses_df: DataFrame, landing_dir: str, source: str = FETCH_SOURCE
) -> DataFrame:
    """Land the records of successful fetches not yet landed, and return each page's final response.

    If any page has no valid response, the whole fetch is skipped so it can be retried in full.
    """
    final_responses_df = checkpoint_rows(
        envelopes.get_final_page_responses(responses_df)
    )
    failed_df = envelopes.failed_fetches(final_responses_df)
    _warn_failed_fetches(failed_df)
    successful_df = lookup_join(
        final_responses_df, failed_df, ["batch_id"], "left_anti"
    )
    pending_df = checkpoint_rows(
        landing.filter_unlanded_rows(
            successful_df.filter("record_count > 0"), landing_dir
        )
    )
    lines_df = to_landing_lines(
        _repartition_responses(responses_df, pending_df), source
    )
    landing.land_json_lines(lines_df, pending_df, landing_dir)
    return final_responses_df


def get_landed_schema(bronze_schema: StructType) -> StructType:
    """Return the bronze columns that come from landing files, excluding load metadata."""
    return StructType(
        [
            field
            for field in bronze_schema
            if field.name not in LOAD_METADATA_SCHEMA.names
        ]
    )


def load_landing(
    landing_dir: str,
    bronze: AppendTable,
    checkpoint_dir: str,
    source: str = LOAD_SOURCE,
) -> None:
    """Append the lines of all unprocessed landing files to bronze exactly once, then stop.

    The schema is evolved from the same batch that is being loaded, so no new field can be missed
    between updating the table schema and reading a file.
    """

    def load_batch(lines_df: DataFrame, batch_name: str) -> None:
        schema = landing.evolve_schema(
            lines_df, get_landed_schema(bronze.schema()), LOAD_METADATA_SCHEMA.names
        )
        bronze.append(
            add_load_metadata(landing.parse_lines(lines_df, schema), source), batch_name
        )

    bronze.ensure()
    if Folder(bronze.spark, landing_dir).exists():
        process_available_batches(
            landing.stream_json_lines(bronze.spark, landing_dir),
            checkpoint_dir,
            load_batch,
        )


def ingest(
    responses_df: DataFrame, landing_dir: str, bronze: AppendTable, checkpoint_dir: str
) -> IngestReport:
    """Validate fetched pages, land them with metadata, and load them into bronze. Idempotent."""
    pages_df = land_fetches(responses_df, landing_dir)
    load_landing(landing_dir, bronze, checkpoint_dir)
    bronze_df = bronze.read()
    failed_df = envelopes.failed_fetches(pages_df)
    totals_df = envelopes.reconcile_totals(pages_df, bronze_df)
    report = IngestReport(failed_df, totals_df, bronze_df.count(), preview(bronze_df))
    logger.info(
        "Bronze holds %d rows, among them %s", report.row_count, report.sample.collect()
    )
    return report
