"""Silver-layer jobs, each run in a new warehouse against a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearline.operators.conform import (
    conform_records,
    keyed_values,
    select_raw_fields,
    get_missing_key_rows,
)
from yearline.operators.joins import salted_lookup_join
from yearline.operators.skew import compute_num_tasks
from yearline.plans import backfill, silver
from yearline.plans.warehouse import Warehouse
from yearline.schemas import (
    CURRENT_VALUES_SCHEMA,
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    DEDUP_ORDER,
    SILVER_SCHEMA,
    SILVER_DEDUP_ORDER,
    VALUE,
)
from yearline.session import checkpoint_rows, new_work_dir
from yearline.sources.exports import (
    BRONZE_RECORDS,
    FLAGGED_OBSERVATIONS,
    SILVER_OBSERVATIONS,
)
from yearline.sources.layouts import BY_SERIES
from yearline.sources.tables import AppendTable, PartitionedTable
from yearline.streaming.runs import append_stream
from yearline.streaming.upserts import replay, stream_upsert, upsert_table


def _create_warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_work_dir(spark))
    warehouse.adopt(SILVER_OBSERVATIONS.read(spark, data_dir))
    return warehouse


def conform_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, cast and trim every bronze row into the ten silver columns."""
    return conform_records(BRONZE_RECORDS.read(spark, data_dir))


def create_silver_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver from the full bronze history, keeping the latest fetch for each key."""
    table = Warehouse(spark, new_work_dir(spark)).silver
    upsert_table(
        conform_records(BRONZE_RECORDS.read(spark, data_dir)),
        table,
        KEY_COLUMNS,
        SILVER_DEDUP_ORDER,
    )
    return table.read()


def refine_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-clean silver, upsert all of bronze into it, and return the result."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    bronze_stream = BRONZE_RECORDS.stream(spark, data_dir)
    silver.refine_in_full(bronze_stream, warehouse.silver, warehouse.quarantine)
    return warehouse.silver.read()


def stream_upsert_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into silver one load month at a time. Later batches overwrite matching keys."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    for _ in backfill.load_by_month(
        BRONZE_RECORDS.read(spark, data_dir), warehouse.bronze
    ):
        warehouse.refine()
    return warehouse.silver.read()


def replay_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key's value after monthly upserts and after a full replay, flagging changes.

    With monthly upserts, a late-arriving older fetch can overwrite a newer one. A replay
    deduplicates across all fetches at once.
    """
    warehouse = Warehouse(spark, new_work_dir(spark))
    bronze_table = warehouse.bronze
    values_table = PartitionedTable(
        spark, f"{warehouse.root}/silver/values", CURRENT_VALUES_SCHEMA, BY_SERIES
    )
    for _ in backfill.load_by_month(BRONZE_RECORDS.read(spark, data_dir), bronze_table):
        bronze_stream = select_raw_fields(bronze_table.stream())
        stream_upsert(
            bronze_stream,
            keyed_values,
            values_table,
            KEY_COLUMNS,
            DEDUP_ORDER,
            warehouse.progress("values"),
        )
    before_cols = [
        F.col(VALUE).alias("value_before"),
        F.col(FETCHED_AT).alias("fetch_before"),
    ]
    before_df = checkpoint_rows(
        values_table.ensure().read().select(*KEY_COLUMNS, *before_cols)
    )
    replay(
        select_raw_fields(bronze_table.stream()),
        keyed_values,
        values_table,
        KEY_COLUMNS,
        DEDUP_ORDER,
    )
    after_df = values_table.read().select(
        *KEY_COLUMNS, VALUE, F.col(FETCHED_AT).alias("fetch_after")
    )
    is_unchanged = F.equal_null("value_before", VALUE) & F.equal_null(
        "fetch_before", "fetch_after"
    )
    # On-disk size is a poor estimate of the memory needed to join or broadcast this table.
    num_partitions = max(
        compute_num_tasks(spark, after_df.count()),
        spark.sparkContext.defaultParallelism,
    )
    before_df, after_df = (
        df.repartition(num_partitions, *KEY_COLUMNS) for df in (before_df, after_df)
    )
    return before_df.join(after_df.hint("merge"), list(KEY_COLUMNS)).withColumn(
        "corrected", ~is_unchanged
    )


def reclean_silver_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and deduplicate silver's rows, merge them back in, and return the result."""
    table = _create_warehouse_with_silver(spark, data_dir).silver
    silver.reclean_table(table)
    return table.read()


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver with one cleaned row per key, and report how many rows each one replaces."""
    return silver.compact(_create_warehouse_with_silver(spark, data_dir).silver)


def split_by_quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows to an accepted or quarantine table by quality flag, and return their union."""
    warehouse = Warehouse(spark, new_work_dir(spark))
    accepted_table = AppendTable(
        spark, f"{warehouse.root}/silver/accepted", SILVER_SCHEMA
    )
    flagged_df = FLAGGED_OBSERVATIONS.read(spark, data_dir)
    silver.route_delivery(
        flagged_df, accepted_table, warehouse.quarantine, FLAGGED_OBSERVATIONS.name
    )
    accepted_df = accepted_table.read().select(
        F.lit("silver").alias("destination"), "*"
    )
    rejected_df = warehouse.quarantine.read().select(
        F.lit("quarantine").alias("destination"), "*"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def upsert_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rows that passed data quality review into silver, and return the result."""
    table = _create_warehouse_with_silver(spark, data_dir).silver
    silver.merge_delivery(FLAGGED_OBSERVATIONS.read(spark, data_dir), table)
    return table.read()


def _quarantine_exported_rows(warehouse: Warehouse, data_dir: str) -> None:
    rejected_stream = get_missing_key_rows(
        conform_records(BRONZE_RECORDS.stream(warehouse.spark, data_dir))
    )
    append_stream(
        rejected_stream, warehouse.quarantine, warehouse.progress("quarantine")
    )


def quarantine_unkeyed_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine bronze rows with an incomplete key, recording the reason for each.

    Reruns with the same `work_dir` are idempotent.
    """
    warehouse = Warehouse(spark, work_dir or new_work_dir(spark))
    _quarantine_exported_rows(warehouse, data_dir)
    return warehouse.quarantine.read()


def release_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quarantined rows with a recoverable country, and return the matching silver rows."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    _quarantine_exported_rows(warehouse, data_dir)
    released_keys_df = warehouse.release()
    return salted_lookup_join(
        warehouse.silver.read(), released_keys_df, KEY_COLUMNS, "left_semi"
    )


def load_silver_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver in strict mode, rejecting any fetch with an unparseable date or value."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    bronze_stream = BRONZE_RECORDS.stream(spark, data_dir)
    checkpoint_dir = warehouse.progress("silver")
    silver.refine(
        bronze_stream,
        warehouse.silver,
        warehouse.quarantine,
        checkpoint_dir,
        warehouse.refusals,
    )
    return warehouse.silver.read().select(*KEY_COLUMNS, VALUE, FETCHED_AT, LOADED_AT)


def backfill_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the `display_digits` and `note` columns to silver and backfill them from bronze."""
    table = _create_warehouse_with_silver(spark, data_dir).silver
    digits_mapping = silver.FeedField("display_digits", "decimal", "int")
    field_mappings = [digits_mapping, silver.FeedField("note", "note")]
    silver.backfill_columns(BRONZE_RECORDS.read(spark, data_dir), table, field_mappings)
    return table.read()
