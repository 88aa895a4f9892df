"""Audit queries that run over a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from yearline.audits import bronze, landing, marts, silver
from yearline.plans.gold import MARTS
from yearline.session import checkpoint_rows, new_work_dir
from yearline.sources.exports import (
    BRONZE_RECORDS,
    LANDING_LINES,
    REFRESH_LOG,
    SILVER_OBSERVATIONS,
)
from yearline.sources.landing import add_string_fields
from yearline.sources.tables import AppendTable


def discover_landing_schema(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """List each field in the landing files, when it first appeared and whether bronze lacks it.

    The evolved schema is saved with the table at `bronze_dir` for the next load to use.
    """
    bronze_schema = BRONZE_RECORDS.read(spark, data_dir).schema
    fields_df = checkpoint_rows(
        landing.profile_json_fields(
            LANDING_LINES.read(spark, data_dir), bronze_schema.names
        )
    )
    table = AppendTable(spark, bronze_dir or new_work_dir(spark), bronze_schema)
    table.widen(add_string_fields(table.schema(), fields_df.select("field")))
    return fields_df


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed and duplicate lines per landing file, and flag duplicate files."""
    return landing.audit_files(LANDING_LINES.read(spark, data_dir))


def preview_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten raw rows per indicator with its row count, as a post-load check."""
    return bronze.sample_per_indicator(BRONZE_RECORDS.read(spark, data_dir))


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw string patterns that would fail a strictly typed load."""
    return bronze.cast_failures(BRONZE_RECORDS.read(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, padding, cardinality and length of each string column in bronze."""
    return bronze.column_profile(BRONZE_RECORDS.read(spark, data_dir))


def batch_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each bronze batch for reloads, duplicate records and incorrect indicator tags."""
    return bronze.batch_lineage(BRONZE_RECORDS.read(spark, data_dir))


def load_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency between fetching a record and loading it into bronze, per load date."""
    return bronze.load_latency_stats(BRONZE_RECORDS.read(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving rows that would overwrite a newer fetch in an unconditional merge."""
    return bronze.late_records(BRONZE_RECORDS.read(spark, data_dir))


def fetch_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where comparing timestamps as strings picks an older fetch due to UTC offsets."""
    return bronze.find_timestamp_order_conflicts(BRONZE_RECORDS.read(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct countries and keys loaded, per indicator and month and in total."""
    return bronze.distinct_coverage(BRONZE_RECORDS.read(spark, data_dir))


def silver_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, padded or incomplete business keys in silver, which has no key constraint."""
    return silver.key_violations(SILVER_OBSERVATIONS.read(spark, data_dir))


def layer_counts_and_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts and latest load times of bronze and silver for each indicator."""
    return silver.compare_layers(
        BRONZE_RECORDS.read(spark, data_dir), SILVER_OBSERVATIONS.read(spark, data_dir)
    )


def load_accounting_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined, superseded, inserted and updated rows for each load date."""
    return silver.reconcile_daily_loads(
        BRONZE_RECORDS.read(spark, data_dir), SILVER_OBSERVATIONS.read(spark, data_dir)
    )


def stale_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each mart's watermark is behind silver and how many rows are pending."""
    return marts.staleness(
        SILVER_OBSERVATIONS.read(spark, data_dir),
        REFRESH_LOG.read(spark, data_dir),
        expected=[mart.name for mart in MARTS],
    )


def mart_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between loading rows and publishing them in each mart."""
    return marts.publication_delays(
        SILVER_OBSERVATIONS.read(spark, data_dir), REFRESH_LOG.read(spark, data_dir)
    )
