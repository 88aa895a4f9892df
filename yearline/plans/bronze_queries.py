"""Queries that run the ingestion jobs on a folder of exported tables in a new warehouse."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearline.functions.json_text import parse_code_and_label
from yearline.functions.numbers import parse_number
from yearline.functions.text import named
from yearline.operators.cleaning import stringify_nullable
from yearline.operators.lineage import FETCH_METADATA_COLUMNS
from yearline.plans import backfill, bronze
from yearline.plans.archive import archive_superseded
from yearline.plans.warehouse import Warehouse
from yearline.schemas import (
    BRONZE_SCHEMA,
    FETCHED_AT,
    LANDED_RECORD_SCHEMA,
    LOADED_AT,
    STRING,
    build_schema,
)
from yearline.session import new_work_dir
from yearline.sources import feed, landing
from yearline.sources.exports import BRONZE_RECORDS, FEED_PAGES, LANDING_LINES


def read_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each fetch by its reported page count and return the outcome of every page."""
    return feed.read_recorded_pages(FEED_PAGES.read(spark, data_dir))


def fetch_and_land_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records of successful fetches as JSON Lines with metadata, and read them back."""
    landing_dir = new_work_dir(spark)
    bronze.land_fetches(FEED_PAGES.read(spark, data_dir), landing_dir)
    lines_df = landing.read_json_lines(spark, landing_dir)
    country_id, country_name = parse_code_and_label(F.col("country"))
    indicator_id, _ = parse_code_and_label(F.col("indicator"))
    return landing.parse_lines(
        lines_df, build_schema(*LANDED_RECORD_SCHEMA, note=STRING)
    ).select(
        country_id.alias("country_id"),
        country_name.alias("country_name"),
        indicator_id.alias("indicator_id"),
        "countryiso3code",
        "date",
        parse_number(F.col("value"), "double").alias("value"),
        "decimal",
        "note",
        *FETCH_METADATA_COLUMNS,
    )


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the fetched pages on top of the existing bronze rows and summarize them per fetch."""
    warehouse = Warehouse(spark, new_work_dir(spark))
    warehouse.bronze.append(BRONZE_RECORDS.read(spark, data_dir))
    warehouse.ingest(FEED_PAGES.read(spark, data_dir))
    count_cols = ("value", "decimal", "unit")
    # `max` on strings forces a sort-based aggregation, so pre-aggregate the counts per fetch time.
    return (
        stringify_nullable(warehouse.bronze.read(), count_cols)
        .groupBy("_batch_id", FETCHED_AT)
        .agg(
            F.count("*").alias("rows"),
            *(F.count(name).alias(name) for name in count_cols),
        )
        .groupBy("_batch_id")
        .agg(
            F.sum("rows").alias("row_count"),
            *(F.sum(name).alias(f"{name}_count") for name in count_cols),
            F.max(FETCHED_AT).alias("last_fetch"),
        )
    )


def _extra_fields(records: DataFrame) -> Column:
    """Return the sorted, comma-separated names of a row's non-null fields not in `BRONZE_SCHEMA`."""
    extra_fields = [
        field for field in records.schema if field.name not in BRONZE_SCHEMA.names
    ]
    non_null_names = (
        F.when(named(field.name).isNotNull(), landing.landed_name(field))
        for field in sorted(extra_fields, key=landing.landed_name)
    )
    return F.concat_ws(",", *non_null_names)


def load_landing_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into an empty bronze table, restarting the stream for every month."""
    warehouse = Warehouse(spark, new_work_dir(spark))
    for _ in backfill.land_by_month(
        LANDING_LINES.read(spark, data_dir), warehouse.landing_dir
    ):
        warehouse.load()
    bronze_df = warehouse.bronze.ensure().read()
    country_id, _ = parse_code_and_label(F.col("country"))
    indicator_id, _ = parse_code_and_label(F.col("indicator"))
    return bronze_df.select(
        country_id.alias("country_id"),
        indicator_id.alias("indicator_id"),
        "countryiso3code",
        "date",
        parse_number(F.col("value"), "double").alias("value"),
        "decimal",
        *FETCH_METADATA_COLUMNS,
        _extra_fields(bronze_df).alias("extra_fields"),
        "source",
        LOADED_AT,
    )


def reconcile_announced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetch's reported total with the ingested rows, and list the pages to retry."""
    return (
        Warehouse(spark, new_work_dir(spark))
        .ingest(FEED_PAGES.read(spark, data_dir))
        .totals
    )


def archive_superseded_bronze(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Archive superseded bronze rows loaded before `cutoff`, and return the rows of both tables."""
    warehouse = Warehouse(spark, new_work_dir(spark))
    warehouse.bronze.append(BRONZE_RECORDS.read(spark, data_dir))
    archive_superseded(warehouse.bronze, warehouse.bronze_archive, cutoff)
    output_cols = ("country", "indicator", "date", "value", "_indicator", "_batch_id")
    retained_df, archived_df = (
        table.read().select(
            F.lit(name).alias("destination"), *output_cols, FETCHED_AT, LOADED_AT
        )
        for name, table in [
            ("bronze", warehouse.bronze),
            ("archive", warehouse.bronze_archive),
        ]
    )
    return retained_df.union(archived_df)
