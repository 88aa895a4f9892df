"""Queries that run the gold jobs on a folder of exported tables in a new warehouse."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from yearline.functions.times import utc_literal
from yearline.operators.joins import salted_lookup_join
from yearline.operators.summaries import row_count
from yearline.plans import gold
from yearline.plans.warehouse import Warehouse
from yearline.schemas import (
    GROWTH_COLUMNS,
    INT,
    LOADED_AT,
    LONG,
    STRING,
    UTC_TIME,
    build_schema,
)
from yearline.session import new_work_dir, create_local_df
from yearline.sources.exports import REFRESH_LOG, SILVER_OBSERVATIONS

_RUN_REPORT_SCHEMA = build_schema(
    run=INT,
    table_name=STRING,
    silver_mark=UTC_TIME,
    logged_mark=UTC_TIME,
    rebuilt=BooleanType(),
    log_rows=LONG,
    mart_rows=LONG,
)


def _create_warehouse_with_log(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_work_dir(spark))
    warehouse.refresh_log.append(REFRESH_LOG.read(spark, data_dir))
    return warehouse


def _run_full_refresh(spark: SparkSession, data_dir: str, mart: gold.Mart) -> DataFrame:
    warehouse = _create_warehouse_with_log(spark, data_dir)
    table = warehouse.marts[mart]
    silver_df = SILVER_OBSERVATIONS.read(spark, data_dir)
    gold.refresh_if_stale(silver_df, {mart: table}, warehouse.refresh_log)
    return table.ensure().read()


def refresh_ranking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return totals and ranks per country and year; empty unless the mart is stale."""
    return _run_full_refresh(spark, data_dir, gold.RANKING)


def refresh_growth_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return year-over-year growth per silver row; empty unless the mart is stale."""
    return _run_full_refresh(spark, data_dir, gold.GROWTH)


def _run_incremental_refresh(
    spark: SparkSession, data_dir: str, mart: gold.Mart
) -> DataFrame:
    """Restore a mart as of its logged high-water mark, then refresh it incrementally."""
    warehouse = _create_warehouse_with_log(spark, data_dir)
    table = warehouse.marts[mart]
    silver_df = SILVER_OBSERVATIONS.read(spark, data_dir)
    if mark := gold.logged_mark(warehouse.refresh_log, mart):
        loaded_at = F.col(LOADED_AT)
        table.overwrite(
            mart.build(
                silver_df.filter(loaded_at.isNull() | (loaded_at <= utc_literal(mark)))
            )
        )
    affected_keys_df = gold.refresh_incrementally(
        silver_df, mart, table, warehouse.refresh_log
    )
    return salted_lookup_join(table.read(), affected_keys_df, mart.unit, "left_semi")


def incremental_ranking_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the ranking mart rows for the years that received new data."""
    return _run_incremental_refresh(spark, data_dir, gold.RANKING)


def incremental_growth_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the growth mart rows for the series that received new data."""
    return _run_incremental_refresh(spark, data_dir, gold.GROWTH).select(
        *GROWTH_COLUMNS
    )


def _count_mart_and_log_rows(warehouse: Warehouse) -> Counter:
    """Count each mart's rows and refresh log entries in a single query."""
    combined_df = warehouse.refresh_log.read().select(
        "table_name", F.lit("log").alias("kept_in")
    )
    for mart, table in warehouse.marts.items():
        combined_df = combined_df.union(
            table.read().select(F.lit(mart.name), F.lit("mart"))
        )
    counts = row_count(combined_df, ["table_name", "kept_in"]).collect()
    return Counter({(name, source): count for name, source, count in counts})


def publish_gold_marts(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 12, 15)
) -> DataFrame:
    """Run the gold job three times and report the outcome per run and mart.

    The first run reads the rows loaded before `first_run_at`, the second reads all rows, and the
    third finds no new data.
    """
    warehouse = _create_warehouse_with_log(spark, data_dir)
    refresh_log = warehouse.refresh_log
    silver_df = SILVER_OBSERVATIONS.read(spark, data_dir)
    initial_df = silver_df.filter(F.col(LOADED_AT) < utc_literal(first_run_at))
    report_rows = []
    for run, snapshot_df in enumerate([initial_df, silver_df, silver_df], start=1):
        statuses = gold.refresh_if_stale(snapshot_df, warehouse.marts, refresh_log)
        counts = _count_mart_and_log_rows(warehouse)
        for freshness in statuses:
            name = freshness.table_name
            marks = (freshness.silver_mark, freshness.logged_mark)
            mart_row_count = (
                counts[name, "mart"] if warehouse.tables()[name].exists() else None
            )
            report_rows.append(
                (
                    run,
                    name,
                    *marks,
                    freshness.stale,
                    counts[name, "log"],
                    mart_row_count,
                )
            )
    return create_local_df(spark, report_rows, _RUN_REPORT_SCHEMA)
