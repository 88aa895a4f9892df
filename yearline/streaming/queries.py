"""Entry points for running the streaming jobs on a directory of exported tables.

Each job stores its tables and checkpoint in `work_dir`, processes all new files, then stops and
returns its result. Pass the same `work_dir` to resume; by default a new one is used.
"""

from pyspark.sql import DataFrame, SparkSession

from yearline.operators.latest import keep_latest
from yearline.schemas import (
    CROSS_SECTION_KEY,
    CURRENT_VALUES_SCHEMA,
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    VALUE,
)
from yearline.session import new_work_dir
from yearline.sources.envelopes import get_final_page_responses
from yearline.sources.exports import BRONZE_RECORDS, FEED_PAGES, SILVER_OBSERVATIONS
from yearline.sources.layouts import BY_SERIES, build_hash_layout
from yearline.sources.tables import AppendTable, PartitionedTable
from yearline.streaming import current_values, monitors
from yearline.streaming.runs import append_stream
from yearline.streaming.upserts import stream_aggregate


def stream_newest_wins_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value per key. A late-arriving older fetch never overwrites a newer one."""
    work_dir = work_dir or new_work_dir(spark)
    values = PartitionedTable(
        spark, f"{work_dir}/values", CURRENT_VALUES_SCHEMA, BY_SERIES
    )
    bronze_df = BRONZE_RECORDS.stream(spark, data_dir)
    current_values.follow_values(bronze_df, values, f"{work_dir}/progress")
    return values.read().select(*KEY_COLUMNS, VALUE, FETCHED_AT, LOADED_AT)


def stream_growth_mart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return year-over-year growth of the current values, recomputed when a value is revised."""
    work_dir = work_dir or new_work_dir(spark)
    growth = PartitionedTable(
        spark, f"{work_dir}/growth", current_values.CURRENT_GROWTH, BY_SERIES
    )
    bronze_df = BRONZE_RECORDS.stream(spark, data_dir)
    current_values.follow_growth(bronze_df, growth, f"{work_dir}/progress")
    return growth.read().drop(FETCHED_AT, LOADED_AT)


def stream_top_ranks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the top ten countries for each indicator and year, including ties."""
    work_dir = work_dir or new_work_dir(spark)
    layout = build_hash_layout(*CROSS_SECTION_KEY)
    values = PartitionedTable(
        spark, f"{work_dir}/values", CURRENT_VALUES_SCHEMA, layout
    )
    rankings = PartitionedTable(
        spark, f"{work_dir}/leaders", current_values.TOP_COUNTRIES, layout
    )
    bronze_df = BRONZE_RECORDS.stream(spark, data_dir)
    current_values.stream_top_countries(
        bronze_df, values, rankings, f"{work_dir}/progress"
    )
    return rankings.read()


def stream_drop_redelivered(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate fetched records repeated by overlapping pages or redelivered files."""
    work_dir = work_dir or new_work_dir(spark)
    records = AppendTable(spark, f"{work_dir}/records", monitors.RECORD)
    fetch_index = AppendTable(spark, f"{work_dir}/fetch_index", monitors.FETCH_INDEX)
    bronze_df = BRONZE_RECORDS.stream(spark, data_dir)
    monitors.append_deduplicated_records(
        bronze_df, records, fetch_index, f"{work_dir}/progress"
    )
    return records.read()


def stream_daily_fetch_volumes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_stores: int = 8,
) -> DataFrame:
    """Return running record counts by fetch date and indicator, including late records.

    `state_stores` cannot change after the first run. A few suffice, since the state holds only one
    row per day and indicator.
    """
    work_dir = work_dir or new_work_dir(spark)
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", state_stores)
    counts_df = monitors.daily_fetch_volumes(
        BRONZE_RECORDS.stream(stream_session, data_dir)
    )
    volumes = PartitionedTable(
        spark, f"{work_dir}/volumes", counts_df.schema, build_hash_layout("fetch_date")
    )
    stream_aggregate(
        counts_df, volumes, ["fetch_date", "_indicator"], f"{work_dir}/progress"
    )
    return volumes.read()


def stream_fetch_completion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report whether each fetch has delivered all of its declared pages and records.

    State is keyed by page rather than by fetch, so large fetches are distributed across tasks.
    Each micro-batch appends only updated pages; the version with the most attempts is the latest.
    """
    work_dir = work_dir or new_work_dir(spark)
    responses_df = get_final_page_responses(FEED_PAGES.stream(spark, data_dir))
    pages = AppendTable(spark, f"{work_dir}/pages", responses_df.schema)
    append_stream(responses_df, pages, f"{work_dir}/progress", "update")
    return monitors.fetch_completion(
        keep_latest(pages.read(), ["batch_id", "page"], ["attempts"])
    )


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts for bronze rows that would null a silver value or change it by more than 1%."""
    work_dir = work_dir or new_work_dir(spark)
    alerts = AppendTable(spark, f"{work_dir}/alerts", monitors.ALERTS)
    bronze_df = BRONZE_RECORDS.stream(spark, data_dir)
    silver_df = SILVER_OBSERVATIONS.read(spark, data_dir)
    monitors.append_revision_alerts(
        bronze_df, silver_df, alerts, f"{work_dir}/progress"
    )
    return alerts.read()
