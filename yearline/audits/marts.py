"""Freshness audits that use the refresh log to measure how far the marts lag behind silver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.times import is_watermark_behind, utc_micros, micros_to_seconds
from yearline.operators.summaries import high_water_mark, row_count
from yearline.schemas import LOADED_AT, STRING, build_schema
from yearline.session import checkpoint_rows, create_local_df

_WATERMARK_COLUMN = "silver_max_last_updated"


def _count_rows_by_load_time(silver: DataFrame) -> DataFrame:
    """Return the `row_count` per load time, which is all these audits need from silver."""
    return checkpoint_rows(
        row_count(silver.filter(F.col(LOADED_AT).isNotNull()), [LOADED_AT])
    )


def _range_join_loads(loads_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Join each interval to the loads in (`after`, `until`]. A null bound is open-ended.

    Intervals are exploded to one row per overlapping load day, making this an equi-join on the day.
    """
    loaded_at = F.col(LOADED_AT)
    after = F.col("after")
    until = F.col("until")

    def overlaps_interval(day: Column) -> Column:
        return day.between(
            F.coalesce(after.cast("date"), day), F.coalesce(until.cast("date"), day)
        )

    load_days = loads_df.agg(F.collect_set(loaded_at.cast("date"))).scalar()
    daily_intervals_df = intervals_df.withColumn("day", load_days).withColumn(
        "day", F.explode(F.filter("day", overlaps_interval))
    )
    in_interval = (after.isNull() | (loaded_at > after)) & (
        until.isNull() | (loaded_at <= until)
    )
    return (
        loads_df.withColumn("day", loaded_at.cast("date"))
        .join(daily_intervals_df, "day")
        .filter(in_interval)
    )


def staleness(
    silver: DataFrame, refresh_log: DataFrame, expected: Sequence[str]
) -> DataFrame:
    """Report whether each logged or expected mart is behind silver, and by how many rows."""
    loads_df = _count_rows_by_load_time(silver)
    expected_rows = [(name,) for name in expected]
    expected_df = create_local_df(
        refresh_log.sparkSession, expected_rows, build_schema(table_name=STRING)
    )
    marts_df = (
        refresh_log.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(F.max(_WATERMARK_COLUMN).alias("after"))
    )
    pending_loads_df = _range_join_loads(
        loads_df, marts_df.withColumn("until", F.lit(None).cast("timestamp_ntz"))
    )
    pending_counts_df = pending_loads_df.groupBy("table_name").agg(
        F.sum("row_count").alias("pending_rows")
    )
    return (
        marts_df.join(pending_counts_df, "table_name", "left")
        .withColumn("silver_mark", high_water_mark(loads_df, LOADED_AT).scalar())
        .select(
            "table_name",
            "silver_mark",
            F.col("after").alias("logged_mark"),
            is_watermark_behind(F.col("after"), F.col("silver_mark")).alias("stale"),
            F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
        )
    )


def _publication_intervals(refresh_log: DataFrame) -> DataFrame:
    """Return the intervals between each mart's watermarks, with their earliest `published_at`.

    The interval after the highest watermark is open-ended and has not been published.
    """
    grouped_builds = refresh_log.filter(F.col(_WATERMARK_COLUMN).isNotNull()).groupBy(
        "table_name", F.col(_WATERMARK_COLUMN).alias("until")
    )
    watermarks_df = grouped_builds.agg(
        F.min("last_refreshed_at").alias("built_at")
    ).unionByName(refresh_log.select("table_name").distinct(), allowMissingColumns=True)
    descending_window = Window.partitionBy("table_name").orderBy(
        F.desc_nulls_first("until")
    )
    return watermarks_df.select(
        "table_name",
        F.lead("until").over(descending_window).alias("after"),
        "until",
        F.min("built_at").over(descending_window).alias("published_at"),
    )


def publication_delays(silver: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Summarize the seconds from a row's load to its first publication, per mart and load month."""
    published_at = F.col("published_at")
    num_rows = F.col("row_count")
    elapsed_seconds = micros_to_seconds(
        utc_micros(published_at) - utc_micros(F.col(LOADED_AT))
    )
    delay = F.when(elapsed_seconds < 0, 0).otherwise(elapsed_seconds)
    published_rows = F.sum(F.when(published_at.isNotNull(), num_rows).otherwise(0))
    return (
        _range_join_loads(
            _count_rows_by_load_time(silver), _publication_intervals(refresh_log)
        )
        .groupBy("table_name", F.trunc("day", "month").alias("load_month"))
        .agg(
            F.sum(num_rows).alias("row_count"),
            (F.sum(num_rows) - published_rows).alias("unpublished_rows"),
            F.try_divide(F.sum(delay.cast("double") * num_rows), published_rows).alias(
                "mean_delay"
            ),
            F.max(delay).alias("max_delay"),
        )
    )
