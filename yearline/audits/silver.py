"""Audits of the current-state silver table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.text import trimmed_or_null
from yearline.functions.times import is_watermark_behind
from yearline.operators.cleaning import all_not_null
from yearline.operators.conform import indicator_code, select_record_keys
from yearline.operators.summaries import row_count
from yearline.schemas import KEY_COLUMNS, LOADED_AT, VALUE


def key_violations(silver: DataFrame) -> DataFrame:
    """Find duplicate, padded or incomplete keys, grouped by their trimmed values."""
    country = F.col("country_code")
    indicator = F.col("indicator_code")
    is_padded = (F.trim(country) != country) | (F.trim(indicator) != indicator)
    is_incomplete = (
        trimmed_or_null(country).isNull()
        | trimmed_or_null(indicator).isNull()
        | F.col("year").isNull()
    )
    return (
        silver.groupBy(
            F.trim(country).alias("country_code"),
            F.trim(indicator).alias("indicator_code"),
            "year",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_padded).alias("padded_rows"),
            F.count_distinct(VALUE).alias("distinct_values"),
        )
        .withColumn("incomplete_key", is_incomplete)
        .filter(
            (F.col("row_count") > 1)
            | (F.col("padded_rows") > 0)
            | F.col("incomplete_key")
        )
    )


def compare_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare each layer's row count and watermark per indicator, flagging where silver lags."""

    def tag_with_layer(df: DataFrame, indicator: Column, layer: str) -> DataFrame:
        tag = F.lit(layer).alias("layer")
        return df.select(indicator.alias("indicator_code"), LOADED_AT, tag)

    combined_df = tag_with_layer(bronze, indicator_code(), "bronze").union(
        tag_with_layer(silver, F.trim("indicator_code"), "silver")
    )
    layer_filters = {layer: F.col("layer") == layer for layer in ("bronze", "silver")}
    counts = (
        F.count_if(in_layer).alias(f"{layer}_rows")
        for layer, in_layer in layer_filters.items()
    )
    watermarks = (
        F.max(F.when(in_layer, F.col(LOADED_AT))).alias(f"{layer}_mark")
        for layer, in_layer in layer_filters.items()
    )
    is_behind = is_watermark_behind(F.col("silver_mark"), F.col("bronze_mark"))
    return (
        combined_df.groupBy("indicator_code")
        .agg(*counts, *watermarks)
        .withColumn("silver_behind", is_behind)
    )


def reconcile_daily_loads(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count merge outcomes per load date, assuming each date is upserted into silver as one batch.

    Each row is quarantined, superseded by another row with the same key, inserted or applied as an
    update. The four counts sum to the rows loaded, explaining why silver grows less than bronze.
    """
    bronze_keys_df = select_record_keys(
        bronze, F.col(LOADED_AT).cast("date").alias("load_date")
    )
    silver_keys_df = (
        silver.select(*KEY_COLUMNS).distinct().withColumn("stored", F.lit(True))
    )
    daily_counts_df = (
        row_count(bronze_keys_df, [*KEY_COLUMNS, "load_date"])
        .withColumn(
            "first_date", F.min("load_date").over(Window.partitionBy(*KEY_COLUMNS))
        )
        .join(silver_keys_df, list(KEY_COLUMNS), "left")
    )
    num_rows = F.col("row_count")
    has_complete_key = all_not_null(KEY_COLUMNS)
    is_new_key = F.col("stored").isNull() & (F.col("load_date") == F.col("first_date"))
    return daily_counts_df.groupBy("load_date").agg(
        F.sum(num_rows).alias("row_count"),
        F.sum(F.when(has_complete_key, 0).otherwise(num_rows)).alias(
            "quarantined_rows"
        ),
        F.sum(F.when(has_complete_key, num_rows - 1).otherwise(0)).alias(
            "superseded_rows"
        ),
        F.count_if(has_complete_key & is_new_key).alias("inserted_keys"),
        F.count_if(has_complete_key & ~is_new_key).alias("updated_keys"),
    )
