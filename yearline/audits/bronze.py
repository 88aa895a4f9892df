"""Audits of the raw bronze table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.json_text import parse_code_and_label
from yearline.functions.numbers import parse_number
from yearline.functions.text import digit_pattern, is_blank, named, trimmed_or_null
from yearline.functions.times import (
    iso_micros,
    month_start,
    utc_micros,
    micros_to_seconds,
)
from yearline.operators import ordered
from yearline.operators.cleaning import with_pushdown_barrier, get_string_columns
from yearline.operators.conform import keyed_values, select_record_keys
from yearline.operators.joins import lookup_join
from yearline.operators.latest import keep_latest_n
from yearline.operators.summaries import PREVIEW_ROWS, row_count
from yearline.schemas import (
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    STRING,
    VALUE,
    build_schema,
)
from yearline.session import checkpoint_rows, create_local_df

LATE_AFTER_SECONDS = 2 * 24 * 60 * 60

# Target data type of each raw column that is parsed.
_TYPED_COLUMNS = {"date": "int", "value": "double"}

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _weighted_count_if(condition: Column) -> Column:
    """Sum `row_count` over the pre-aggregated rows that match `condition`; 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))


def sample_per_indicator(
    bronze: DataFrame, sample_size: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the most recently loaded rows for each `_indicator`, with its total row count."""
    preview_columns = ["country", "date", "value", "_batch_id", LOADED_AT]
    sample_df = keep_latest_n(
        bronze.select("_indicator", *preview_columns),
        ["_indicator"],
        [LOADED_AT],
        sample_size,
    )
    counts_df = row_count(bronze, ["_indicator"], "group_rows")
    return lookup_join(sample_df, counts_df, ["_indicator"]).select(
        "_indicator", "group_rows", *preview_columns
    )


def cast_failures(bronze: DataFrame) -> DataFrame:
    """Group unparseable dates and values by digit pattern, with counts and an example."""
    unparseable_values = (
        F.when(parse_number(F.col(name), data_type).isNull(), F.col(name)).alias(name)
        for name, data_type in _TYPED_COLUMNS.items()
    )
    return (
        with_pushdown_barrier(bronze.select("_batch_id", *unparseable_values))
        .unpivot("_batch_id", list(_TYPED_COLUMNS), "column_name", "text")
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", digit_pattern("text").alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_batch_id").alias("batch_count"),
            F.min("text").alias("example"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every string column in a single scan.

    Reports null, blank and padded row counts, the exact distinct count and the maximum length.
    """
    string_columns = get_string_columns(df)
    unpivoted_df = df.unpivot(
        [], [named(name) for name in string_columns], "column_name", "text"
    )
    text = F.col("text")
    counts = {
        "row_count": F.sum("row_count"),
        "null_rows": _weighted_count_if(text.isNull()),
        "blank_rows": _weighted_count_if(is_blank(text)),
        "padded_rows": _weighted_count_if(trimmed_or_null(text) != text),
        "distinct_values": F.count(text),
    }
    profiles_df = (
        row_count(unpivoted_df, ["column_name", "text"])
        .groupBy("column_name")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    all_columns_df = create_local_df(
        df.sparkSession,
        [(name,) for name in string_columns],
        build_schema(column_name=STRING),
    )
    return all_columns_df.join(profiles_df, "column_name", "left").fillna(
        0, list(counts)
    )


def batch_lineage(bronze: DataFrame) -> DataFrame:
    """Count each batch's rows, distinct records, loads and missing or mismatched indicator tags."""
    indicator_tag = trimmed_or_null("_indicator")
    payload_indicator, _ = parse_code_and_label(F.col("indicator"))
    loads_df = (
        row_count(bronze, ["_batch_id", LOADED_AT, "_indicator", "indicator"])
        .groupBy("_batch_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct(LOADED_AT).alias("load_count"),
            F.min(LOADED_AT).alias("first_loaded"),
            F.max(LOADED_AT).alias("last_loaded"),
            _weighted_count_if(indicator_tag.isNull()).alias("unstamped_rows"),
            _weighted_count_if(indicator_tag != F.trim(payload_indicator)).alias(
                "mismatched_rows"
            ),
        )
    )
    distinct_df = bronze.select(
        "_batch_id", "country", "indicator", "date", "value"
    ).distinct()
    joined_df = lookup_join(
        loads_df,
        row_count(distinct_df, ["_batch_id"], "distinct_records"),
        ["_batch_id"],
    )
    return joined_df.select(
        *loads_df.columns[:2], "distinct_records", *loads_df.columns[2:]
    )


def load_latency_stats(
    bronze: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute the exact median, p95 and maximum fetch-to-load latency in seconds per load date.

    Quantiles are computed from a histogram with one entry per distinct lag.
    """
    lag = micros_to_seconds(
        utc_micros(F.col(LOADED_AT)) - iso_micros(F.col(FETCHED_AT))
    )
    histogram_df = checkpoint_rows(
        row_count(bronze, [LOADED_AT, FETCHED_AT])
        .groupBy(F.col(LOADED_AT).cast("date").alias("load_date"), lag.alias("lag"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    lag = F.col("lag")
    non_null_counts_df = histogram_df.groupBy("load_date").agg(
        _weighted_count_if(lag.isNotNull()).alias("dated")
    )
    window_functions = {"up_to": ordered.running_sum("row_count")}
    cumulative_df = ordered.apply_window_functions(
        histogram_df, ["load_date"], [lag.asc_nulls_last()], window_functions
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("dated") * percent, lag))

    return (
        lookup_join(cumulative_df, non_null_counts_df, ["load_date"])
        .groupBy("load_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            _weighted_count_if(lag.isNull()).alias("undated_rows"),
            _weighted_count_if(lag > late_after_seconds).alias("late_rows"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def late_records(bronze: DataFrame) -> DataFrame:
    """Return late-arriving rows: those loaded after a `newer_fetch` of the same key.

    Fetches are sorted in ascending order within a load, so only an earlier load can raise the
    running maximum above a row's own fetch time.
    """
    timestamped_df = keyed_values(bronze, (VALUE, FETCHED_AT, LOADED_AT)).dropna(
        subset=FETCHED_AT
    )
    window_functions = {"newer_fetch": ordered.running_max(FETCHED_AT)}
    running_max_df = ordered.apply_window_functions(
        timestamped_df,
        KEY_COLUMNS,
        [LOADED_AT, FETCHED_AT],
        window_functions,
        select_record_keys(bronze),
    )
    return running_max_df.filter(F.col(FETCHED_AT) < F.col("newer_fetch"))


def find_timestamp_order_conflicts(bronze: DataFrame) -> DataFrame:
    """Find keys whose lexicographically greatest fetch timestamp is not the most recent one."""
    parsed_df = bronze.withColumn("micros", iso_micros(F.col(FETCHED_AT)))
    by_text = F.col("by_text")
    by_instant = F.col("by_instant")
    return (
        keyed_values(parsed_df, (FETCHED_AT, "micros"))
        .dropna(subset="micros")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(F.struct(FETCHED_AT, "micros")).alias("by_text"),
            F.max(F.struct("micros", FETCHED_AT)).alias("by_instant"),
        )
        .select(
            *KEY_COLUMNS,
            by_text[FETCHED_AT].alias("latest_by_text"),
            by_instant[FETCHED_AT].alias("latest_by_instant"),
            (by_instant["micros"] - by_text["micros"]).alias("gap_micros"),
        )
        .filter(F.col("gap_micros") > 0)
    )


def distinct_coverage(bronze: DataFrame) -> DataFrame:
    """Estimate distinct countries and keys per indicator and month, per indicator and overall.

    HyperLogLog sketches are built once at the finest grain, then merged to get the totals.
    """
    hashes = {
        "country_estimate": F.xxhash64("country_code"),
        "key_estimate": F.xxhash64(*KEY_COLUMNS),
    }
    sketches = (
        F.hll_sketch_agg(hashes[name], _SKETCH_BITS).alias(name) for name in hashes
    )
    monthly_df = (
        keyed_values(bronze, (LOADED_AT,))
        .groupBy("indicator_code", month_start(LOADED_AT).alias("load_month"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    totals = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashes),
    ]
    # Unlike a rollup, this returns the grand total row even for an empty table.
    return (
        monthly_df.groupBy("indicator_code", "load_month")
        .agg(*totals)
        .unionByName(
            monthly_df.groupBy("indicator_code").agg(*totals), allowMissingColumns=True
        )
        .unionByName(monthly_df.agg(*totals), allowMissingColumns=True)
    )
