"""Streaming monitors for duplicates, data volumes, incomplete fetches and large revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.functions.numbers import is_finite
from yearline.functions.times import iso_micros, utc_date
from yearline.operators.cleaning import with_pushdown_barrier
from yearline.operators.conform import (
    keyed_values,
    get_latest_values,
    select_raw_fields,
)
from yearline.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from yearline.operators.latest import keep_latest
from yearline.operators.skew import reduce_by_group
from yearline.schemas import (
    BRONZE_SCHEMA,
    CURRENT_VALUES_SCHEMA,
    DOUBLE,
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    SERIES_KEY,
    STRING,
    VALUE,
    build_schema,
)
from yearline.session import cached
from yearline.sources.envelopes import OK
from yearline.sources.tables import AppendTable
from yearline.streaming.runs import process_available_batches

# Deduplication key: rows that match on these raw string columns are the same record.
RECORD = build_schema(
    *(
        BRONZE_SCHEMA[name]
        for name in ("_batch_id", "country", "indicator", "date", "value")
    )
)

FETCH_INDEX = build_schema(_batch_id=STRING, append=STRING)

ALERTS = build_schema(
    *CURRENT_VALUES_SCHEMA[:3],
    _batch_id=STRING,
    gdp_value=DOUBLE,
    stored_value=DOUBLE,
    alert=STRING
)


def append_deduplicated_records(
    bronze_df: DataFrame,
    records: AppendTable,
    fetch_index: AppendTable,
    checkpoint: str,
) -> None:
    """Deduplicate a bronze stream and append new records, however late duplicates arrive.

    Without a watermark, a state store would grow into a second copy of the output, so batches are
    deduplicated against the output table instead. `fetch_index` maps each fetch to its appends, so
    only appends containing redelivered fetches are read.
    """
    dedup_keys = RECORD.names

    def append_new_records(batch_df: DataFrame, batch_name: str) -> None:
        fetch_ids_df = broadcast_if_small(batch_df.select("_batch_id").distinct())
        index_df = lookup_join(
            fetch_index.read(), fetch_ids_df, ["_batch_id"], "left_semi"
        )
        append_ids = [
            append_id for (append_id,) in index_df.select("append").distinct().collect()
        ]
        existing_df = lookup_join(
            records.read_appends(append_ids), fetch_ids_df, ["_batch_id"], "left_semi"
        )
        # Write the index first: a dangling entry is harmless, but an unindexed append is not.
        fetch_index.append(
            fetch_ids_df.withColumn("append", F.lit(batch_name)), batch_name
        )
        # A sort buffers each row once, whereas partial and final aggregation would buffer it twice.
        deduplicated_df = reduce_by_group(
            batch_df, dedup_keys, lambda df: keep_latest(df, dedup_keys, ["value"])
        )
        records.append(
            lookup_join(deduplicated_df, existing_df, dedup_keys, "left_anti"),
            batch_name,
        )

    records.ensure()
    fetch_index.ensure()
    process_available_batches(
        bronze_df.select(dedup_keys), checkpoint, append_new_records
    )


def daily_fetch_volumes(bronze_df: DataFrame) -> DataFrame:
    """Aggregate row count, null count and latest load time by UTC fetch date and `_indicator`.

    There is no watermark: late rows always count toward their fetch date, and state grows with the
    number of days and indicators rather than with the number of rows.
    """
    dated_df = bronze_df.select(
        utc_date(iso_micros(F.col(FETCHED_AT))).alias("fetch_date"),
        "_indicator",
        F.col("value").isNull().alias("is_null"),
        LOADED_AT,
    )
    return (
        with_pushdown_barrier(dated_df)
        .filter(F.col("fetch_date").isNotNull())
        .groupBy("fetch_date", "_indicator")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_null").alias("null_values"),
            F.max(LOADED_AT).alias("last_loaded"),
        )
    )


def fetch_completion(responses_df: DataFrame) -> DataFrame:
    """Report whether each fetch's received pages and records match its declared totals exactly."""
    successful_page = F.when(F.col("outcome") == OK, F.col("page"))
    record_count = F.coalesce(F.sum("record_count"), F.lit(0))
    is_complete = (
        (F.min(successful_page) == 1)
        & (F.max(successful_page) == F.max("pages"))
        & (F.count(successful_page) == F.max("pages"))
        & (record_count == F.max("total"))
    )
    return responses_df.groupBy("batch_id").agg(
        F.sum("attempts").alias("response_count"),
        F.count(successful_page).alias("good_pages"),
        record_count.alias("record_count"),
        F.max("pages").alias("declared_pages"),
        F.max("total").alias("declared_total"),
        F.coalesce(is_complete, F.lit(False)).alias("is_complete"),
    )


def detect_revision_alerts(
    incoming_df: DataFrame, silver_df: DataFrame, tolerance_pct: float = 1
) -> DataFrame:
    """Return typed rows that would null a finite silver value or change it beyond the tolerance."""
    stored_value = F.col("stored_value")
    value = F.col(VALUE)
    existing_df = get_latest_values(silver_df).select(
        *KEY_COLUMNS, value.alias("stored_value")
    )
    exceeds_tolerance = (
        F.abs(value - stored_value) * 100 > F.abs(stored_value) * tolerance_pct
    )
    return (
        salted_lookup_join(
            incoming_df, existing_df.filter(is_finite(stored_value)), KEY_COLUMNS
        )
        .filter(value.isNull() | exceeds_tolerance)
        .withColumn("alert", F.when(value.isNull(), "erased").otherwise("moved"))
    )


def append_revision_alerts(
    bronze_df: DataFrame, silver_df: DataFrame, alerts: AppendTable, checkpoint: str
) -> None:
    """Run `detect_revision_alerts` on unprocessed bronze rows and append each alert exactly once.

    Only silver rows for the series in each micro-batch are shuffled and compared.
    """

    def append_batch_alerts(batch_df: DataFrame, batch_name: str) -> None:
        with cached(keyed_values(batch_df, ("_batch_id", VALUE))) as incoming_df:
            affected_keys_df = broadcast_if_small(
                incoming_df.select(*SERIES_KEY).distinct()
            )
            affected_df = lookup_join(
                silver_df, affected_keys_df, SERIES_KEY, "left_semi"
            )
            alerts.append(detect_revision_alerts(incoming_df, affected_df), batch_name)

    alerts.ensure()
    process_available_batches(
        select_raw_fields(bronze_df), checkpoint, append_batch_alerts
    )
