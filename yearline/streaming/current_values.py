"""Maintain tables based on the latest fetch for each key, regardless of arrival order.

The target table itself holds the state. Late rows are never dropped and merges are idempotent, so
results do not depend on restarts or micro-batch boundaries.
"""

from pyspark.sql import DataFrame

from yearline.operators.conform import (
    keyed_values,
    get_latest_values,
    select_raw_fields,
)
from yearline.operators.joins import broadcast_if_small, lookup_join
from yearline.operators.latest import top_ranked_rows
from yearline.operators.marts import growth_mart_from_unique_keys
from yearline.operators.merge import replace_groups
from yearline.schemas import (
    CROSS_SECTION_KEY,
    CURRENT_VALUES_SCHEMA,
    DOUBLE,
    INT,
    KEY_COLUMNS,
    DEDUP_ORDER,
    SERIES_KEY,
    VALUE,
    build_schema,
)
from yearline.session import cached
from yearline.sources.tables import PartitionedTable
from yearline.streaming.runs import process_available_batches
from yearline.streaming.upserts import upsert_table

CURRENT_GROWTH = build_schema(
    *CURRENT_VALUES_SCHEMA, prev_year_gdp=DOUBLE, yoy_growth_pct=DOUBLE
)
TOP_COUNTRIES = build_schema(
    *CURRENT_VALUES_SCHEMA[:3], gdp_value=DOUBLE, rank_in_year=INT
)


def _upsert_if_newer(incoming_df: DataFrame, values: PartitionedTable) -> DataFrame:
    return upsert_table(
        incoming_df, values, KEY_COLUMNS, DEDUP_ORDER, if_greater=DEDUP_ORDER
    )


def follow_values(bronze: DataFrame, values: PartitionedTable, checkpoint: str) -> None:
    """Upsert a bronze stream into `values`, updating a row only if the incoming row is newer."""

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        _upsert_if_newer(keyed_values(batch_df), values)

    values.ensure()
    process_available_batches(select_raw_fields(bronze), checkpoint, merge_batch)


def follow_growth(bronze: DataFrame, growth: PartitionedTable, checkpoint: str) -> None:
    """Update year-over-year growth by recomputing each series with incoming rows.

    Revising or inserting a year therefore also corrects the following year's growth. The table
    layout must keep each series within one partition.
    """

    def recompute_growth(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        affected_keys_df = broadcast_if_small(
            incoming_df.select(*SERIES_KEY).distinct()
        )
        affected_df = lookup_join(
            existing_df.select(incoming_df.columns),
            affected_keys_df,
            SERIES_KEY,
            "left_semi",
        )
        recomputed_df = growth_mart_from_unique_keys(
            get_latest_values(affected_df.union(incoming_df))
        )
        return lookup_join(
            existing_df, affected_keys_df, SERIES_KEY, "left_anti"
        ).unionByName(recomputed_df)

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        with cached(batch_df):
            growth.rewrite(batch_df, recompute_growth)

    growth.ensure()
    process_available_batches(keyed_values(bronze), checkpoint, merge_batch)


def stream_top_countries(
    bronze: DataFrame,
    values: PartitionedTable,
    rankings: PartitionedTable,
    checkpoint: str,
    top_n: int = 10,
) -> None:
    """Maintain the top-ranked countries for each indicator and year.

    All current values are kept in `values`, since any country may move up when a top value is
    revised downward. Only indicator-year groups with incoming rows are re-ranked.
    """

    def recompute_ranks(
        existing_df: DataFrame, affected_keys_df: DataFrame
    ) -> DataFrame:
        values_df = values.read_around(affected_keys_df).select(*KEY_COLUMNS, VALUE)
        candidates_df = lookup_join(
            values_df, affected_keys_df, CROSS_SECTION_KEY, "left_semi"
        )
        top_ranked_df = top_ranked_rows(
            candidates_df, CROSS_SECTION_KEY, VALUE, top_n, "rank_in_year"
        )
        return replace_groups(existing_df, affected_keys_df, top_ranked_df)

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        affected_keys_df = (
            _upsert_if_newer(batch_df, values).select(*CROSS_SECTION_KEY).distinct()
        )
        rankings.rewrite(broadcast_if_small(affected_keys_df), recompute_ranks)

    values.ensure()
    rankings.ensure()
    process_available_batches(keyed_values(bronze), checkpoint, merge_batch)
