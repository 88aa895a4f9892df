"""Impact analysis of the bronze-to-silver merge: pending changes, missed deletes and rollback."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearline.functions.numbers import finite_or_null
from yearline.functions.times import utc_literal
from yearline.operators.conform import keyed_values, get_latest_values
from yearline.operators.joins import lookup_join
from yearline.operators.latest import keep_latest
from yearline.operators.ordered import rank_within_groups
from yearline.operators.summaries import row_count
from yearline.schemas import (
    CROSS_SECTION_KEY,
    FETCHED_AT,
    KEY_COLUMNS,
    LOADED_AT,
    DEDUP_ORDER,
    SERIES_KEY,
    VALUE,
)
from yearline.session import checkpoint_rows


def _latest_per_key_as_struct(df: DataFrame, alias: str) -> DataFrame:
    """Return the latest row per key as a struct, already partitioned by key for joining."""
    return get_latest_values(df).select(
        *KEY_COLUMNS, F.struct(*DEDUP_ORDER).alias(alias)
    )


def change_feed(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify the change a merge would make for each bronze key, and flag out-of-order updates."""
    new, old = F.col("new"), F.col("old")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(new[VALUE].eqNullSafe(old[VALUE]), "unchanged")
        .when(new[VALUE].isNull(), "nulled")
        .when(old[VALUE].isNull(), "filled")
        .otherwise("revised")
    )
    incoming = _latest_per_key_as_struct(keyed_values(bronze), "new")
    return incoming.join(
        _latest_per_key_as_struct(silver, "old"), list(KEY_COLUMNS), "left"
    ).select(
        *KEY_COLUMNS,
        change_type.alias("change_type"),
        old[VALUE].alias("old_value"),
        new[VALUE].alias("new_value"),
        F.coalesce(new[FETCHED_AT] < old[FETCHED_AT], F.lit(False)).alias(
            "older_than_stored"
        ),
    )


def rank_changes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return keys whose rank within their indicator and year a merge would change, add or remove."""
    incoming = _latest_per_key_as_struct(keyed_values(bronze), "new")
    states = incoming.join(
        _latest_per_key_as_struct(silver, "old"), list(KEY_COLUMNS), "full"
    ).select(
        *KEY_COLUMNS,
        finite_or_null(F.col("old")[VALUE]).alias("before"),
        finite_or_null(F.coalesce("new", "old")[VALUE]).alias("after"),
    )
    ranked = checkpointed = checkpoint_rows(states)
    for state in ("before", "after"):
        rank_col = f"rank_{state}"
        ranked = rank_within_groups(
            ranked, CROSS_SECTION_KEY, state, rank_col, sized_by=checkpointed
        ).withColumn(rank_col, F.when(F.col(state).isNotNull(), F.col(rank_col)))
    return ranked.filter(~F.equal_null("rank_before", "rank_after")).drop(
        "before", "after"
    )


def rollback_plan(bronze: DataFrame, silver: DataFrame, since: datetime) -> DataFrame:
    """Return the row to restore, or a delete action, for each key loaded at or after `since`.

    The row comes from earlier bronze loads, falling back to silver as it was before those loads.
    """
    is_rolled_back = F.col(LOADED_AT) >= utc_literal(since)
    affected = (
        keyed_values(bronze)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count_if(is_rolled_back).alias("undone_rows"),
            F.max(F.when(~is_rolled_back, F.struct(*DEDUP_ORDER))).alias("loaded"),
        )
        .filter(F.col("undone_rows") > 0)
    )
    restored = F.coalesce("loaded", "stored")
    action = (
        F.when(F.col("loaded").isNotNull(), "from_bronze")
        .when(F.col("stored").isNotNull(), "from_silver")
        .otherwise("delete")
    )
    return affected.join(
        _latest_per_key_as_struct(silver, "stored"), list(KEY_COLUMNS), "left"
    ).select(
        *KEY_COLUMNS,
        action.alias("action"),
        restored[VALUE].alias(VALUE),
        restored[FETCHED_AT].alias(FETCHED_AT),
        "undone_rows",
    )


def find_withdrawn_keys(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return silver keys missing from the latest fetch of their series but within its year range."""
    fetches = keyed_values(bronze, (FETCHED_AT,)).dropna()
    latest_fetch = F.max(FETCHED_AT).over(Window.partitionBy(*SERIES_KEY))
    year = F.col("year")
    first_year = F.col("first")
    last_year = F.col("last")
    series_with_gaps = (
        keep_latest(fetches, KEY_COLUMNS, [FETCHED_AT])
        .withColumn("latest_fetch", latest_fetch)
        .filter(F.col(FETCHED_AT) == F.col("latest_fetch"))
        .groupBy(*SERIES_KEY, "latest_fetch")
        .agg(
            F.collect_list(year).alias("listed"),
            F.min(year).alias("first"),
            F.max(year).alias("last"),
        )
        .filter(F.size("listed") <= last_year.cast("long") - first_year)
    )
    silver_counts = row_count(silver, KEY_COLUMNS, "stored_rows")
    is_withdrawn = (
        (year > first_year) & (year < last_year) & ~F.array_contains("listed", year)
    )
    withdrawn = lookup_join(silver_counts, series_with_gaps, SERIES_KEY).filter(
        is_withdrawn
    )
    return withdrawn.select(*KEY_COLUMNS, "latest_fetch", "stored_rows")
