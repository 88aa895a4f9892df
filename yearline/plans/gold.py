"""Gold job that rebuilds each mart when silver has newer loads than the mart was built from.

A mart's *high-water mark* is the latest silver load timestamp included in its build. It is logged
only after the mart is written, so an interruption between the two steps costs one extra rebuild and
never leaves a mart stale.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearline.functions.times import utc_literal, utc_now
from yearline.operators.cleaning import filter_equals
from yearline.operators.joins import (
    broadcast_if_small,
    salted_lookup_join,
    build_range_filter,
)
from yearline.operators.marts import growth_mart, ranking_mart
from yearline.operators.merge import replace_groups
from yearline.operators.summaries import high_water_mark
from yearline.schemas import (
    GROWTH_MART_SCHEMA,
    LOADED_AT,
    RANKING_MART_SCHEMA,
    REFRESH_LOG_SCHEMA,
    SERIES_KEY,
)
from yearline.session import create_local_df
from yearline.sources.layouts import BY_SERIES, BY_YEAR, Layout
from yearline.sources.tables import AppendTable, PartitionedTable


@dataclass(frozen=True)
class Mart:
    """Definition of a gold table derived from silver.

    The `unit` columns form the refresh key: rows with different keys are independent, so each group
    can be rebuilt separately. The layout must co-locate the rows of each group.
    """

    name: str
    schema: StructType = field(compare=False)
    build: Callable[[DataFrame], DataFrame]
    unit: tuple[str, ...]
    layout: Layout


RANKING = Mart(
    "gold.gdp_by_country_year", RANKING_MART_SCHEMA, ranking_mart, ("year",), BY_YEAR
)
GROWTH = Mart(
    "gold.gdp_yoy_growth", GROWTH_MART_SCHEMA, growth_mart, SERIES_KEY, BY_SERIES
)
MARTS = (RANKING, GROWTH)


@dataclass(frozen=True)
class Freshness:
    """The high-water marks of silver and a mart before a refresh."""

    table_name: str
    silver_mark: datetime | None
    logged_mark: datetime | None

    @property
    def stale(self) -> bool:
        """Whether silver has a high-water mark and the mart's is missing or strictly older."""
        if self.silver_mark is None:
            return False
        return self.logged_mark is None or self.logged_mark < self.silver_mark


def last_refresh_mark(log_df: DataFrame, mart_name: str) -> DataFrame:
    """Return one row with the highest `mark` logged for a mart, which is null if never built."""
    return high_water_mark(
        filter_equals(log_df, "table_name", mart_name), "silver_max_last_updated"
    )


def logged_mark(refresh_log: AppendTable, mart: Mart) -> datetime | None:
    """Return the mart's logged high-water mark, creating the refresh log if it is missing."""
    return last_refresh_mark(refresh_log.ensure().read(), mart.name).first()["mark"]


def check_freshness(
    silver_df: DataFrame, marts: Collection[Mart], refresh_log: AppendTable
) -> list[Freshness]:
    """Compare all marts with silver in one query, creating the refresh log if it is missing."""
    log_df = refresh_log.ensure().read()
    mark_subqueries = (last_refresh_mark(log_df, mart.name).scalar() for mart in marts)
    silver_mark, *logged_marks = (
        high_water_mark(silver_df, LOADED_AT).select("mark", *mark_subqueries).first()
    )
    return [
        Freshness(mart.name, silver_mark, mark)
        for mart, mark in zip(marts, logged_marks, strict=True)
    ]


def record_refresh(
    refresh_log: AppendTable,
    mart_name: str,
    mark: datetime | None,
    now: datetime | None = None,
) -> None:
    """Log that a mart has been built from silver up to the given high-water mark."""
    refresh_log.append(
        create_local_df(
            refresh_log.spark, [(mart_name, now or utc_now(), mark)], REFRESH_LOG_SCHEMA
        )
    )


def refresh_if_stale(
    silver_df: DataFrame,
    marts: Mapping[Mart, PartitionedTable],
    refresh_log: AppendTable,
    force: bool = False,
) -> list[Freshness]:
    """Rebuild and log each stale mart independently, skipping those that are up to date.

    Replays and compactions change silver without advancing its high-water mark, so use `force` to
    rebuild after them.
    """
    statuses = check_freshness(silver_df, marts, refresh_log)
    for (mart, table), freshness in zip(marts.items(), statuses, strict=True):
        if force or freshness.stale:
            table.overwrite(mart.build(silver_df))
            record_refresh(refresh_log, mart.name, freshness.silver_mark)
    return statuses


def refresh_incrementally(
    silver_df: DataFrame,
    mart: Mart,
    table: PartitionedTable,
    refresh_log: AppendTable,
    read_partitions: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rebuild only groups with rows loaded after the mart's high-water mark, and return their keys.

    The result matches a full rebuild as long as silver changes only through loads. Pass the silver
    table's `read_around` as `read_partitions` so only those groups' partitions are read in full.
    """
    (freshness,) = check_freshness(silver_df, [mart], refresh_log)
    if not table.exists():
        freshness = replace(freshness, logged_mark=None)
    new_df = silver_df
    if freshness.logged_mark is not None:
        new_df = silver_df.filter(F.col(LOADED_AT) > utc_literal(freshness.logged_mark))
    affected_keys_df = broadcast_if_small(new_df.select(*mart.unit).distinct())

    def rebuild_groups(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        pruned_df = (read_partitions(keys_df) if read_partitions else silver_df).filter(
            build_range_filter(keys_df)
        )
        rebuilt_df = mart.build(
            salted_lookup_join(pruned_df, keys_df, mart.unit, "left_semi")
        )
        return replace_groups(
            existing_df, keys_df, rebuilt_df.select(mart.schema.names)
        )

    table.rewrite(affected_keys_df, rebuild_groups)
    if freshness.stale:
        record_refresh(refresh_log, mart.name, freshness.silver_mark)
    return affected_keys_df
