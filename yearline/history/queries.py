"""History reports that run on a directory of exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yearline.history import countries, merge_effects, revisions
from yearline.sources.exports import BRONZE_RECORDS, SILVER_OBSERVATIONS


def _read_bronze_and_silver(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return BRONZE_RECORDS.read(spark, data_dir), SILVER_OBSERVATIONS.read(
        spark, data_dir
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of every value from repeated fetches."""
    return revisions.build_version_history(BRONZE_RECORDS.read(spark, data_dir))


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of revisions between each value's first and latest fetch."""
    return revisions.revision_sizes(BRONZE_RECORDS.read(spark, data_dir))


def month_end_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of every value as of the end of each load month."""
    return revisions.month_end_snapshots(BRONZE_RECORDS.read(spark, data_dir))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the pending bronze rows would change each silver key."""
    return merge_effects.change_feed(*_read_bronze_and_silver(spark, data_dir))


def rank_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks that would change if the pending bronze rows were merged into silver."""
    return merge_effects.rank_changes(*_read_bronze_and_silver(spark, data_dir))


def rollback_recent_loads(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 4, 15)
) -> DataFrame:
    """Return the silver corrections that roll back all bronze loads at or after `since`."""
    return merge_effects.rollback_plan(*_read_bronze_and_silver(spark, data_dir), since)


def withdrawn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored observations that the feed no longer lists; merges never delete them."""
    return merge_effects.find_withdrawn_keys(*_read_bronze_and_silver(spark, data_dir))


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's current name and ISO3 code, and count variants that split rankings."""
    return countries.build_dimension(BRONZE_RECORDS.read(spark, data_dir))


def repair_missing_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country code from the ISO3 code for bronze rows with an unparseable country."""
    return countries.repair_missing_codes(*_read_bronze_and_silver(spark, data_dir))


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's historical codes, following changes to its country or ISO3 code."""
    return countries.group_linked_codes(*_read_bronze_and_silver(spark, data_dir))


def growth_across_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth per country, continuing each series across code changes."""
    bronze, silver = _read_bronze_and_silver(spark, data_dir)
    return countries.growth_by_code_group(
        silver, countries.group_linked_codes(bronze, silver)
    )
