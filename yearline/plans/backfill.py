"""Backfill of archived history through the incremental jobs, one calendar month at a time.

The archive is read and staged once. Each month is then published with a single rename, oldest
first, and the caller runs its jobs before requesting the next month.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.schemas import LOADED_AT
from yearline.session import folder_writer
from yearline.sources.folders import Folder
from yearline.sources.tables import AppendTable

_MONTH_COLUMN = "backfill_month"


def _format_month(timestamp_col: str) -> Column:
    return F.format_string("%04d-%02d", F.year(timestamp_col), F.month(timestamp_col))


def _publish_staged_months(folder: Folder, staging_name: str) -> Iterator[str]:
    for partition in folder.names(staging_name):
        month = partition.removeprefix(f"{_MONTH_COLUMN}=")
        if not folder.has(f"backfill-{month}"):
            folder.publish(f"{staging_name}/{partition}", f"backfill-{month}")
        yield month


def land_by_month(lines_df: DataFrame, landing_dir: str) -> Iterator[str]:
    """Restore archived lines to the landing folder, yielding after each month of `landed_at`."""
    folder = Folder(lines_df.sparkSession, landing_dir)
    staging_name = folder.staging_name()
    with_month_df = lines_df.select(
        "line", _format_month("landed_at").alias(_MONTH_COLUMN)
    )
    with folder_writer(with_month_df, _MONTH_COLUMN) as writer:
        writer.text(f"{folder.path}/{staging_name}")
    return _publish_staged_months(folder, staging_name)


def load_by_month(records_df: DataFrame, bronze: AppendTable) -> Iterator[str]:
    """Restore archived raw rows to bronze, yielding after each month of their load timestamp."""
    bronze.widen(records_df.schema)
    staging_name = bronze.folder.staging_name()
    with_month_df = records_df.withColumn(_MONTH_COLUMN, _format_month(LOADED_AT))
    with folder_writer(with_month_df, _MONTH_COLUMN) as writer:
        writer.parquet(f"{bronze.path}/{staging_name}")
    return _publish_staged_months(bronze.folder, staging_name)
