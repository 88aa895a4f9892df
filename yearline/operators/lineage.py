"""Lineage metadata columns that record each row's source and ingestion time."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearline.functions.times import utc_literal, utc_now
from yearline.schemas import FETCHED_AT, LOADED_AT

FETCH_METADATA_COLUMNS = (FETCHED_AT, "_source", "_indicator", "_batch_id")


def current_fetch_time() -> str:
    """Return the current UTC time as a fixed-width ISO-8601 string that sorts chronologically."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def add_fetch_metadata(
    df: DataFrame,
    source: str,
    indicator: Column | str,
    batch_id: Column | str | None = None,
    fetched_at: Column | str | None = None,
) -> DataFrame:
    """Add the four fetch metadata columns, each from a column or a batch-wide literal.

    The batch ID defaults to a new UUID and the fetch time to the current time.
    """
    values = (
        current_fetch_time() if fetched_at is None else fetched_at,
        source,
        indicator,
        str(uuid.uuid4()) if batch_id is None else batch_id,
    )
    return df.withColumns(
        dict(zip(FETCH_METADATA_COLUMNS, map(F.lit, values), strict=True))
    )


def add_load_metadata(
    df: DataFrame, source: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add a source label and a load timestamp shared by all rows (the current time by default)."""
    metadata_columns = {
        LOADED_AT: utc_literal(loaded_at or utc_now()),
        "source": F.lit(source),
    }
    return df.withColumns(metadata_columns)
