"""Date and timestamp expressions whose results do not depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearline.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_ISO_TIMESTAMP_PATTERN = (
    r"^ *\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?) *\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, which is how all tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_literal(timestamp: datetime | None) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal. Naive input is assumed to be UTC."""
    if timestamp is not None and timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def iso_micros(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset or Z to epoch microseconds; null otherwise."""
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.unix_micros(text.try_cast("timestamp"))
    )


def utc_micros(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch microseconds."""
    seconds = (timestamp - utc_literal(datetime(1970, 1, 1))).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def utc_time(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", micros, utc_literal(datetime(1970, 1, 1)))


def utc_date(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_divide(micros, MICROS_PER_DAY).cast("int"))


def micros_to_seconds(micros: Column) -> Column:
    """Convert a duration from microseconds to seconds, rounding down."""
    return floor_divide(micros, MICROS_PER_SECOND)


def month_start(timestamp_col: str) -> Column:
    """Truncate a `timestamp_ntz` column to the first day of its month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def is_watermark_behind(watermark: Column, upstream_watermark: Column) -> Column:
    """Check that upstream has a watermark and this one is null or strictly earlier; never null."""
    return upstream_watermark.isNotNull() & (
        watermark.isNull() | (watermark < upstream_watermark)
    )
