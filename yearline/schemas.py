"""Column names, keys and table schemas shared by all layers.

Two timestamp columns have nearly the same name. `_ingestion_timestamp` is when a record was
*fetched*, as an ISO-8601 string, and determines the latest version of a value.
`ingestion_timestamp` is when it was *loaded* into bronze, in UTC, and determines whether a mart
is stale.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FETCHED_AT = "_ingestion_timestamp"
LOADED_AT = "ingestion_timestamp"
VALUE = "gdp_value"

KEY_COLUMNS = ("country_code", "indicator_code", "year")
SERIES_KEY = ("country_code", "indicator_code")
CROSS_SECTION_KEY = ("indicator_code", "year")

# Deduplication keeps the row per key that sorts highest on these columns; nulls sort lowest.
DEDUP_ORDER = (FETCHED_AT, LOADED_AT, VALUE)
SILVER_DEDUP_ORDER = (
    *DEDUP_ORDER,
    "country_name",
    "countryiso3code",
    "indicator_name",
    "_batch_id",
)

# Codes of the main indicators.
OUTPUT = "ECO.OUTPUT"
POPULATION = "DEM.PEOPLE"
EXPORTS = "TRD.EXPORTS"
IMPORTS = "TRD.IMPORTS"
PRICE_LEVEL = "PRC.LEVEL"

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
UTC_TIME = TimestampNTZType()


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable column per keyword."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in column_types.items())]
    )


def to_ntz_schema(schema: StructType) -> StructType:
    """Return the schema with top-level `TimestampType` fields converted to `TimestampNTZType`."""
    return StructType(
        [
            (
                StructField(field.name, UTC_TIME)
                if field.dataType == TimestampType()
                else field
            )
            for field in schema
        ]
    )


RESPONSES_SCHEMA = build_schema(
    response_id=LONG,
    batch_id=STRING,
    fetched_at=STRING,
    indicator_code=STRING,
    page=INT,
    http_status=INT,
    body=STRING,
)

LANDED_LINES_SCHEMA = build_schema(
    file_name=STRING, line_no=LONG, landed_at=UTC_TIME, line=STRING
)

# Fields expected in every landed record. JSON objects and numbers are stored as strings.
LANDED_RECORD_SCHEMA = build_schema(
    country=STRING,
    indicator=STRING,
    countryiso3code=STRING,
    date=STRING,
    value=STRING,
    decimal=STRING,
    _ingestion_timestamp=STRING,
    _source=STRING,
    _indicator=STRING,
    _batch_id=STRING,
)
LOAD_METADATA_SCHEMA = build_schema(ingestion_timestamp=UTC_TIME, source=STRING)
BRONZE_SCHEMA = build_schema(*LANDED_RECORD_SCHEMA, *LOAD_METADATA_SCHEMA)

SILVER_SCHEMA = build_schema(
    country_code=STRING,
    country_name=STRING,
    countryiso3code=STRING,
    indicator_code=STRING,
    indicator_name=STRING,
    year=INT,
    gdp_value=DOUBLE,
    _batch_id=STRING,
    _ingestion_timestamp=STRING,
    ingestion_timestamp=UTC_TIME,
)
QUARANTINE_SCHEMA = build_schema(*SILVER_SCHEMA, dq_flag=STRING)
REJECTED_FETCHES_SCHEMA = build_schema(
    _batch_id=STRING, failing_rows=LONG, failing_column=STRING, failing_text=STRING
)

# The key columns, both timestamps and the value, without the descriptive columns.
CURRENT_VALUES_SCHEMA = build_schema(
    *(SILVER_SCHEMA[name] for name in (*KEY_COLUMNS, *DEDUP_ORDER))
)

RANKING_MART_SCHEMA = build_schema(
    *SILVER_SCHEMA[:3], year=INT, gdp_value=DOUBLE, gdp_rank_in_year=INT
)
GROWTH_MART_SCHEMA = build_schema(
    *SILVER_SCHEMA[:7], prev_year_gdp=DOUBLE, yoy_growth_pct=DOUBLE
)
GROWTH_COLUMNS = (*KEY_COLUMNS, VALUE, "prev_year_gdp", "yoy_growth_pct")

REFRESH_LOG_SCHEMA = build_schema(
    table_name=STRING, last_refreshed_at=UTC_TIME, silver_max_last_updated=UTC_TIME
)
