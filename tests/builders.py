"""Helpers for building test data and inspecting results."""

import json
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearline.session import create_local_df


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_df(spark, tuples, schema)


def write_parquet(path: Path, schema: StructType, rows: list[dict]) -> None:
    """Write rows to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the plan from `explain`, which is the final adaptive plan once `df` is collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def evaluate_expression(
    spark: SparkSession, expression, texts: Iterable[str | None]
) -> dict:
    """Apply a column function to the texts and return a mapping from input to result."""
    column: Column = expression(F.col("text"))
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column).collect())


def load_time(day: int, month: int = 1) -> datetime:
    """Return a load timestamp for the given day and month of 2025."""
    return datetime(2025, month, day)


def fetch_time(day: int) -> str:
    """Return an ISO 8601 fetch timestamp for the given day of January 2025."""
    return f"2025-01-{day:02d}T00:00:00+00:00"


def record(
    country: str | None, year: int | str, value: float | None, **overrides
) -> dict:
    """Build a record in the source feed's format."""
    return {
        "country": {"id": country, "value": f"Land {country}"},
        "indicator": {"id": "I1", "value": "Output"},
        "countryiso3code": f"{country}X",
        "date": str(year),
        "value": value,
        "decimal": 0,
        **overrides,
    }


def response_body(records: list, pages: int = 1, total: int | None = None) -> str:
    """Build the JSON body of a successful response."""
    return json.dumps([{"pages": pages, "total": total or len(records)}, records])


def response_row(
    seq_no: int, batch: str, body: str | None, page: int = 1, **overrides
) -> dict:
    """Build a feed response row. A higher `seq_no` means a later response."""
    return {
        "response_id": seq_no,
        "batch_id": batch,
        "fetched_at": fetch_time(seq_no),
        "indicator_code": "I1",
        "page": page,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def bronze_row(
    country: str | None,
    year: int | str,
    value: float | str | None,
    /,
    fetched: int = 1,
    **overrides,
) -> dict:
    """Build a raw bronze row, fetched and loaded on the given day."""
    feed_record = record(country, year, value)
    return {
        **feed_record,
        "country": json.dumps(feed_record["country"]),
        "indicator": json.dumps(feed_record["indicator"]),
        "value": None if value is None else str(value),
        "decimal": "0",
        "_ingestion_timestamp": fetch_time(fetched),
        "_indicator": "I1",
        "_batch_id": f"fetch-{fetched}",
        "ingestion_timestamp": load_time(fetched),
        "source": "stats_feed",
        **overrides,
    }


def silver_row(
    country: str | None,
    year: int | None,
    value: float | None,
    loaded: int = 1,
    **overrides,
) -> dict:
    """Build a typed silver row, fetched and loaded on the given day."""
    return {
        "country_code": country,
        "country_name": f"Land {country}",
        "countryiso3code": f"{country}X",
        "indicator_code": "I1",
        "indicator_name": "Output",
        "year": year,
        "gdp_value": value,
        "_batch_id": f"fetch-{loaded}",
        "_ingestion_timestamp": fetch_time(loaded),
        "ingestion_timestamp": load_time(loaded),
        **overrides,
    }


def series_rows(
    country: str, start_year: int, values: Iterable[float | None], **overrides
) -> list[dict]:
    """Build silver rows for consecutive years."""
    return [
        silver_row(country, year, value, **overrides)
        for year, value in enumerate(values, start_year)
    ]
