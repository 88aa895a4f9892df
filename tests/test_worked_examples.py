"""Check named queries against hand-computed results, and against SQL definitions on extreme input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import bronze_row, series_rows, silver_row, write_parquet
from tests.comparison import assert_matches_definition
from tests.worked_examples import EXAMPLES, Example
from yearline import schemas
from yearline.catalog import named_queries

TABLES = {
    "feed_pages": schemas.RESPONSES_SCHEMA,
    "landing_lines": schemas.LANDED_LINES_SCHEMA,
    "bronze_records": schemas.BRONZE_SCHEMA,
    "silver_observations": schemas.SILVER_SCHEMA,
    "flagged_observations": schemas.QUARANTINE_SCHEMA,
    "refresh_log": schemas.REFRESH_LOG_SCHEMA,
}


def _export_tables(example: Example, output_dir: Path) -> str:
    for name, schema in TABLES.items():
        write_parquet(output_dir / f"{name}.parquet", schema, getattr(example, name))
    return str(output_dir)


def _rounded_row_counts(rows) -> Counter:
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list:
        result_df = named_queries()[name](
            spark, _export_tables(EXAMPLES[name], root / name)
        )
        return result_df.select(EXAMPLES[name].columns.split()).collect()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    names = [
        item.callspec.params["name"]
        for item in selected_tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {name: pool.submit(run_example, name) for name in names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert _rounded_row_counts(results[name].result()) == _rounded_row_counts(
        EXAMPLES[name].expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_lag_by_day",
        "indicator_correlations",
        "nowcast_missing_values",
        "repair_unit_errors",
    ],
)
def test_query_matches_sql_on_extreme_values_years_and_timestamps(
    spark, tmp_path, name
):
    extreme_values = [1e-300, 1e300, 1.1e-300, 1e308] * 3
    example = Example(
        expected=[],
        silver_observations=[
            *series_rows(
                "A", 2**31 - 13, [*extreme_values, 1e307], indicator_code=schemas.OUTPUT
            ),
            *series_rows("A", 2**31 - 13, extreme_values),
            *(
                silver_row("B", *year_value)
                for year_value in [(-(2**31), 5), (0, 5000), (2**31 - 1, 5)]
            ),
        ],
        bronze_records=[
            bronze_row("A", 2020, 1, ingestion_timestamp=datetime(1, 1, 2))
            | {schemas.FETCHED_AT: "2025-01-01T00:00:00.000001Z"}
        ],
    )
    query = named_queries()[name]
    data_dir = _export_tables(example, tmp_path)
    result_df = query(spark, data_dir)
    assert_matches_definition(result_df, query, data_dir)
    assert not result_df.isEmpty()
