"""Tests for landing API responses and loading them into bronze. Malformed input is synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.builders import (
    assert_rows,
    response_body,
    fetch_time,
    make_df,
    record,
    response_row,
)
from yearline.audits.queries import discover_landing_schema
from yearline.plans.bronze import land_fetches
from yearline.schemas import BRONZE_SCHEMA, RESPONSES_SCHEMA
from yearline.sources.folders import Folder
from yearline.sources.landing import filter_unlanded_rows
from yearline.sources.tables import AppendTable


def write_landing_file(warehouse, filename: str, *lines: str) -> Path:
    path = Path(warehouse.landing_dir, filename)
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines))
    return path


def test_landing_preserves_all_source_fields(spark, tmp_path):
    records = [
        record(
            "AA",
            2020,
            1.25e300,
            note='two\nlines "é"',
            release={"decimal": 2, "by": [None]},
        ),
        record("CC", 2020, None, decimal=None, provisional=True),
    ]
    body = json.dumps([{"pages": 1}, [*records, None]], indent=2)
    land_fetches(
        make_df(spark, RESPONSES_SCHEMA, [response_row(1, "abc", body)]), str(tmp_path)
    )

    (landing_file,) = tmp_path.glob("run-*/fetch=abc/part-*")
    metadata = {
        "_ingestion_timestamp": fetch_time(1),
        "_source": "stats_api",
        "_indicator": "I1",
        "_batch_id": "abc",
    }
    expected = [records[0] | {"decimal": "0"}, records[1], {"decimal": None}]
    assert list(map(json.loads, landing_file.read_text().splitlines())) == [
        fields | metadata for fields in expected
    ]


def test_each_batch_id_maps_to_unique_directory(spark, tmp_path):
    batch_ids = ["", "a", "A", "../a", "x" * 500]
    responses = [
        response_row(1, batch_id, response_body([record("AA", 2020, 1)]))
        for batch_id in batch_ids
    ]
    land_fetches(make_df(spark, RESPONSES_SCHEMA, responses), str(tmp_path))
    assert len({path.name.lower() for path in tmp_path.glob("run-*/fetch=*")}) == len(
        batch_ids
    )


def test_failed_fetch_is_reported_and_fully_ingested_after_retry(
    spark, warehouse, caplog
):
    def make_page(value):
        return response_body([record("AA", 2020, value)], pages=2)

    responses = [
        response_row(1, "sound", make_page(1)),
        response_row(2, "sound", make_page(2)),
        response_row(3, "failed", make_page(3)),
        response_row(4, "failed", "Bad gateway", page=2, http_status=502),
    ]
    report = warehouse.ingest(make_df(spark, RESPONSES_SCHEMA, responses))
    assert_rows(report.failed_fetches, [("failed", 1, 2, "http_error")])
    expected_totals = [
        ("sound", 2, 1, 1, "2", "short"),
        ("failed", 2, 1, 0, "2", "failed"),
    ]
    assert_rows(report.totals, expected_totals)
    assert "failed (http_error)" in caplog.text
    assert_rows(report.sample.select("value"), [("2",)])

    responses.append(response_row(5, "failed", make_page(4), page=2))
    assert warehouse.ingest(make_df(spark, RESPONSES_SCHEMA, responses)).row_count == 3
    assert_rows(warehouse.bronze.read().select("value"), [("2",), ("3",), ("4",)])


def test_landing_is_atomic_and_does_not_rescan_old_files(spark, warehouse, stop_after):
    body = response_body([record("AA", 2020, 1)])
    responses_df = make_df(
        spark, RESPONSES_SCHEMA, [response_row(1, f"fetch-{n}", body) for n in range(5)]
    )
    # Simulate a crash after the ledger is written but before the run is published.
    with stop_after(AppendTable, "append"), pytest.raises(InterruptedError):
        land_fetches(responses_df, warehouse.landing_dir)
    assert Folder(spark, warehouse.landing_dir).names() == []

    assert warehouse.ingest(responses_df).row_count == 5
    assert len(Folder(spark, warehouse.landing_dir).names()) == 1
    input_files = filter_unlanded_rows(responses_df, warehouse.landing_dir).inputFiles()
    assert input_files and all("/_ledger/" in path for path in input_files)
    assert warehouse.ingest(responses_df).row_count == 5


def test_number_formatting_is_preserved_in_landing_and_bronze(spark, warehouse):
    numbers = ["1.50", "2020.10", "1e400", "12345678901234567890.12", "-0", "7"]
    template = '{"date": N, "decimal": N, "tags": [N, "N"], "value": "N"}'
    records = (template.replace("N", number) for number in numbers)
    warehouse.ingest(
        make_df(
            spark,
            RESPONSES_SCHEMA,
            [response_row(1, "a", f"[{{}}, [{', '.join(records)}]]")],
        )
    )

    (landing_file,) = Path(warehouse.landing_dir).glob("run-*/fetch=a/part-*")
    for number, line in zip(
        numbers, landing_file.read_text().splitlines(), strict=True
    ):
        assert line.startswith(f'{{"date":{number},"tags":[{number},"{number}"]')
    bronze_df = warehouse.bronze.read().select("date", "decimal", "value", "tags")
    assert_rows(bronze_df, [(n, n, n, f'[{n},"{n}"]') for n in numbers])


def test_record_with_thousands_of_fields_does_not_block_later_files(warehouse):
    write_landing_file(
        warehouse, "a.json", json.dumps({f"f{index}": index for index in range(5001)})
    )
    warehouse.load()
    write_landing_file(warehouse, "b.json", '{"value": 1}')
    warehouse.load()
    assert_rows(
        warehouse.bronze.read().select("f5000", "value"), [("5000", None), (None, "1")]
    )


def test_each_non_blank_line_loads_as_one_row_of_strings(warehouse):
    valid_line = '{"country": {"id": "AA"}, "value": 1.5, "decimal": "0"}'
    write_landing_file(
        warehouse,
        "a.json",
        valid_line,
        "",
        "  ",
        '{"value": 2, "da',
        '[{"value": 3}]',
        valid_line,
    )
    warehouse.load()
    assert_rows(
        warehouse.bronze.read().select("country", "value", "decimal", "source"),
        [('{"id":"AA"}', "1.5", "0", "stats_feed"), (None, None, None, "stats_feed")]
        * 2,
    )


def test_schema_evolution_resolves_column_name_collisions(warehouse):
    write_landing_file(warehouse, "a.json", '{"unit": "kg"}')
    warehouse.load()
    write_landing_file(
        warehouse, "b.json", '{"Unit": "t", "source": "desk", "a.b": [1]}'
    )
    warehouse.load()

    bronze_df = warehouse.bronze.read()
    assert bronze_df.columns == [
        *BRONZE_SCHEMA.names,
        "unit",
        "Unit_2",
        "a.b",
        "source_2",
    ]
    assert_rows(
        bronze_df.drop(*BRONZE_SCHEMA.names),
        [("kg", None, None, None), (None, "t", "[1]", "desk")],
    )


def test_file_with_old_modification_time_is_loaded(warehouse):
    write_landing_file(warehouse, "new.json", '{"value": 1}')
    warehouse.load()
    os.utime(write_landing_file(warehouse, "restored.json", '{"value": 2}'), (1e9, 1e9))
    warehouse.load()
    assert_rows(warehouse.bronze.read().select("value"), [("1",), ("2",)])


def test_files_load_exactly_once_despite_crash_after_write(warehouse, stop_after):
    write_landing_file(warehouse, "a.json", '{"value": 1}')
    with stop_after(AppendTable, "append"), pytest.raises(
        Exception, match="on purpose"
    ):
        warehouse.load()
    write_landing_file(warehouse, "b.json", '{"value": 2}')
    warehouse.load()
    warehouse.load()
    assert_rows(warehouse.bronze.read().select("value"), [("1",), ("2",)])


def test_discovered_schema_is_persisted_for_next_load(spark, warehouse, awkward_dir):
    warehouse.bronze.append(make_df(spark, "retired string", []))
    discover_landing_schema(spark, awkward_dir, warehouse.bronze.path)
    assert warehouse.bronze.schema().names == [
        *BRONZE_SCHEMA.names,
        "retired",
        "note",
        "tags",
        "unit",
    ]
