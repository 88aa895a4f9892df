"""End-to-end tests of the bronze, silver and gold layers across multiple runs."""

import pytest

from tests.builders import (
    assert_rows,
    bronze_row,
    response_body,
    make_df,
    record,
    response_row,
    silver_row,
)
from yearline.cli import main
from yearline.plans import gold, silver
from yearline.plans.warehouse import Warehouse
from yearline.schemas import (
    BRONZE_SCHEMA,
    QUARANTINE_SCHEMA,
    RESPONSES_SCHEMA,
    SILVER_SCHEMA,
    VALUE,
)
from yearline.sources.tables import AppendTable, PartitionedTable


def load(warehouse, *rows: dict) -> None:
    warehouse.bronze.append(make_df(warehouse.spark, BRONZE_SCHEMA, rows))


def values(table):
    return table.read().select("country_code", "year", VALUE)


def test_each_run_processes_only_new_data(spark, tmp_path):
    def run_pipeline(run_number: int, *records: dict) -> tuple[int, ...]:
        warehouse = Warehouse(spark, str(tmp_path))
        responses = [
            response_row(
                run_number, f"fetch-{run_number}", response_body(list(records))
            )
        ]
        warehouse.run(make_df(spark, RESPONSES_SCHEMA, responses) if records else None)
        tables = (
            warehouse.bronze,
            warehouse.quarantine,
            warehouse.silver,
            warehouse.refresh_log,
        )
        return tuple(table.read().count() for table in tables)

    invalid_year_record = record("AA", "2020Q1", 1)
    assert run_pipeline(
        1, record("AA", 2019, 100), record("AA", 2020, 1), invalid_year_record
    ) == (3, 1, 2, 2)
    assert run_pipeline(2) == (3, 1, 2, 2)
    assert run_pipeline(
        3, record("AA", 2020, 125), record("BB", 2020, 300, note="new")
    ) == (5, 1, 3, 4)

    Warehouse(spark, str(tmp_path)).register()
    assert spark.table("silver.observations").columns == SILVER_SCHEMA.names
    join_clause = (
        f"{gold.RANKING.name} JOIN {gold.GROWTH.name} USING (country_code, year)"
    )
    assert_rows(
        spark.sql(
            f"SELECT country_code, year, gdp_rank_in_year, yoy_growth_pct FROM {join_clause}"
        ),
        [("AA", 2019, 1, None), ("AA", 2020, 2, 25), ("BB", 2020, 1, None)],
    )


def test_retried_batch_is_merged_and_quarantined_once(warehouse, stop_after):
    load(warehouse, bronze_row("AA", 2020, 1), bronze_row(None, 2020, 2))
    with stop_after(PartitionedTable, "rewrite"), pytest.raises(
        Exception, match="on purpose"
    ):
        warehouse.refine()
    warehouse.refine()
    assert_rows(values(warehouse.silver), [("AA", 2020, 1)])
    assert_rows(values(warehouse.quarantine), [(None, 2020, 2)])


def test_last_batch_takes_precedence_until_history_is_replayed(warehouse):
    load(warehouse, bronze_row("AA", 2020, 125, fetched=2), bronze_row(None, 2020, 2))
    warehouse.refine()
    load(warehouse, bronze_row("AA", 2020, None, fetched=1))
    warehouse.refine()
    assert_rows(values(warehouse.silver), [("AA", 2020, None)])

    for _ in range(2):
        warehouse.replay()
        assert_rows(values(warehouse.marts[gold.GROWTH]), [("AA", 2020, 125)])
    assert (warehouse.bronze.read().count(), warehouse.quarantine.read().count()) == (
        3,
        1,
    )


def test_compaction_refreshes_marts_without_newer_loads(spark, warehouse):
    silver_rows = [
        silver_row("AA", 2020, 1),
        silver_row("AA", 2020, 2),
        silver_row(" AA", 2020, 3, 2),
    ]
    warehouse.silver.overwrite(make_df(spark, SILVER_SCHEMA, silver_rows))
    warehouse.publish()
    warehouse.compact()
    assert_rows(values(warehouse.silver), [("AA", 2020, 3)])
    assert_rows(values(warehouse.marts[gold.RANKING]), [("AA", 2020, 3)])


def test_route_delivery_is_idempotent(spark, warehouse):
    accepted = AppendTable(spark, f"{warehouse.root}/accepted", SILVER_SCHEMA)
    rows = [silver_row("AA", 2020, 1, dq_flag="ok"), silver_row("BB", 2020, 2)]
    for _ in range(2):
        silver.route_delivery(
            make_df(spark, QUARANTINE_SCHEMA, rows), accepted, warehouse.quarantine, "x"
        )
    assert_rows(values(accepted), [("AA", 2020, 1)])
    assert_rows(values(warehouse.quarantine), [("BB", 2020, 2)])


def test_quarantine_release_does_not_overwrite_newer_rows(spark, warehouse):
    shared_iso3 = {"countryiso3code": "SHARED"}
    silver_rows = [silver_row("AA", year, 1, loaded=5) for year in (2019, 2020)]
    silver_rows += [silver_row(code, 2020, 1, **shared_iso3) for code in ("BB", "CC")]
    warehouse.silver.overwrite(make_df(spark, SILVER_SCHEMA, silver_rows))
    quarantined_rows = [
        silver_row(None, year, 2, load_day, countryiso3code="AAX")
        for year, load_day in [(2019, 4), (2020, 6), (2021, 4), (None, 6)]
    ]
    ambiguous_row = silver_row(None, 2020, 2, loaded=9, **shared_iso3)
    warehouse.quarantine.append(
        make_df(spark, QUARANTINE_SCHEMA, [*quarantined_rows, ambiguous_row])
    )

    for _ in range(2):
        silver.release_quarantined(warehouse.quarantine, warehouse.silver)
    assert_rows(
        values(warehouse.silver),
        [
            ("AA", 2019, 1),
            ("AA", 2020, 2),
            ("AA", 2021, 2),
            ("BB", 2020, 1),
            ("CC", 2020, 1),
        ],
    )


def test_cli_fetches_and_publishes(warehouse, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feed")
    (feed_dir / "I1-1").write_text(response_body([record("AA", 2020, 7)]))
    (feed_dir / "I2-1").write_text('[{"message": "Unknown indicator"}]')
    with pytest.raises(SystemExit, match="failed"):
        main(
            [
                "fetch",
                warehouse.root,
                feed_dir.as_uri() + "/{indicator}-{page}",
                "I1",
                "I2",
            ]
        )
    main(["run", warehouse.root, "--incremental"])
    assert_rows(values(warehouse.marts[gold.RANKING]), [("AA", 2020, 7)])


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert "series_coverage" in capsys.readouterr().out
    main(
        ["query", "series_coverage", awkward_dir, "--output", str(tmp_path / "result")]
    )
    assert "longest_gap" in spark.read.parquet(str(tmp_path / "result")).columns
