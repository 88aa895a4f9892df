"""Tests for strict loads, quarantine releases, backfills, archiving and existing catalog tables."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    assert_rows,
    bronze_row,
    load_time,
    make_df,
    record,
    silver_row,
    write_parquet,
)
from tests.test_warehouse import load, values
from yearline.cli import main
from yearline.plans import gold
from yearline.plans.archive import archive_superseded
from yearline.plans.silver import FeedField
from yearline.plans.warehouse import Warehouse
from yearline.schemas import (
    BRONZE_SCHEMA,
    LOADED_AT,
    QUARANTINE_SCHEMA,
    SILVER_SCHEMA,
    VALUE,
)
from yearline.sources.named_tables import CatalogTable
from yearline.sources.tables import AppendTable


def test_strict_load_rejects_entire_fetch_and_replay_skips_it(warehouse):
    rejected_rows = [
        bronze_row("AA", 2020, 9, fetched=2),
        bronze_row(None, "2020Q1", 9, fetched=2),
    ]
    load(
        warehouse,
        bronze_row("AA", 2020, 1),
        bronze_row(None, 2020, None),
        *rejected_rows,
    )
    warehouse.refine(strict=True)
    warehouse.replay()
    assert_rows(warehouse.refusals.read(), [("fetch-2", 1, "date", "2020Q1")])
    assert_rows(values(warehouse.silver), [("AA", 2020, 1)])
    assert_rows(values(warehouse.quarantine), [(None, 2020, None)])


def test_quarantine_release_preserves_country_names_and_updates_both_marts(
    spark, warehouse
):
    silver_rows = [
        silver_row("AA", 2019, 1, country_name="Old"),
        silver_row("AA", 2020, 4, loaded=9),
    ]
    warehouse.adopt(make_df(spark, SILVER_SCHEMA, silver_rows))
    warehouse.publish()
    overrides = {"country_name": None, "countryiso3code": "AAX"}
    quarantined_rows = [
        silver_row(None, year, 2, loaded=5, **overrides) for year in (2019, 2021)
    ]
    warehouse.quarantine.append(make_df(spark, QUARANTINE_SCHEMA, quarantined_rows))

    warehouse.release()
    for table in (warehouse.silver, *warehouse.marts.values()):
        actual_df = table.read().select("country_name", "year", VALUE)
        assert_rows(
            actual_df, [("Old", 2019, 2), ("Land AA", 2020, 4), ("Land AA", 2021, 2)]
        )


def test_later_merges_preserve_backfilled_column(warehouse):
    load(warehouse, bronze_row("AA", 2020, 1, decimal=" 2"))
    load(warehouse, bronze_row("AA", 2020, 1, fetched=2, decimal=""))
    warehouse.refine()
    warehouse.backfill(
        FeedField("digits", "decimal", "int"), FeedField("unit", "never_sent")
    )
    load(
        warehouse,
        bronze_row("AA", 2020, 5, fetched=3),
        bronze_row("BB", 2020, 6, fetched=3),
    )
    warehouse.refine()
    warehouse.reclean()
    actual_df = warehouse.silver.read().select(VALUE, "digits", "unit")
    assert_rows(actual_df, [(5, 2, None), (6, None, None)])
    with pytest.raises(ValueError, match="own the columns"):
        warehouse.backfill(FeedField("year", "date", "int"))


def test_archive_recovers_from_crash_without_changing_silver_or_quarantine(
    warehouse, stop_after
):
    load(
        warehouse,
        bronze_row("AA", 2020, 1),
        bronze_row(None, 2020, 2),
        bronze_row("BB", 2020, 3),
    )
    load(warehouse, *[bronze_row("AA", 2020, 4, fetched=3)] * 2)
    warehouse.refine()
    # A late-arriving old fetch that overwrites the silver row and is loaded after the archive cutoff.
    load(warehouse, bronze_row("BB", 2020, 5, fetched=9, _ingestion_timestamp=None))
    warehouse.refine()

    with stop_after(AppendTable, "append"), pytest.raises(InterruptedError):
        archive_superseded(warehouse.bronze, warehouse.bronze_archive, load_time(5))
    with pytest.raises(OSError, match="cut off"):
        warehouse.run()
    for _ in range(2):
        warehouse.archive(load_time(5))

    assert_rows(warehouse.bronze_archive.read().select("value"), [("1",)])
    assert_rows(
        warehouse.bronze.read().select("value"), [(value,) for value in "23445"]
    )
    assert_rows(values(warehouse.silver), [("AA", 2020, 4), ("BB", 2020, 5)])
    assert_rows(values(warehouse.quarantine), [(None, 2020, 2)])


@pytest.fixture
def namespace():
    return f"team_{uuid.uuid4().hex}"


def test_all_layers_run_on_existing_catalog_tables(
    spark, tmp_path, namespace, stop_after
):
    table_names = {
        "bronze.records": f"{namespace}.raw",
        "silver.observations": f"{namespace}.current",
        gold.GROWTH.name: f"{namespace}_new.growth",
    }
    spark.sql(f"CREATE SCHEMA {namespace}")
    make_df(spark, BRONZE_SCHEMA, [bronze_row("AA", 2020, 125)]).write.saveAsTable(
        f"{namespace}.raw"
    )
    silver_df = make_df(spark, SILVER_SCHEMA, [silver_row("AA", 2019, 100)])
    silver_df.write.partitionBy("year").saveAsTable(f"{namespace}.current")
    warehouse = Warehouse(spark, str(tmp_path), names=table_names)
    Path(warehouse.landing_dir).mkdir()

    def write_landing_record(year: int, value: int) -> None:
        line = json.dumps(record("AA", year, value, Source="desk"))
        Path(warehouse.landing_dir, f"{year}.json").write_text(line)

    write_landing_record(2021, 250)
    with stop_after(CatalogTable, "append"), pytest.raises(
        Exception, match="on purpose"
    ):
        warehouse.load()
    write_landing_record(2022, 125)
    warehouse.run()

    extra_columns_df = spark.table(f"{namespace}.raw").drop(*BRONZE_SCHEMA.names)
    assert_rows(extra_columns_df, [(None,), ("desk",), ("desk",)])
    growth_df = spark.table(f"{namespace}_new.growth").select("year", "yoy_growth_pct")
    assert_rows(growth_df, [(2019, None), (2020, 25), (2021, 100), (2022, -50)])


def test_existing_tables_support_timezone_aware_timestamps_and_extra_columns(
    spark, warehouse, namespace
):
    timestamp_ltz = F.expr("TIMESTAMP '2025-01-01 00:00:00Z'")
    df = make_df(spark, SILVER_SCHEMA, [silver_row("AA", 2020, 1)])
    spark.sql(f"CREATE SCHEMA {namespace}")
    table = CatalogTable(spark, f"{namespace}.current", SILVER_SCHEMA)
    df.withColumns(
        {LOADED_AT: timestamp_ltz, "owner": F.lit("desk")}
    ).write.saveAsTable(table.name)

    table.append(df)
    table.overwrite(table.read())
    assert (
        spark.table(table.name).filter(F.col(LOADED_AT) == timestamp_ltz).count() == 2
    )
    warehouse.adopt(spark.table(table.name))
    for actual_df in (table.read(), warehouse.silver.read()):
        assert_rows(
            actual_df.select(LOADED_AT, "owner"),
            [(load_time(1), "desk"), (load_time(1), None)],
        )


def test_recover_completes_interrupted_catalog_table_overwrite(
    spark, namespace, monkeypatch
):
    table = CatalogTable(spark, f"{namespace}.current", SILVER_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(table, "recover", lambda: None)
        table.overwrite(make_df(spark, SILVER_SCHEMA, [silver_row("AA", 2020, 1)]))
    with pytest.raises(OSError, match="cut off"):
        table.read()
    assert_rows(values(table.recover()), [("AA", 2020, 1)])


def test_cli_adopt_strict_run_and_reclean(warehouse, tmp_path_factory, capsys):
    existing_path = tmp_path_factory.mktemp("existing") / "silver.parquet"
    write_parquet(existing_path, SILVER_SCHEMA, [silver_row(" AA", 2020, 1)])
    main(["adopt", warehouse.root, str(existing_path), "--buckets", "4"])
    with pytest.raises(ValueError, match="holds rows already"):
        main(["adopt", warehouse.root, str(existing_path)])
    load(warehouse, bronze_row("BB", "FY2020", 2))
    main(["run", warehouse.root, "--strict"])
    assert "FY2020" in capsys.readouterr().out
    main(["reclean", warehouse.root])
    assert_rows(
        values(warehouse.marts[gold.GROWTH]), [(" AA", 2020, 1), ("AA", 2020, 1)]
    )
