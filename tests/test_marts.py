"""Tests for mart calculations and refresh logic."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import assert_rows, bronze_row, load_time, make_df, silver_row
from yearline.operators.marts import growth_mart, ranking_mart
from yearline.plans import gold
from yearline.plans.warehouse import Warehouse
from yearline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from yearline.sources.layouts import BY_SERIES, BY_YEAR

# Country, year and value, followed by the expected rank, previous value and growth.
CASES = [
    ("AA", 2019, 100, 1, None, None),
    ("AA", 2020, 125, 1, 100, 25),
    ("AA", 2022, 250, 1, 125, 100),
    ("BB", 2019, 100, 1, None, None),
    ("BB", 2020, 0, 2, 100, -100),
    ("BB", 2021, 50, 2, 0, None),
    ("CC", 2019, 40, 3, None, None),
    ("CC", 2020, None, 4, 40, None),
    ("CC", 2021, 80, 1, None, None),
    ("DD", 2019, -50, 4, None, None),
    ("DD", 2020, -25, 3, -50, -50),
    ("EE", 2020, None, 4, None, None),
]
SILVER_ROWS = [silver_row(*case[:3]) for case in CASES]


def refresh(warehouse, rows, marts=None) -> list[bool]:
    silver_df = make_df(warehouse.spark, SILVER_SCHEMA, rows)
    results = gold.refresh_if_stale(
        silver_df, marts or warehouse.marts, warehouse.refresh_log
    )
    return [freshness.stale for freshness in results]


@pytest.mark.usefixtures("either_way")
def test_ties_share_a_rank_and_nulls_come_last(spark):
    ranking_df = ranking_mart(make_df(spark, SILVER_SCHEMA, SILVER_ROWS))
    assert_rows(
        ranking_df.drop("country_name", "countryiso3code"), [case[:4] for case in CASES]
    )


def test_ranking_sums_across_indicators_and_duplicates(spark):
    rows = [silver_row("AA", 2020, 125)] * 2 + [
        silver_row("AA", 2020, 7, indicator_code="I2")
    ]
    assert_rows(
        ranking_mart(make_df(spark, SILVER_SCHEMA, rows)),
        [("AA", "Land AA", "AAX", 2020, 257, 1)],
    )


@pytest.mark.usefixtures("either_way")
def test_growth_uses_previous_row_across_year_gaps(spark):
    growth_df = growth_mart(make_df(spark, SILVER_SCHEMA, SILVER_ROWS))
    assert_rows(
        growth_df.select("country_code", "year", "prev_year_gdp", "yoy_growth_pct"),
        [case[:2] + case[4:] for case in CASES],
    )


@pytest.mark.parametrize(
    ("silver_mark", "logged_mark", "stale"),
    [
        (None, None, False),
        (None, load_time(1), False),
        (load_time(1), None, True),
        (load_time(1), load_time(1), False),
        (load_time(2), load_time(1), True),
        (load_time(1), load_time(2), False),
    ],
)
def test_mart_is_stale_only_if_silver_watermark_is_strictly_newer(
    silver_mark, logged_mark, stale
):
    assert gold.Freshness("mart", silver_mark, logged_mark).stale is stale


def test_staleness_uses_high_watermark_per_mart(warehouse):
    log_entries = [
        (gold.RANKING.name, 2),
        (gold.RANKING.name, 1),
        (gold.GROWTH.name.upper(), 2),
    ]
    for name, watermark in log_entries:
        gold.record_refresh(warehouse.refresh_log, name, load_time(watermark))
    rows = [silver_row("AA", 2020, 1, loaded=2)]

    assert refresh(warehouse, rows) == [False, True]
    assert refresh(warehouse, rows) == [False, False]
    assert not warehouse.marts[gold.RANKING].exists()
    assert warehouse.refresh_log.read().count() == 4


def test_failed_build_is_not_logged(warehouse):
    def fail_build(_):
        raise ConnectionError

    marts = {gold.RANKING: warehouse.marts[gold.RANKING]}
    marts[replace(gold.GROWTH, build=fail_build)] = warehouse.marts[gold.GROWTH]
    with pytest.raises(ConnectionError):
        refresh(warehouse, SILVER_ROWS, marts)
    assert refresh(warehouse, SILVER_ROWS) == [False, True]


def test_crash_between_write_and_log_causes_one_extra_rebuild(warehouse, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    marts = {gold.GROWTH: warehouse.marts[gold.GROWTH]}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "record_refresh", simulate_crash)
        refresh(warehouse, SILVER_ROWS, marts)

    assert [refresh(warehouse, SILVER_ROWS, marts) for _ in range(2)] == [
        [True],
        [False],
    ]
    assert marts[gold.GROWTH].read().count() == len(SILVER_ROWS)


@pytest.mark.parametrize(
    ("mart", "touched"),
    [(gold.RANKING, [(2021,), (None,)]), (gold.GROWTH, [("AA", "I1"), (None, "I1")])],
    ids=["ranking", "growth"],
)
def test_incremental_refresh_matches_full_rebuild(spark, warehouse, mart, touched):
    table = warehouse.marts[mart]
    refresh_log = warehouse.refresh_log
    existing_rows = [*SILVER_ROWS, silver_row(None, None, 3)]
    refresh(warehouse, existing_rows, {mart: table})
    new_rows = [
        silver_row("AA", 2021, 200, loaded=2),
        silver_row(None, None, 5, loaded=2),
    ]
    silver_df = make_df(spark, SILVER_SCHEMA, existing_rows + new_rows)

    refreshed_keys_df = gold.refresh_incrementally(silver_df, mart, table, refresh_log)

    assert_rows(refreshed_keys_df, touched)
    assert_rows(table.read(), mart.build(silver_df).select(mart.schema.names).collect())
    assert gold.logged_mark(refresh_log, mart) == load_time(2)
    assert gold.refresh_incrementally(silver_df, mart, table, refresh_log).isEmpty()
    assert refresh_log.read().count() == 2


def test_incremental_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), BY_SERIES.at_least(1024))
    warehouse.marts[gold.GROWTH].layout = warehouse.silver.layout
    warehouse.adopt(make_df(spark, SILVER_SCHEMA, SILVER_ROWS))
    warehouse.publish()
    files_before = set(tmp_path.rglob("*.parquet"))

    warehouse.bronze.append(
        make_df(spark, BRONZE_SCHEMA, [bronze_row("AA", 2020, 150, fetched=2)])
    )
    warehouse.run(incremental=True)

    rewritten_partitions = {
        path.parent for path in files_before - set(tmp_path.rglob("*.parquet"))
    }
    tables = [warehouse.silver, *warehouse.marts.values()]
    assert sorted(
        str(partition.parent) for partition in rewritten_partitions
    ) == sorted(t.path for t in tables)
    for mart, table in warehouse.marts.items():
        assert len(table.folder.names()) >= 3
        rebuilt_df = mart.build(warehouse.silver.read()).select(mart.schema.names)
        assert_rows(table.read(), rebuilt_df.collect())


def test_interrupted_silver_partition_overwrite_blocks_publishing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), BY_YEAR)
    warehouse.adopt(make_df(spark, SILVER_SCHEMA, SILVER_ROWS))
    staging_dir = Path(warehouse.silver.path, ".spark-staging-1")
    staging_dir.mkdir()
    Path(warehouse.silver.path, "in_year=2020").rename(staging_dir / "in_year=2020")

    with pytest.raises(OSError, match="cut off"):
        warehouse.run()
    assert not any(
        table.exists() for table in [*warehouse.marts.values(), warehouse.refresh_log]
    )
