"""Batch cuts, arrival order and restarts must not change what a stream ends up with."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from shutil import copy

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    assert_rows,
    bronze_row,
    make_df,
    physical_plan,
    write_parquet,
)
from tests.comparison import assert_matches_definition
from yearline.plans.silver_queries import quarantine_unkeyed_records
from yearline.schemas import BRONZE_SCHEMA, CURRENT_VALUES_SCHEMA
from yearline.sources.layouts import BY_SERIES
from yearline.sources.tables import AppendTable, PartitionedTable
from yearline.streaming import current_values, queries

STREAMING_QUERIES = [
    queries.stream_newest_wins_upsert,
    queries.stream_growth_mart,
    queries.stream_top_ranks,
    queries.stream_drop_redelivered,
    queries.stream_daily_fetch_volumes,
    queries.stream_fetch_completion,
    queries.stream_revision_alerts,
    quarantine_unkeyed_records,
]
NUM_PARTS = 3


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory, stop_after):
    """Each stream's result after getting its table in three parts, and failing on the second.

    It fails when it has written the batch but not yet recorded that, so the batch comes again.
    """
    data_dir = tmp_path_factory.mktemp("arrivals")
    work_dir = tmp_path_factory.mktemp("streams")
    copy(Path(awkward_dir, "silver_observations.parquet"), data_dir)

    def deliver_and_run(part: int) -> dict:
        for name in ("bronze_records.parquet", "feed_pages.parquet"):
            (data_dir / name).mkdir(exist_ok=True)
            rows = pq.read_table(Path(awkward_dir, name))[part::NUM_PARTS]
            pq.write_table(rows, data_dir / name / f"{part}.parquet")
        with ThreadPoolExecutor(len(STREAMING_QUERIES)) as pool:
            return {
                stream: pool.submit(
                    stream, spark, str(data_dir), f"{work_dir}/{stream.__name__}"
                )
                for stream in STREAMING_QUERIES
            }

    for run in deliver_and_run(0).values():
        run.result()
    with stop_after(PartitionedTable, "rewrite"), stop_after(AppendTable, "append"):
        for run in deliver_and_run(1).values():
            with pytest.raises(Exception, match="on purpose"):
                run.result()
    return deliver_and_run(2)


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_a_resumed_stream_ends_like_a_single_batch(resumed, awkward_dir, stream):
    assert_matches_definition(resumed[stream].result(), stream, awkward_dir)


@pytest.fixture
def arrive(spark, tmp_path):
    """A function that adds rows to a bronze table and runs a stream over it once more."""

    def add_and_run(stream, *rows: dict):
        folder = tmp_path / "bronze_records.parquet"
        write_parquet(
            folder / f"{len(list(folder.glob('*')))}.parquet", BRONZE_SCHEMA, list(rows)
        )
        return stream(spark, str(tmp_path), str(tmp_path / "work"))

    return add_and_run


def test_a_leader_revised_to_null_gives_way(arrive):
    arrive(
        queries.stream_top_ranks,
        *(bronze_row(f"C{n}", 2020, 100 - n) for n in range(12)),
    )
    leaders = arrive(queries.stream_top_ranks, bronze_row("C0", 2020, None, fetched=2))
    ranks = leaders.select("country_code", "rank_in_year")
    assert_rows(ranks, [(f"C{n}", n) for n in range(1, 11)])


def test_a_year_that_arrives_late_corrects_the_next_one(arrive):
    arrive(
        queries.stream_growth_mart,
        bronze_row("AA", 2009, 100),
        bronze_row("AA", 2020, 300),
    )
    growth = arrive(queries.stream_growth_mart, bronze_row("AA", 2015, 200))
    assert_rows(
        growth.select("year", "yoy_growth_pct"), [(2009, None), (2015, 100), (2020, 50)]
    )


@pytest.mark.parametrize(
    ("follow", "schema"),
    [
        (current_values.follow_values, CURRENT_VALUES_SCHEMA),
        (current_values.follow_growth, current_values.CURRENT_GROWTH),
    ],
)
def test_a_small_batch_rewrites_one_bucket_and_shuffles_no_stored_table(
    spark, settings, tmp_path, monkeypatch, follow, schema
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    bronze = AppendTable(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA)
    table = PartitionedTable(
        spark, str(tmp_path / "table"), schema, BY_SERIES.at_least(512)
    )
    plans, swap_in = [], table._swap_in

    def noting_the_plan(rows) -> None:
        plans.append(physical_plan(rows))
        swap_in(rows)

    monkeypatch.setattr(table, "_swap_in", noting_the_plan)

    def run(*rows: dict) -> set[Path]:
        bronze.append(make_df(spark, BRONZE_SCHEMA, rows))
        follow(bronze.stream(), table, str(tmp_path / "progress"))
        return set(Path(table.path).rglob("*.parquet"))

    before = run(*(bronze_row(f"C{n}", 2020, n) for n in range(40)))
    after = run(bronze_row("C0", 2020, 7, fetched=2))
    assert (
        len({p.parent for p in before}),
        len({p.parent for p in before - after}),
    ) == (8, 1)
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
