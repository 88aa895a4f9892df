"""Tests for table creation, schema evolution, partition rewrites and recovery from failed writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import assert_rows, make_df
from yearline.operators.merge import replace_groups
from yearline.plans.silver import reclean_table
from yearline.schemas import INT, STRING, build_schema
from yearline.sources.layouts import BY_DECADE, BY_YEAR, build_hash_layout
from yearline.sources.tables import BUCKET_BYTES_SETTING, AppendTable, PartitionedTable
from yearline.streaming.upserts import upsert_table

ROW_SCHEMA = build_schema(code=STRING, year=INT, value=INT)
KEYS, ORDER = ["code", "year"], ["value"]


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "table"), ROW_SCHEMA, BY_DECADE)


@pytest.fixture
def log(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "log"), build_schema(code=STRING))


def data_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_ensure_creates_empty_table_and_preserves_existing_rows(spark, table):
    assert not table.exists()
    assert table.ensure().read().schema == ROW_SCHEMA
    assert table.read().isEmpty()
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 2020, 1)]))
    assert_rows(table.ensure().read(), [("a", 2020, 1)])


def test_self_overwrite_clears_partitions_with_no_new_rows(spark, table):
    table.overwrite(
        make_df(spark, ROW_SCHEMA, [("a", 1990, 1), ("a", 2020, 2), ("a", None, 3)])
    )
    table.overwrite(table.read().filter("value = 2"))
    assert_rows(table.read(), [("a", 2020, 2)])


def test_failed_write_leaves_table_unchanged(spark, table):
    rows = [("a", 1990, 1), ("a", 2020, 2)]
    table.overwrite(make_df(spark, ROW_SCHEMA, rows))
    failing_col = F.when(F.col("year") == 2020, F.raise_error(F.lit("lost"))).otherwise(
        0
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(table.read().withColumn("value", failing_col))
    assert_rows(table.read(), rows)


@pytest.mark.parametrize(
    "layout", [BY_DECADE, BY_YEAR, build_hash_layout("year").at_least(64)], ids=str
)
def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, layout):
    table = PartitionedTable(spark, str(tmp_path), ROW_SCHEMA, layout)
    upsert_table(make_df(spark, ROW_SCHEMA, [("a", 1990, 1)]), table, KEYS, ORDER)
    unaffected_files = data_files(table)
    upsert_table(
        make_df(spark, ROW_SCHEMA, [("a", 2020, 5), ("a", None, 1)]), table, KEYS, ORDER
    )
    batch = [("a", 2020, 2), ("a", 2020, 3), ("a", None, 2), ("b", 9999, 4)]
    upsert_table(make_df(spark, ROW_SCHEMA, batch), table, KEYS, ORDER)

    assert unaffected_files < data_files(table)
    assert_rows(table.read(), [("a", 1990, 1), ("a", None, 1), *batch[1:]])


def test_rewrite_can_delete_all_rows_in_partition(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 1990, 1), ("a", 2020, 2)]))
    years_df = make_df(spark, "year int", [(1990,)])
    table.rewrite(
        years_df,
        lambda target_df, keys_df: replace_groups(
            target_df, keys_df, target_df.limit(0)
        ),
    )
    assert_rows(table.read(), [("a", 2020, 2)])


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("not a table")
    with pytest.raises(ValueError, match="not partitions of this table"):
        PartitionedTable(spark, str(tmp_path), ROW_SCHEMA, BY_DECADE).overwrite(
            make_df(spark, ROW_SCHEMA, [])
        )
    assert notes_path.exists()


def test_interrupted_partition_swap_blocks_reads_and_writes(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 2020, 1)]))
    partition_dir = Path(table.path, "decade=2020")
    staging_dir = Path(table.path, ".spark-staging-1")
    staging_dir.mkdir()
    orphaned_dir = partition_dir.rename(staging_dir / partition_dir.name)
    batch_df = make_df(spark, ROW_SCHEMA, [("b", 2020, 2)])
    with pytest.raises(OSError, match="cut off"):
        upsert_table(batch_df, table, KEYS, ORDER)
    with pytest.raises(OSError, match="cut off"):
        table.read()

    orphaned_dir.rename(partition_dir)
    upsert_table(batch_df, table, KEYS, ORDER)
    assert_rows(table.read(), [("a", 2020, 1), ("b", 2020, 2)])


def test_next_write_completes_pending_swap_of_successful_job(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 1990, 1)]))
    df = make_df(spark, ROW_SCHEMA, [("a", 1990, 2), ("a", 2020, 3)]).withColumn(
        "decade", F.col("year")
    )
    df.write.partitionBy("decade").parquet(f"{table.path}/.spark-staging-1")
    with pytest.raises(OSError, match="cut off"):
        table.read()
    for value in (4, 5):
        upsert_table(
            make_df(spark, ROW_SCHEMA, [(f"b{value}", 2020, value)]), table, KEYS, ORDER
        )
    assert_rows(
        table.read(), [("a", 1990, 2), ("a", 2020, 3), ("b4", 2020, 4), ("b5", 2020, 5)]
    )


def test_bucket_count_doubles_as_table_grows_without_data_loss(
    spark, settings, tmp_path
):
    def open_table():
        return PartitionedTable(
            spark, str(tmp_path), ROW_SCHEMA, build_hash_layout("code")
        )

    settings({BUCKET_BYTES_SETTING: 20_000})
    rows = [(f"c{i * 7919}", 2020, i) for i in range(10_000)]
    upsert_table(make_df(spark, ROW_SCHEMA, rows[:10]), open_table(), KEYS, ORDER)
    assert open_table().folder.names() == ["code_bucket=1"]
    upsert_table(make_df(spark, ROW_SCHEMA, rows[10:]), open_table(), KEYS, ORDER)
    files_before = data_files(open_table())

    upsert_table(
        make_df(spark, ROW_SCHEMA, [("c0", 2020, -1)]), open_table(), KEYS, ORDER
    )
    assert len({path.parent for path in files_before - data_files(open_table())}) == 1
    assert (
        open_table().read_around(make_df(spark, "code string", [("c0",)])).count()
        < 3000
    )
    assert_rows(open_table().read(), [("c0", 2020, -1), *rows[1:]])


def test_table_rejects_mismatched_partition_layout(spark, table):
    df = make_df(spark, ROW_SCHEMA, [("a", 2020, 1)])
    table.overwrite(df)
    with pytest.raises(ValueError, match="not partitions of this table"):
        upsert_table(
            df, PartitionedTable(spark, table.path, ROW_SCHEMA, BY_YEAR), KEYS, ORDER
        )


def test_reclean_does_not_delete_rows(spark, table):
    table.overwrite(
        make_df(
            spark, ROW_SCHEMA, [("a", 1, 1), ("a", 1, 2), (" b", 1, 3), (None, 1, 4)]
        )
    )
    reclean_table(table, KEYS, ORDER)
    raw_and_trimmed_rows = [(" b", 1, 3), ("b", 1, 3)]
    assert_rows(table.read(), [("a", 1, 2), (None, 1, 4)] * 2 + raw_and_trimmed_rows)


def test_append_evolves_schema_with_nulls_for_existing_rows(spark, log):
    log.append(make_df(spark, "code string", [("a",)]))
    log.append(make_df(spark, "note string", [("late",)]))
    assert_rows(log.read(), [("a", None), (None, "late")])
    with pytest.raises(ValueError, match="cannot change its type"):
        log.append(make_df(spark, "code int", [(1,)]))


def test_named_append_is_idempotent_and_atomic(spark, log):
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast(STRING).alias("code")
    )
    with pytest.raises(Exception, match="lost"):
        log.append(failing_df, "x")
    for code in ("first", "retry"):
        log.append(make_df(spark, "code string", [(code,)]), "x")
    assert_rows(log.read(), [("first",)])


def test_reads_individual_appends_by_name(spark, log):
    for code in "abc":
        log.append(make_df(spark, "code string", [(code,)]), code)
    assert_rows(log.read_appends(["a", "c", "never written"]), [("a",), ("c",)])


def test_registered_tables_can_be_queried_by_name(spark, table, log):
    table.overwrite(make_df(spark, ROW_SCHEMA, [("a", 2020, 1)])).register(
        "trial.values"
    )
    log.ensure().register("trial.log")
    log.append(make_df(spark, "code string, note string", [("a", "checked")]))
    joined_df = spark.sql("SELECT * FROM trial.values JOIN trial.log USING (code)")
    assert_rows(joined_df, [("a", 2020, 1, "checked")])
