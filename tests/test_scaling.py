"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

from collections import Counter
from itertools import islice
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, physical_plan
from yearline.functions.times import utc_literal
from yearline.operators import ordered
from yearline.operators.conform import keyed_values
from yearline.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
    build_range_filter,
)
from yearline.operators.latest import keep_latest
from yearline.operators.merge import upsert
from yearline.operators.observations import get_observations
from yearline.operators.skew import HOT_ROWS_SETTING
from yearline.operators.summaries import row_count
from yearline.plans.warehouse import Warehouse
from yearline.schemas import LOADED_AT, OUTPUT
from yearline.session import CHECKPOINT_SETTING, new_work_dir
from yearline.sources.exports import BRONZE_RECORDS, SILVER_OBSERVATIONS
from yearline.sources.layouts import BY_SERIES

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, settings):
    """Build a DataFrame with a third of its rows on one key, and lower thresholds so it counts as large."""
    settings(
        {
            HOT_ROWS_SETTING: 2_000,
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=8).select(
        key.alias("key"), F.rand(0).alias("value")
    )


def max_task_row_fraction(df) -> float:
    """Return the fraction of rows processed by the largest task in the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(skewed):
    assert (
        max_task_row_fraction(lookup_join(skewed, row_count(skewed, ["key"]), ["key"]))
        < 0.1
    )


@pytest.mark.parametrize(
    "copies", [False, True], ids=["different rows", "exact copies"]
)
def test_upsert_splits_hot_key(spark, skewed, copies):
    target_df = skewed.withColumn("value", F.lit(0.0)) if copies else skewed
    source_df = spark.range(0, ROW_COUNT, 2).select(
        F.col("id").alias("key"), F.lit(1.0).alias("value")
    )
    assert max_task_row_fraction(upsert(target_df, source_df, ["key"])) < 0.1


def test_skewed_upsert_shuffles_source_once(spark, skewed):
    batch_df = spark.range(ROW_COUNT).selectExpr(
        "id % 1000 AS key", "double(id) AS value"
    )
    merged_df = upsert(skewed, keep_latest(batch_df, ["key"], ["value"]), ["key"])
    merged_df.collect()
    assert physical_plan(merged_df).count("ReusedExchange") == 1


def test_skewed_upsert_does_not_broadcast_source_of_unknown_size(spark, skewed):
    source_df = spark.range(1000).selectExpr("id AS key", "double(id) AS value")
    merged_df = upsert(skewed, source_df, ["key"])
    merged_df.collect()
    broadcast_joins = [
        line
        for line in physical_plan(merged_df).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all("LeftAnti" in line for line in broadcast_joins)


def test_upsert_with_small_source_does_not_shuffle_target(spark, skewed):
    source_df = make_df(spark, "key long, value double", [(0, 1.0), (-1, 1.0)])
    merged_df = upsert(skewed, source_df, ["key"], source_bytes=64)
    assert len(merged_df.collect()) == ROW_COUNT + 1
    plan = physical_plan(merged_df)
    # The only remaining shuffle is of the matched keys, already deduplicated within each task.
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_median_nightly_load_rewrites_under_a_quarter_of_silver(
    spark, sample_dir, tmp_path
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    # Use the bucket count that a 64 GiB silver table would reach automatically.
    warehouse = Warehouse(spark, str(tmp_path), BY_SERIES.at_least(1024))
    warehouse.adopt(SILVER_OBSERVATIONS.read(spark, data_dir))
    files = Path(warehouse.silver.path).rglob("*.parquet")
    rows_per_file = {path: pq.read_metadata(path).num_rows for path in files}

    bronze_df = BRONZE_RECORDS.read(spark, data_dir)
    loads = row_count(bronze_df, [LOADED_AT]).orderBy("row_count", LOADED_AT).collect()
    median_load_ts = utc_literal(loads[len(loads) // 2][LOADED_AT])
    warehouse.bronze.append(bronze_df.where(F.col(LOADED_AT) == median_load_ts))
    warehouse.refine()

    rewritten_count = sum(
        num_rows for path, num_rows in rows_per_file.items() if not path.exists()
    )
    assert 0 < rewritten_count < sum(rows_per_file.values()) / 4


def test_salting_splits_exact_duplicates_and_preserves_row_count(spark, skewed):
    joined_df = salted_lookup_join(
        skewed.select("key"), spark.range(ROW_COUNT).toDF("key"), ["key"]
    )
    assert max_task_row_fraction(joined_df) < 0.1
    assert joined_df.count() == ROW_COUNT


@pytest.mark.parametrize(
    "measure", ["value", "key"], ids=["distinct values", "one huge tie"]
)
def test_rank_splits_hot_group_across_tasks(skewed, measure):
    df = skewed.withColumn("measure", F.col(measure))
    assert (
        max_task_row_fraction(
            ordered.rank_within_groups(df, ["key"], "measure", "rank")
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda df, source_df: upsert(df, source_df, ["key"], if_greater=["value"]),
        lambda df, lookup_df: salted_lookup_join(df, lookup_df, ["key"], "left_semi"),
        lambda df, _: ordered.rank_within_groups(df, ["key"], "value", "rank"),
    ],
    ids=["merge", "salted join", "sliced window"],
)
def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(spark, skewed, job):
    result_df = job(
        skewed, spark.range(ROW_COUNT).selectExpr("id AS key", "0.5d AS value")
    )
    expected = Counter(result_df.collect())

    row_iter = result_df.toLocalIterator()
    rows_before_loss = list(islice(row_iter, ROW_COUNT // 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert Counter([*rows_before_loss, *row_iter]) == expected


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**7, True), (10**3, False)])
def test_broadcasts_table_only_within_size_limit(skewed, max_bytes, broadcast):
    counts_df = broadcast_if_small(row_count(skewed, ["key"]), max_bytes)
    assert (
        "BroadcastHashJoin" in physical_plan(lookup_join(skewed, counts_df, ["key"]))
    ) is broadcast


def test_observations_are_pruned_and_reduced_before_shuffle(
    spark, settings, sample_dir
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = physical_plan(
        get_observations(SILVER_OBSERVATIONS.read(spark, sample_dir), OUTPUT)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert f"EqualTo(indicator_code,{OUTPUT})" in before_shuffle
    assert "country_name" not in plan


def test_year_range_filter_is_pushed_down_to_scan(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    years_df = make_df(spark, "year int", [(2021,), (None,), (2023,)])
    plan = physical_plan(
        SILVER_OBSERVATIONS.read(spark, sample_dir).where(build_range_filter(years_df))
    )
    assert (
        "Or(IsNull(year),And(GreaterThanOrEqual(year,2021),LessThanOrEqual(year,2023)))"
        in plan
    )


def test_bronze_rows_are_parsed_once_without_shuffle(spark, sample_dir):
    plan = physical_plan(keyed_values(BRONZE_RECORDS.read(spark, sample_dir)))
    assert plan.count("RLIKE(date") == 1
    assert "Exchange" not in plan


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    """Return a mock SparkSession with a YARN master and no checkpoint directory set."""
    return Mock(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_work_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    assert new_work_dir(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_work_dir_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_work_dir(mock_cluster_session({}))
