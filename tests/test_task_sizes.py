"""Jobs on tables much larger than one task must return correct rows with bounded task memory."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.comparison import assert_same_rows, run_sql
from tests.task_metrics import recorded_tasks
from yearline import schemas
from yearline.catalog import named_queries
from yearline.definitions import sql_definition
from yearline.operators import joins
from yearline.operators.latest import keep_latest_with_count
from yearline.operators.merge import upsert
from yearline.operators.ordered import with_previous_value
from yearline.operators.skew import HOT_ROWS_SETTING, TASK_ROWS_SETTING
from yearline.plans import gold
from yearline.sources.tables import BUCKET_BYTES_SETTING

# Each table takes over 20 MB in memory but very little space on disk.
TASK_BYTES = 8 * 2**20

# With over 200 partitions, a shuffle buffers the rows of each input partition in memory.
MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 201}
MANY_BUCKETS_CONF = {BUCKET_BYTES_SETTING: 10_000}


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Export single-file tables with long synthetic labels and IDs, and return their directory."""
    label = "long label" * 45
    silver_rows = []
    bronze_rows = []
    records = []
    for country_index, year in product(range(800), range(1990, 2020)):
        code, load_day = f"C{country_index}", 1 + year % 2
        overrides = {"country_name": label, "indicator_name": label, "_batch_id": label}
        silver_rows.append(
            builders.silver_row(code, year, country_index + year, load_day, **overrides)
        )
        nested_fields = {
            "country": {
                "id": code if year % 10 else None,
                "value": label if year % 20 else None,
            },
            "indicator": {"id": "I1", "value": label},
        }
        records.append(builders.record(code, year, country_index) | nested_fields)
        raw_row = builders.bronze_row(
            code, min(year + 5, 2022), country_index, load_day, _batch_id=label
        )
        raw_row[schemas.LOADED_AT] = builders.load_time(
            load_day, month=1 + (country_index < 80)
        )
        bronze_rows.append(
            raw_row | {name: json.dumps(field) for name, field in nested_fields.items()}
        )
    bodies = (
        builders.response_body(records[page::240], 240, len(records))
        for page in range(240)
    )
    pages = [
        builders.response_row(page, "new", body, page)
        for page, body in enumerate(bodies, 1)
    ]
    log_entry = (gold.GROWTH.name, builders.load_time(1), builders.load_time(1))
    log_rows = [dict(zip(schemas.REFRESH_LOG_SCHEMA.names, log_entry, strict=True))]
    line = json.dumps(builders.record("AA", 2020, 1))
    lines = [
        {
            "file_name": "a.json",
            "line_no": 1,
            "landed_at": builders.load_time(3),
            "line": line,
        }
    ]
    data_dir = tmp_path_factory.mktemp("wordy")
    builders.write_parquet(
        data_dir / "silver_observations.parquet", schemas.SILVER_SCHEMA, silver_rows
    )
    builders.write_parquet(
        data_dir / "bronze_records.parquet", schemas.BRONZE_SCHEMA, bronze_rows
    )
    builders.write_parquet(
        data_dir / "feed_pages.parquet", schemas.RESPONSES_SCHEMA, pages
    )
    builders.write_parquet(
        data_dir / "refresh_log.parquet", schemas.REFRESH_LOG_SCHEMA, log_rows
    )
    builders.write_parquet(
        data_dir / "landing_lines.parquet", schemas.LANDED_LINES_SCHEMA, lines
    )
    return str(data_dir)


@pytest.fixture
def assert_small_tasks(spark, settings, wordy_dir, tmp_path):
    """Return a function that runs a named query and checks its result and peak task memory."""
    settings({TASK_ROWS_SETTING: 2_000, "spark.sql.shuffle.partitions": 2})

    def check_query(name: str) -> None:
        query = named_queries()[name]
        with recorded_tasks(spark, tmp_path) as tasks:
            result = query(spark, wordy_dir).toArrow()
        assert_same_rows(result, run_sql(wordy_dir, sql_definition(query)))
        assert max(task["Peak Execution Memory"] for task in tasks) < TASK_BYTES

    return check_query


def test_bronze_archiving_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("archive_superseded_bronze")


def test_large_feed_ingestion_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("ingest_feed_to_bronze")


def test_bronze_to_silver_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("refine_bronze_to_silver")


def test_large_upsert_does_not_shuffle_repeated_strings_per_row(
    spark, settings, tmp_path
):
    settings({TASK_ROWS_SETTING: 2_000, "spark.sql.shuffle.partitions": 32})
    series_id = F.expr("string(id div 40)")
    df = spark.range(20_000, numPartitions=2).select(
        series_id.alias("country_code"),
        F.lit("I1").alias("indicator_code"),
        (F.col("id") % 40).alias("year"),
        F.concat(F.sha2(series_id, 512), F.sha2(series_id, 384)).alias("label"),
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert (
            upsert(df, df.filter("year > 0"), schemas.KEY_COLUMNS).toArrow().num_rows
            == 20_000
        )
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 2 * 20_000 * 40


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("if_greater", [[], ["time"]])
def test_multi_task_upsert_matches_small_source_upsert(spark, settings, if_greater):
    settings({TASK_ROWS_SETTING: 2})
    schema = "key string, value int, time int"
    target_rows = [
        ("a", 1, 10),
        ("b", 2, 20),
        ("c", 3, 10),
        ("c", 4, 30),
        ("e", 5, 10),
        (None, 6, 10),
    ]
    source_rows = [
        ("a", 11, 20),
        ("b", 22, 10),
        ("c", None, 20),
        ("d", None, None),
        (None, 55, 20),
    ]
    target_df = builders.make_df(spark, schema, target_rows).withColumn(
        "note", F.col("value")
    )
    source_df = builders.make_df(spark, schema, source_rows)
    expected = upsert(
        target_df, source_df, ["key"], if_greater, source_bytes=1
    ).collect()
    builders.assert_rows(
        upsert(target_df, source_df, ["key"], if_greater), map(tuple, expected)
    )


def test_streaming_upsert_of_monthly_loads_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("stream_upsert_silver")


def test_full_pipeline_on_named_tables_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("run_on_named_tables")


def test_reclean_and_republish_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("reclean_and_republish")


def test_compaction_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("compact_silver")


@pytest.mark.usefixtures("either_way")
def test_keep_latest_counts_hot_and_null_keys_across_tasks(spark, settings):
    settings({TASK_ROWS_SETTING: 2})
    rows = [("a", 1), ("a", 3), ("a", 3), ("b", 2), (None, 4), (None, None)]
    df = builders.make_df(spark, "key string, time int", rows)
    latest_df = keep_latest_with_count(df, ["key"], ["time"], "rows")
    builders.assert_rows(latest_df, [("a", 3, 3), ("b", 2, 1), (None, 4, 2)])


def test_streaming_deduplication_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("stream_drop_redelivered")


def test_quarantine_release_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("release_quarantined_records")


@pytest.mark.parametrize(
    ("how", "kept"), [("left_semi", [1, 1, 3]), ("left_anti", [2])]
)
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_salted_semi_and_anti_joins_with_and_without_broadcast(
    spark, settings, monkeypatch, how, kept, broadcast_bytes
):
    settings({TASK_ROWS_SETTING: 2})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    df = builders.make_df(spark, "key string, value int", rows)
    lookup_df = builders.make_df(spark, "key string", [("a",), (None,), ("z",)])
    joined_df = joins.salted_lookup_join(df, lookup_df, ["key"], how)
    builders.assert_rows(joined_df, [row for row in rows if row[1] in kept])


def test_incremental_growth_refresh_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("incremental_growth_refresh")


def test_mart_publishing_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("publish_gold_marts")


def test_growth_mart_rebuild_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("refresh_growth_mart")


def test_bronze_replay_bounds_task_memory(assert_small_tasks):
    assert_small_tasks("replay_bronze_history")


def test_growth_mart_rebuild_with_many_buckets_bounds_task_memory(
    assert_small_tasks, settings
):
    settings(MANY_PARTITIONS_CONF | MANY_BUCKETS_CONF)
    assert_small_tasks("refresh_growth_mart")


@pytest.fixture
def mostly_unkeyed(spark, settings):
    """Build a 24 MB single-partition DataFrame with synthetic labels and 75% null keys."""
    settings(MANY_PARTITIONS_CONF | {TASK_ROWS_SETTING: 2_000, HOT_ROWS_SETTING: 400})
    return spark.range(24_000, numPartitions=1).selectExpr(
        "if(id % 4 = 0, id, NULL) AS key",
        "id AS value",
        "lpad(id, 1000, 'label') AS label",
    )


def test_lag_over_hot_series_bounds_task_memory(spark, mostly_unkeyed, tmp_path):
    with recorded_tasks(spark, tmp_path) as tasks:
        rows = with_previous_value(
            mostly_unkeyed, ["key"], ["value"], "value", "before"
        ).collect()
    null_key_values = [value for value in range(24_000) if value % 4]
    previous_by_value = dict(
        zip(null_key_values[1:], null_key_values[:-1], strict=True)
    )
    expected = [(value, previous_by_value.get(value)) for value in range(24_000)]
    assert sorted((row.value, row.before) for row in rows) == expected
    assert max(task["Peak Execution Memory"] for task in tasks) < TASK_BYTES


def test_mart_publishing_with_many_buckets_bounds_task_memory(
    assert_small_tasks, settings
):
    settings(MANY_PARTITIONS_CONF | MANY_BUCKETS_CONF)
    assert_small_tasks("publish_gold_marts")


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("hot_listed", [True, False])
def test_salted_semi_and_anti_joins_with_hot_key_bound_task_memory(
    spark, settings, monkeypatch, mostly_unkeyed, tmp_path, how, hot_listed
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lookup_keys = {*range(0, 24_000, 8), None if hot_listed else -1}
    lookup_df = builders.make_df(spark, "key long", [(key,) for key in lookup_keys])
    with recorded_tasks(spark, tmp_path) as tasks:
        rows = joins.salted_lookup_join(
            mostly_unkeyed, lookup_df, ["key"], how
        ).collect()
    matched = {
        value
        for value in range(24_000)
        if (None if value % 4 else value) in lookup_keys
    }
    expected = matched if how == "left_semi" else set(range(24_000)) - matched
    assert sorted(row.value for row in rows) == sorted(expected)
    assert max(task["Peak Execution Memory"] for task in tasks) < TASK_BYTES


def test_incremental_growth_refresh_with_many_buckets_bounds_task_memory(
    assert_small_tasks, settings
):
    settings(
        MANY_PARTITIONS_CONF
        | MANY_BUCKETS_CONF
        | {"spark.sql.files.minPartitionNum": 1}
    )
    assert_small_tasks("incremental_growth_refresh")
