"""Tests for upserts and for deduplicating to the latest row per key."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import assert_rows, make_df
from yearline.operators.latest import (
    keep_latest,
    keep_latest_with_count,
    top_ranked_rows,
)
from yearline.operators.merge import replace_groups, upsert

ROW_SCHEMA = "key string, value int, time int"

TARGET_ROWS = [
    ("a", 1, 10),
    ("b", 2, 20),
    ("c", 3, 10),
    ("c", 4, 30),
    ("e", 5, 10),
    (None, 4, 10),
]
SOURCE_ROWS = [
    ("a", 11, 20),
    ("b", 22, 10),
    ("c", None, 20),
    ("d", 44, 20),
    (None, 55, 20),
]

nullable_int_strategy = st.none() | st.integers(0, 2)
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "A", " a"]),
        nullable_int_strategy,
        nullable_int_strategy,
    )
)


@pytest.mark.usefixtures("either_way")
def test_upsert_overwrites_matched_rows_and_never_matches_null_keys(spark):
    merged_df = upsert(
        make_df(spark, ROW_SCHEMA, TARGET_ROWS),
        make_df(spark, ROW_SCHEMA, SOURCE_ROWS),
        ["key"],
    )
    assert_rows(merged_df, [*SOURCE_ROWS, ("c", None, 20), ("e", 5, 10), (None, 4, 10)])


@pytest.mark.usefixtures("either_way")
def test_conditional_upsert_updates_only_when_source_is_newer(spark):
    merged_df = upsert(
        make_df(spark, ROW_SCHEMA, TARGET_ROWS),
        make_df(spark, ROW_SCHEMA, SOURCE_ROWS),
        ["key"],
        ["time"],
    )
    unchanged_rows = [("b", 2, 20), ("c", 4, 30), ("e", 5, 10), (None, 4, 10)]
    assert_rows(
        merged_df,
        [
            *unchanged_rows,
            ("a", 11, 20),
            ("c", None, 20),
            ("d", 44, 20),
            (None, 55, 20),
        ],
    )


@pytest.mark.parametrize("if_greater", [[], ["time"]])
def test_broadcast_upsert_matches_shuffle_and_preserves_target_only_columns(
    spark, if_greater
):
    target_df = make_df(
        spark, f"{ROW_SCHEMA}, note int", [(*row, row[1]) for row in TARGET_ROWS]
    )
    shuffled_df, broadcast_df = (
        upsert(
            target_df,
            make_df(spark, ROW_SCHEMA, SOURCE_ROWS),
            ["key"],
            if_greater,
            size,
        )
        for size in (None, 1)
    )
    assert_rows(broadcast_df, map(tuple, shuffled_df.collect()))
    assert_rows(
        broadcast_df.filter("key IN ('a', 'd')"),
        [("a", 11, 20, 1), ("d", 44, 20, None)],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(target=rows_strategy, batch=rows_strategy)
def test_upsert_of_deduplicated_batch_matches_reference_implementation(
    spark, target, batch
):
    def recency_key(row):
        return [-1 if value is None else value for value in (row[2], row[1])]

    latest_by_key = {row[0]: row for row in sorted(batch, key=recency_key)}
    matched_keys = latest_by_key.keys() & {key for key, _, _ in target} - {None}
    expected = [
        latest_by_key[row[0]] if row[0] in matched_keys else row for row in target
    ]
    expected += [row for key, row in latest_by_key.items() if key not in matched_keys]

    source_df = keep_latest(
        make_df(spark, ROW_SCHEMA, batch), ["key"], ["time", "value"]
    )
    assert_rows(
        upsert(make_df(spark, ROW_SCHEMA, target), source_df, ["key"]), expected
    )


@pytest.mark.usefixtures("either_way")
def test_skewed_null_keys_never_match(spark):
    null_key_rows = [(None, 1, 10)] * 5
    merged_df = upsert(
        make_df(spark, ROW_SCHEMA, null_key_rows),
        make_df(spark, ROW_SCHEMA, SOURCE_ROWS),
        ["key"],
        ["time"],
    )
    assert_rows(merged_df, null_key_rows + SOURCE_ROWS)


@pytest.mark.usefixtures("either_way")
def test_keys_match_across_integer_widths(spark):
    target_df = make_df(spark, "key int, value int", [(1, 0)] * 3)
    source_df = make_df(spark, "key long, value int", [(1, 7), (2**40, 8)])
    assert_rows(upsert(target_df, source_df, ["key"]), [(1, 7)] * 3 + [(2**40, 8)])


def test_keep_latest_with_count_returns_latest_row_and_count_per_key(spark):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [*TARGET_ROWS, ("a", 9, None), (None, None, 11), ("e", 5, 10)],
    )
    assert_rows(
        keep_latest_with_count(df, ["key"], ["time", "value"], "rows"),
        [
            ("a", 1, 10, 2),
            ("b", 2, 20, 1),
            ("c", 4, 30, 2),
            ("e", 5, 10, 2),
            (None, None, 11, 2),
        ],
    )


@pytest.mark.usefixtures("either_way")
def test_replace_groups_treats_null_as_a_group(spark):
    groups_df = make_df(spark, "key string", [("c",), (None,)])
    result_df = replace_groups(
        make_df(spark, ROW_SCHEMA, TARGET_ROWS),
        groups_df,
        make_df(spark, ROW_SCHEMA, [("c", 0, 0)]),
    )
    assert_rows(result_df, [("a", 1, 10), ("b", 2, 20), ("e", 5, 10), ("c", 0, 0)])


def test_top_ranked_rows_includes_all_ties_at_cutoff(spark):
    values = [9, 7, 7, 7, 7, 1, None]
    df = make_df(
        spark,
        "key string, value int",
        [*((None, value) for value in values), ("b", None)],
    )
    assert_rows(
        top_ranked_rows(df, ["key"], "value", 2, "rank"),
        [(None, 9, 1)] + [(None, 7, 2)] * 4,
    )
