"""Sliced window functions must return the same results as Spark's native window functions."""

import math
from random import Random
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import assert_rows, make_df
from tests.comparison import assert_same_rows
from yearline.operators import ordered
from yearline.operators.ranges import explode_range
from yearline.operators.skew import HOT_ROWS_SETTING, find_hot_groups


@pytest.fixture
def rows(spark):
    """Build two hot groups (one with a null key) and some small ones. Ties span several slices."""
    rng = Random(0)
    groups = ["hot"] * 300 + [None] * 150 + list("abcdefghij") * 3
    values = [None, math.nan, math.inf, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0]
    data = [
        (row_id, group, rng.choice([*values, rng.random()]), rng.randint(0, 9))
        for row_id, group in enumerate(rng.sample(groups, len(groups)))
    ]
    return make_df(
        spark, "id int, team string, value double, weight long", data
    ).repartition(5)


def test_only_groups_above_threshold_are_hot(rows, settings):
    assert find_hot_groups(rows, ["team"]) is None
    settings({HOT_ROWS_SETTING: 20})
    hot_groups = find_hot_groups(rows, ["team"])
    assert_rows(
        rows.filter(hot_groups.contains).groupBy("team").count(),
        [("hot", 300), (None, 150)],
    )


def test_rank_handles_ties_across_slices(rows, settings):
    settings({HOT_ROWS_SETTING: 20})
    window = Window.partitionBy("team").orderBy(F.desc_nulls_last("value"))
    assert_same_rows(
        ordered.rank_within_groups(rows, ["team"], "value", "rank").toArrow(),
        rows.withColumn("rank", F.rank().over(window)).toArrow(),
    )


def test_sliced_window_functions_match_native_windows(rows, settings):
    settings({HOT_ROWS_SETTING: 20})
    window = Window.partitionBy("team").orderBy("id")
    window_functions = {
        "position": (ordered.position(), F.count("*").over(window)),
        "size": (ordered.group_size(), F.count("*").over(Window.partitionBy("team"))),
        "sum": (ordered.running_sum("weight"), F.sum("weight").over(window)),
        "max": (ordered.running_max("value"), F.max("value").over(window)),
        "previous": (ordered.lag("value"), F.lag("value").over(window)),
    }
    sliced, native = (
        {name: pair[i] for name, pair in window_functions.items()} for i in (0, 1)
    )
    assert_same_rows(
        ordered.apply_window_functions(rows, ["team"], ["id"], sliced).toArrow(),
        rows.withColumns(native).toArrow(),
    )


@pytest.mark.usefixtures("either_way")
def test_medians_are_exact_for_odd_and_even_counts(spark):
    groups = {"one": [4], "even": [1, 9, 2, 4], "odd": [5, 5, 1, 8, 7], None: [3, 3]}
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    assert_rows(
        ordered.exact_medians(
            make_df(spark, "team string, x double", data), ["team"], "x", "mid"
        ),
        [(name, median(values), len(values)) for name, values in groups.items()],
    )


def test_sort_with_position_numbers_rows_across_partitions(rows, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = ordered.sort_with_position(
        rows.select("team", "id"), ["team", "id"]
    ).collect()
    expected = sorted(
        rows.select("team", "id").collect(), key=lambda row: (row[0] or "", row[1])
    )
    assert actual == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_explode_range_emits_every_value_in_inclusive_range(spark):
    ranges_df = make_df(
        spark, "low int, high int", [(2, 25_000), (3, 3), (5, 4), (1, None)]
    )
    exploded_df = explode_range(ranges_df, ranges_df["low"], ranges_df["high"], "n")
    assert_rows(
        exploded_df.groupBy("low").agg(F.count("n"), F.sum("n")),
        [(2, 24_999, sum(range(2, 25_001))), (3, 1, 3)],
    )
