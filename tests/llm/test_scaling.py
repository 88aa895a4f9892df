"""Tests for the scalability and fault tolerance of the corpus operators."""

from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import physical_plan
from yearline.llm import queries, substrings


@pytest.mark.parametrize(
    "query",
    [queries.repetition_quality, queries.document_token_counts, queries.bpe_round_trip],
)
def test_per_document_queries_prune_columns_and_avoid_shuffles(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


def test_hot_anchor_key_is_emitted_once_per_task():
    occurrences = pa.table(
        {"anchor": [7] * 99 + [8], "start": [0] * 100, "doc_id": range(100, 200)}
    )
    marked = substrings._mark_local_duplicates(occurrences, ["anchor"])
    assert np.unique(marked["anchor"], return_counts=True)[1].max() == 1
    assert {7, 8} <= set(marked["anchor"].to_pylist())
    assert marked["settled"].to_pylist() == [True] * 99 + [False]


@pytest.mark.parametrize(
    "query", [queries.repeated_passage_removal, queries.packed_pieces]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, settings, sample_dir, query
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = query(spark, sample_dir).repartition(4, "doc_id")
    expected = Counter(result_df.collect())

    row_iterator = result_df.toLocalIterator()
    first_rows = list(islice(row_iterator, 10))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    assert Counter([*first_rows, *row_iterator]) == expected
