"""Tests for top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from yearline.llm.impact_index import ImpactIndex
from yearline.llm.search import build_index, quantize, top_k


def _make_embeddings_df(spark, vectors: list, ids: list | None = None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "vector": pa.nulls(len(vectors), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("spread", [1, 3, 100, 10**8])
@pytest.mark.parametrize("shape", [(1, 1), (4, 3), (500, 2), (500, 24)])
def test_index_returns_exact_top_k_and_breaks_ties_by_row_order(spread, shape):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, shape)
    index = ImpactIndex.build(vectors)
    for query in [
        *rng.integers(-spread, spread + 1, (30, shape[1])),
        np.zeros(shape[1], int),
    ]:
        rows, scores, _ = index.search(query, 6)
        expected = np.argsort(-(vectors @ query), kind="stable")[:6]
        assert rows.tolist() == expected.tolist()
        assert scores.tolist() == (vectors @ query)[rows].tolist()


def test_search_terminates_early_when_score_gap_is_large():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 32, (4000, 64)).astype(np.int64)
    vectors[:5] = vectors[0]
    index = ImpactIndex.build(vectors)
    rows, _, postings_read = index.search(vectors[0], 5)
    assert rows.tolist() == [0, 1, 2, 3, 4]
    assert postings_read < index.postings.size / 2


def test_returns_global_top_k_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    valid_vectors = [*rng.normal(0, 0.2, (150, 8)).tolist(), *[[0.3] * 8] * 70]
    valid_vectors += [[0.0] * 8, [], [-0.001, 0.5], [0.1] * 11]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    ids = [*range(len(valid_vectors) + len(invalid_vectors)), 0, None]
    vectors_df = quantize(
        _make_embeddings_df(
            spark, [*valid_vectors, *invalid_vectors, valid_vectors[0], [1.0]], ids
        )
    )
    actual = top_k(build_index(vectors_df, 700), vectors_df, 5, 1000).collect()

    quantized = [[math.floor(256 * x) for x in vector] for vector in valid_vectors]
    expected = []
    for query_id, query in enumerate(quantized):
        scores = [sum(map(math.prod, zip(query, candidate))) for candidate in quantized]
        neighbors = sorted(
            set(range(len(quantized))) - {query_id}, key=lambda row: (-scores[row], row)
        )
        expected += [
            (query_id, rank, row, scores[row])
            for rank, row in enumerate(neighbors[:5], 1)
        ]
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[1.0]], []), ([[0.0], []], [(0, 1, 1, 0), (1, 1, 0, 0)])],
)
def test_fewer_than_k_vectors(spark, vectors, expected):
    vectors = quantize(_make_embeddings_df(spark, vectors))
    assert (
        sorted(map(tuple, top_k(build_index(vectors), vectors, 5).collect()))
        == expected
    )
