"""Tests for connected components and nearest neighbours against brute-force results."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.builders import assert_rows, make_df
from yearline.operators.components import connected_components
from yearline.operators.neighbours import nearest_neighbours


def test_long_chains_stars_and_cycles_are_each_one_component(spark):
    nodes = Random(0).sample(range(1000), 205)
    chain, star, cycle, (isolated,) = (
        nodes[:100],
        nodes[100:200],
        nodes[200:204],
        nodes[204:],
    )
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    assert_rows(
        connected_components(
            make_df(
                spark, "a int, b int", [*edges, (isolated, isolated), (isolated, None)]
            )
        ),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in sorted(component)[1:]
        ],
    )


def find_neighbours(spark, vectors: np.ndarray, k: int, effort: float = 1) -> list:
    rows = [(f"{index:05d}", vector) for index, vector in enumerate(vectors.tolist())]
    points_df = make_df(spark, "id string, vector array<double>", rows)
    return sorted(nearest_neighbours(points_df, k, effort, cell_size=20).collect())


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def test_finds_neighbours_across_cells_and_among_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    duplicates = np.full((150, 4), 0.25)
    vectors = np.vstack([rng.normal(size=(299, 4)), duplicates, np.full((1, 4), 50)])
    distances = pairwise_distances(vectors)

    neighbours = find_neighbours(spark, vectors, 3)

    expected = np.sort(distances)[:, :3].ravel()
    assert [row["distance"] for row in neighbours] == pytest.approx(expected)
    assert [
        distances[int(row["id"]), int(row["neighbour"])] for row in neighbours
    ] == list(expected)
    assert len({(row["id"], row["neighbour"]) for row in neighbours}) == len(neighbours)


@pytest.mark.parametrize("points", [100, 1500, 20_000])
def test_recall_is_high_at_half_effort_across_dataset_sizes(spark, points):
    vectors = np.random.default_rng(0).normal(size=(points, 10))
    distances = [
        row["distance"] for row in find_neighbours(spark, vectors, 5, effort=0.5)
    ]
    sample = vectors[:1500]
    kth_distances = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 5)[5]
        for vector in sample
    ]
    assert (
        np.reshape(distances, (-1, 5))[: len(sample)].T <= np.add(kth_distances, 1e-9)
    ).mean() >= 0.97


@pytest.mark.parametrize("points", [1, 3])
def test_returns_all_other_points_when_k_exceeds_dataset_size(spark, points):
    assert len(find_neighbours(spark, np.eye(points), 5)) == points * (points - 1)


def test_nearest_neighbours_accepts_integer_vectors(spark):
    points_df = spark.range(3).selectExpr(
        "string(id) AS id", "array(id * id) AS vector"
    )
    neighbours_df = nearest_neighbours(points_df, 1)
    assert_rows(neighbours_df, [("0", 1, "1", 1), ("1", 1, "0", 1), ("2", 1, "1", 3)])
