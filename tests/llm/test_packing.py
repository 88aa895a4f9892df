"""Tests for the genetic operators and for packing each token into a sequence exactly once."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_words
from yearline.llm.genetic import Island
from yearline.llm.packing import (
    EvolutionConfig,
    SequenceConfig,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from yearline.llm.queries import WORD_VOCABULARY
from yearline.llm.vocabulary import load_vocabulary


def assert_packed(rows: list[dict], texts: dict[int, str | None], capacity: int) -> int:
    """Assert that all pieces are packed without gaps; return the sequence count minus its lower bound."""
    expected = []
    for doc_id, token_ids in zip(
        texts, reference_token_ids(WORD_VOCABULARY, list(texts.values())), strict=True
    ):
        token_ids = np.array([*token_ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) + -sum(sequence_lengths.values()) // capacity


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.integers(0, 99))
@settings(deadline=None)
def test_genetic_operators_produce_valid_packings(lengths, seed):
    island = Island(np.array(lengths), 20, [seed])
    parent_a, parent_b = island.founders(2)
    patterns = [[10, 10], [19, 1], [7, 7, 6], [20]]
    offspring = [
        island.crossover(parent_a, parent_b),
        island.mutate(parent_a),
        island.welcome(parent_b, patterns),
    ]
    for packing in (
        parent_a,
        parent_b,
        *offspring,
        *island.evolve([parent_a, parent_b], 2, 2),
    ):
        bin_loads = island.fills(packing)
        assert packing.min() == 0 and bin_loads.min() > 0 and bin_loads.max() <= 20


def test_evolution_improves_on_best_fit_decreasing():
    # These triplets fill exactly 40 bins, an optimum that best-fit decreasing misses.
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 40)
    second = rng.integers(250, 260, 40)
    island = Island(np.concatenate([first, second, 1000 - first - second]), 1000, [0])
    best_fit = island.founders(1)
    assert island.evolve(best_fit, 30, 4)[0].max() + 1 <= 42 < best_fit[0].max() + 1


def test_migration_rebuilds_bins_from_items_of_matching_length():
    island = Island(np.array([5, 4, 3, 3, 3, 2]), 10, [0])
    (packing,) = island.founders(1)
    assert island.fills(packing).tolist() == [9, 9, 2]
    assert island.fills(island.welcome(packing, [[6, 4], [5, 3, 2]])).tolist() == [
        10,
        10,
    ]


def test_packs_each_token_once_regardless_of_partitioning(spark):
    # "a" is one token, so the last three texts end just before, at and after a sequence boundary.
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, seed % 30)) for seed in range(400)),
    ]
    texts += [
        " ".join(generate_words(0, 3000)),
        *["same"] * 40,
        *("a " * size for size in (62, 63, 64)),
    ]
    ids = [*range(len(texts)), 3, None]
    docs_df = make_documents_df(
        spark, [*texts, texts[3], "no id"], ids, length="x", piece="x"
    )
    sequence_config = SequenceConfig(load_vocabulary(WORD_VOCABULARY), 64)
    evolution_config = EvolutionConfig(island_pieces=250)

    placements_df = pack_documents(docs_df, sequence_config, evolution_config)
    rows = placements_df.toArrow().to_pylist()
    assert assert_packed(rows, dict(enumerate(texts)), 64) <= 4
    repartitioned_rows = (
        pack_documents(docs_df.repartition(5), sequence_config, evolution_config)
        .toArrow()
        .to_pylist()
    )
    assert sorted(map(str, repartitioned_rows)) == sorted(map(str, rows))

    sequences = assemble_sequences(docs_df, sequence_config, placements_df).collect()
    tokens_by_sequence = {
        row.sequence_id: np.array(row.token_ids, "<u4") for row in sequences
    }
    for row in rows:
        piece_tokens = tokens_by_sequence[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
        assert zlib.crc32(piece_tokens) == row["ids_crc32"]


@pytest.mark.parametrize(
    ("length", "needed"),
    [("1 + id % 5", 18), ("100L", 600), ("51L", 600)],
    ids=["short pieces", "no remnants", "only remnants"],
)
def test_multiple_islands_do_not_increase_sequence_count(spark, length, needed):
    pieces_df = spark.range(600).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "0L AS start",
        f"{length} AS length",
        "id AS ids_crc32",
    )
    rows = (
        place_pieces(pieces_df, 100, EvolutionConfig(island_pieces=140))
        .orderBy("offset")
        .collect()
    )
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(row.doc_id for row in rows) == list(range(600))
    assert len(sequence_lengths) == needed and max(sequence_lengths.values()) <= 100


def test_empty_input(spark):
    sequence_config = SequenceConfig(load_vocabulary(WORD_VOCABULARY))
    assert pack_documents(make_documents_df(spark, []), sequence_config).collect() == []
