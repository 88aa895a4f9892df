"""Tests for HyperMinHash sketches and near-duplicate grouping against an all-pairs reference."""

import random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    brute_force_components,
    make_documents_df,
    generate_words,
    shingles,
)
from yearline.llm import hyperminhash
from yearline.llm.arrays import lengths_to_offsets
from yearline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def _build_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    flat_hashes = np.concatenate([np.sort(hashes) for hashes in hash_sets])
    return hyperminhash.sketch(
        flat_hashes, lengths_to_offsets(np.array([len(hashes) for hashes in hash_sets]))
    )


def _random_hashes(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def _apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for word in generate_words(seed, num_edits):
        words[rng.randrange(len(words))] = word
    return words


def _assert_groups(result_df, texts, config):
    rows = collect_sorted_by_id(result_df)
    shingle_size = config.shingle_words
    assert [row["component_id"] for row in rows] == brute_force_components(
        texts, shingle_size, config.percent
    )
    assert [row["n_shingles"] for row in rows] == [
        len(shingles(text, shingle_size)) for text in texts
    ]
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000011" + "0001" + "1000000001".ljust(52, "1"), 2)
    (registers,) = _build_sketches(np.array([min_hash, min_hash + 2**54], np.uint64))
    assert registers[3] == 4 << 10 | 0b1000000001
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_jaccard_estimate_is_close_to_exact_similarity(size):
    hashes = _random_hashes(size * 5 // 4, size)
    left, right = _build_sketches(hashes[:size], hashes[-size:])
    (estimate,), _ = hyperminhash.estimate_jaccard(
        left, size, right[None], np.array([size])
    )
    assert estimate == pytest.approx(0.6, abs=0.1)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    registers = _build_sketches(*(_random_hashes(3000, seed) for seed in range(400)))
    collision_counts = [
        (registers[row] == registers[:row]).sum() for row in range(1, 400)
    ]
    (expected,) = hyperminhash.expected_collisions(3000, np.array([3000]))
    assert sum(collision_counts) / (400 * 399 / 2) == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_band_keys_match_at_threshold_and_differ_for_disjoint_sets(union):
    band_params = hyperminhash.choose_band_params(0.8, 1e-6)
    size = union * 9 // 10
    hash_sets = [_random_hashes(union, seed) for seed in range(300)]
    left_keys, right_keys = (
        hyperminhash.band_keys(
            _build_sketches(*(hashes[subset] for hashes in hash_sets)), *band_params
        )
        for subset in (slice(size), slice(-size, None))
    )
    assert (left_keys == right_keys).any(axis=1).all()
    assert len(np.unique(left_keys)) == left_keys.size


def test_grouping_handles_transitive_matches_and_edge_cases(spark):
    base_words = generate_words(1, 120)
    long_doc = generate_words(2, 150_000)
    chained_docs = [base_words[start : start + 100] for start in (0, 6, 12, 18)]
    # Sharing 17 of 20 shingles exactly meets the threshold; 16 of 20 falls below it.
    boundary_docs = [
        generate_words(3, 22),
        generate_words(3, 19),
        generate_words(4, 22),
        generate_words(4, 18),
    ]
    short_docs = [
        "Two Words",
        "two\n words",
        "words two",
        "É b c",
        "é b c",
        "x x x x x",
        "x x x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chained_docs[::-1],
        *boundary_docs,
        *short_docs,
        long_doc,
        long_doc[500:],
    ]
    docs_df = make_documents_df(
        spark, texts, kept="x", weight="x", n_shingles="x", pivot="x"
    )
    config = SimilarityConfig(shingle_words=3, percent=85)
    _assert_groups(near_duplicate_groups(docs_df, config), texts, config)


def test_tiling_large_bucket_preserves_connected_components(spark):
    base_words = generate_words(0, 120)
    cluster_docs = [
        _apply_random_edits(base_words, seed, seed % 7)[seed % 5 :]
        for seed in range(1, 200)
    ]
    # Outliers are too dissimilar to join the main cluster and match only their truncated copies.
    outliers = [_apply_random_edits(base_words, seed, 4) for seed in range(300, 320)]
    texts = [
        *outliers,
        *cluster_docs,
        *(words[:-1] for words in outliers),
        *[base_words] * 50,
    ]
    result_df = near_duplicate_groups(
        make_documents_df(spark, texts), tile_bytes=20_000
    )
    _assert_groups(result_df, texts, SimilarityConfig())


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    words = generate_words(5, 100)
    texts = [
        words,
        words[:-1],
        words,
        generate_words(6, 50),
        generate_words(6, 50),
        None,
        "no id",
    ]
    docs_df = make_documents_df(
        spark, texts, [7, 3, 9, 4, 4, 5, None], component_id="mine"
    )
    rows = collect_sorted_by_id(drop_near_duplicates(docs_df))
    assert [row["doc_id"] for row in rows] == [3, 4, 5]
    assert {row["component_id"] for row in rows} == {"mine"}


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
