"""Tests for substring deduplication against brute-force n-gram counts."""

import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    span_positions,
    generate_words,
    duplicate_positions,
    split_words,
)
from yearline.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def _assert_duplicates_removed(spark, texts, window_size):
    word_lists = [split_words(text) for text in texts]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), window_size)
    )
    for words, removed_positions, row in zip(
        word_lists, duplicate_positions(word_lists, window_size), rows, strict=True
    ):
        assert span_positions(row["removed_spans"]) == removed_positions
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    texts = []
    for case in range(21 * 21):
        for side, offset in enumerate(divmod(case, 21)):
            padding = generate_words(1000 + 2 * case + side, offset + case % 3)
            texts.append(padding[:offset] + generate_words(case, 35) + padding[offset:])
    below_threshold_docs = [
        generate_words(5000, 34) + ["left"],
        generate_words(5000, 34) + ["right"],
    ]
    _assert_duplicates_removed(spark, texts + below_threshold_docs, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_overlapping_matches_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(60)]
    _assert_duplicates_removed(spark, texts, window)


def test_exact_duplicates_shared_passages_and_edge_cases(spark):
    shared_passage = generate_words(1, 60)
    duplicate_doc = generate_words(2, 80)
    long_doc = generate_words(3, 150_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            generate_words(100 + seed, seed % 40) + shared_passage
            for seed in range(200)
        ),
        *[duplicate_doc] * 100,
        generate_words(4, 9) + duplicate_doc[20:60],
        *[generate_words(5, 34)] * 2,
        generate_words(6, 40) + ["between"] + generate_words(6, 40),
        ["x"] * 36,
        ["y"] * 35,
        long_doc,
        long_doc[-35:],
    ]
    _assert_duplicates_removed(spark, texts, 35)


def test_preserves_whitespace_and_extra_columns_and_deduplicates_rows(spark):
    texts = [
        "keep\n\na b c\tthis  too\n",
        "a  b c",
        *["only\nonce more"] * 2,
        None,
        "x",
    ]
    docs_df = make_documents_df(
        spark, texts, [1, 2, 3, 3, 4, None], starts="s", row="r", n_removed="old"
    )
    rows = collect_sorted_by_id(remove_repeated_passages(docs_df, 3))
    assert [
        (row["text"], row["n_removed"], row["starts"] + row["row"]) for row in rows
    ] == [
        ("keep\n\nthis  too\n", 3, "sr"),
        ("", 3, "sr"),
        ("only\nonce more", 0, "sr"),
        (None, 0, "sr"),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
