"""Tests for suffix arrays against a naive sort and for quality rules against n-gram counts."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    span_positions,
    generate_words,
    duplicate_positions,
    split_words,
)
from yearline.llm.arrays import spans_to_mask, lengths_to_offsets
from yearline.llm.quality import drop_low_quality, evaluate_quality
from yearline.llm.suffix_arrays import lcp_array, find_maximal_repeats, suffix_array


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None)
def test_suffix_and_lcp_arrays(symbols):
    symbols = [*symbols, 0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise(expected_order)
    ]
    order = suffix_array(np.array(symbols))
    assert order.tolist() == expected_order
    assert lcp_array(np.array(symbols), order).tolist() == [0, *expected_lcp]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_maximal_repeats_cover_duplicate_ngrams_within_each_sequence(
    sequences, ngram_size
):
    offsets = lengths_to_offsets(np.array([len(seq) for seq in sequences]))
    symbols = np.array([symbol for seq in sequences for symbol in seq], np.int64)
    starts, lengths = find_maximal_repeats(symbols, offsets)
    repeat_mask = spans_to_mask(
        starts[lengths >= ngram_size],
        (starts + lengths)[lengths >= ngram_size],
        len(symbols),
    )
    for sequence, (start, end) in zip(sequences, pairwise(offsets), strict=True):
        assert (
            set(np.flatnonzero(repeat_mask[start:end]))
            == duplicate_positions([sequence], ngram_size)[0]
        )


def test_quality_metrics_for_edge_cases_and_long_texts(spark):
    multiline_text = "a # b\n\n \n \na # b\na # b\r\n<é>\n<é>"
    texts = [
        *EDGE_CASE_TEXTS,
        multiline_text,
        multiline_text,
        ["x"] * 9,
        ["x"] * 8,
        generate_words(1, 50_000) * 4,
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(make_documents_df(spark, texts, n_words="x", kept="x"))
    )
    for text, row in zip(texts, rows, strict=True):
        words = split_words(text)
        (repeat_positions,) = duplicate_positions([words], 8)
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert (span_positions(row["repeat_spans"]), row["n_repeat_words"]) == (
            repeat_positions,
            len(repeat_positions),
        )
        assert row["repeat_chars"] == sum(len(words[pos]) for pos in repeat_positions)
        assert (row["base_failed"], row["kept"]) == (True, False)
    assert [(row["n_symbols"], row["n_dup_lines"]) for row in rows[5:8]] == [
        (0, 0),
        (7, 2),
        (7, 2),
    ]
    assert [row["longest_repeat"] for row in rows[-3:]] == [8, 7, 150_000]


def test_quality_thresholds_are_inclusive(spark):
    def make_words(length: int, repeat_length: int = 0) -> list[str]:
        words = [f"w{i:04d}" for i in range(length - repeat_length)]
        return words + words[:repeat_length]

    cases = [
        (make_words(19), True, False),
        (make_words(20), False, True),
        (make_words(200, 25), False, True),
        (make_words(200, 26), False, False),
        (make_words(200, 30), False, False),
        (make_words(200, 31), True, False),
        (make_words(5000, 200), False, True),
        (make_words(5000, 201), False, False),
    ]
    docs_df = make_documents_df(
        spark, [words for words, *_ in cases], kept="mine", row="mine"
    )
    actual = [
        (row["base_failed"], row["kept"])
        for row in collect_sorted_by_id(evaluate_quality(docs_df))
    ]
    assert actual == [case[1:] for case in cases]
    assert collect_sorted_by_id(drop_low_quality(docs_df)) == collect_sorted_by_id(
        docs_df.filter("doc_id IN (1, 2, 6)")
    )


def test_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
