"""Tests for BPE encoding, decoding and token counting against the tokenizers library."""

import json
import os
import random
import string
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
)
from yearline.llm import bpe
from yearline.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from yearline.llm.token_counts import count_texts, count_tokens, compute_prefix_counts
from yearline.llm.transducer import CountingTransducer, TokenTransitions
from yearline.llm.vocabulary import load_vocabulary

_FRAGMENTS = [
    *" \n\t\x00\x1c\x85  'sdtm1٣½ÉİΣßµÿ!=-😀中",
    *("  ", "re", "ve", "ll", "'S", "the", "é", "가", "<|"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@cache
def library(name: str) -> Tokenizer:
    """Load the reference tokenizer from TOKENIZER_DIR."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    """Return the reference tokenizer's token IDs for each text."""
    encodings = library(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def hard_texts():
    rng = random.Random(0)
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    tokens = [
        token.decode(errors="ignore")
        for token in load_vocabulary(BYTE_VOCABULARY).tokens
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(_FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)),
        *("a".join(map(chr, rng.choices(code_points, k=8))) for _ in range(500)),
        *("".join(rng.choices(tokens, k=4)).replace(" ", "") for _ in range(500)),
        *(
            pattern * count
            for pattern in ("a", "=", "-", " ", "ab", "0", "ÃÂ")
            for count in (67, 1001)
        ),
        "".join(rng.choices(string.ascii_lowercase, k=5000)),
    ]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_token_ids_match_reference_tokenizer(hard_texts, name):
    encoded = bpe.encode_texts(load_vocabulary(name), pa.array(hard_texts))
    assert encoded.to_pylist() == reference_token_ids(name, hard_texts)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_parallel_merges_in_long_words_match_sequential_bpe(name):
    rng = random.Random(1)
    subwords = [
        token.decode() for token in load_vocabulary(name).tokens if token.isalpha()
    ]

    def make_repetitive_text(patterns: list[str]) -> str:
        repeat_counts = rng.choices([1, 1, 1, 2, 3, 127, 128, 515, 900], k=30)
        return "".join(rng.choice(patterns) * count for count in repeat_counts)

    texts = [
        "".join(rng.choices(subwords, k=20_000)),
        "".join(rng.choices(string.ascii_lowercase, k=50_000)),
        *(make_repetitive_text([*"aeflostz", "ha", "ÃÂ", "中"]) for _ in range(30)),
        *(make_repetitive_text([*"-=.*_#!", "—", "=-"]) for _ in range(30)),
    ]
    encoded = bpe.encode_texts(load_vocabulary(name), pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(name, texts)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
@pytest.mark.parametrize("texts", [[], [None], ["", " "], ["<|endoftext|>"]])
def test_encodes_empty_blank_and_special_token_batches(name, texts):
    encoded = bpe.encode_texts(load_vocabulary(name), pa.array(texts, pa.string()))
    assert encoded.to_pylist() == reference_token_ids(name, texts)


def test_transition_table_stays_bounded_within_long_text():
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens]
    texts = ["short", "".join(random.Random(2).choices(tokens, k=20_000)), None]
    transducer = CountingTransducer(TokenTransitions(vocabulary), 1000)
    token_counts = count_texts(vocabulary, transducer, 2, pa.array(texts))
    assert token_counts.to_pylist() == [
        len(ids) for ids in reference_token_ids(BYTE_VOCABULARY, texts)
    ]
    # Processing the full text visits several times more states than this limit.
    assert transducer.compiled_states < 12_000


@pytest.mark.parametrize(("chunk_bytes", "max_states"), [(5, 2**16), (128, 10)])
def test_token_counts_are_independent_of_chunk_size_and_state_limit(
    hard_texts, chunk_bytes, max_states
):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    transducer = CountingTransducer(TokenTransitions(vocabulary), max_states)
    for texts in (hard_texts[::2], hard_texts[1::2], [None, ""]):
        token_counts = count_texts(vocabulary, transducer, chunk_bytes, pa.array(texts))
        assert token_counts.to_pylist() == [
            len(ids) for ids in reference_token_ids(BYTE_VOCABULARY, texts)
        ]


def test_prefix_scan_matches_sequential_transitions():
    rng = np.random.default_rng(0)
    next_states = rng.integers(4, size=(37, 4))
    emitted_counts = rng.integers(9, size=(37, 4))
    state, total, expected = 0, 0, []
    for chunk in range(37):
        state, total = next_states[chunk, state], total + emitted_counts[chunk, state]
        expected.append(total)
    assert compute_prefix_counts(next_states, emitted_counts).tolist() == expected


def test_document_round_trip_and_token_counts(spark):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's<|endoftext|> over",
        "twice",
        "twice",
        " ".join(generate_words(0, 200_000)),
    ]
    docs_df = make_documents_df(spark, texts, token_ids="x", decoded="x", n_tokens="x")
    rows = collect_sorted_by_id(
        count_tokens(
            bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary), vocabulary
        )
    )
    for text, ids, row in zip(
        texts, reference_token_ids(BYTE_VOCABULARY, texts), rows, strict=True
    ):
        assert (row["token_ids"], row["decoded"]) == (ids, text or "")
        assert (row["n_tokens"], row["n_bytes"]) == (
            len(ids),
            len((text or "").encode()),
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(300), 50_256, 60_000], k=9) for _ in range(300)]
    token_ids = pa.array([*id_lists, None, [None, 64, -1]], pa.list_(pa.int32()))
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(token_ids)), "token_ids": token_ids})
    )
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_id(
            bpe.decode(encoded_df, load_vocabulary(BYTE_VOCABULARY))
        )
    ]
    assert decoded == [*library(BYTE_VOCABULARY).decode_batch(id_lists, False), "", "a"]


def test_empty_input(spark):
    vocabulary = load_vocabulary(BYTE_VOCABULARY)
    encoded_df = bpe.encode(make_documents_df(spark, []), vocabulary)
    assert count_tokens(bpe.decode(encoded_df, vocabulary), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(library(BYTE_VOCABULARY).to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="not a supported kind"):
        load_vocabulary("other.json", str(tmp_path))
