"""Exact token counts without materializing tokens, by running a transducer on chunks in parallel.

Texts are split into fixed-size chunks regardless of token boundaries. Each chunk becomes a map from
its possible entry states to an exit state and the number of tokens emitted. These maps compose, so
a parallel prefix scan gives the cumulative count at every chunk boundary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.llm import pieces
from yearline.llm.arrays import flatten_texts, lengths_to_offsets, concat_ranges, totals
from yearline.llm.corpus import batched_arrow_udf
from yearline.llm.transducer import START_STATE, CountingTransducer, TokenTransitions
from yearline.llm.vocabulary import Vocabulary

CHUNK_BYTES = 128

_UNUSED = -1
# Chunks per scan. A scan is extended to the next chunk that ends on a piece boundary.
_CHUNKS_PER_SCAN = 5000


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, is_piece_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each entry state of each chunk to the next chunk's entry index and a token count.

    Entry 0 is the start state. More entries are added until each chunk has one for every possible
    exit state of the previous chunk. There are rarely more than two, because pieces are short.
    """
    entries, exits, token_counts = [], [], []
    worklist = [np.full(len(chunks), START_STATE, np.int32)]
    while worklist:
        entry_states = worklist.pop()
        for visited in entries:
            entry_states[entry_states == visited] = _UNUSED
        unvisited = np.flatnonzero(entry_states != _UNUSED)
        if len(unvisited):
            exit_states, counts = np.full_like(entry_states, _UNUSED), np.zeros(
                len(entry_states), np.int64
            )
            exit_states[unvisited], counts[unvisited] = transducer.run(
                entry_states[unvisited], chunks[unvisited], is_piece_end[unvisited]
            )
            entries.append(entry_states)
            exits.append(exit_states)
            token_counts.append(counts)
            worklist.append(np.roll(exit_states, 1))
    next_entries = np.roll(np.stack(entries, axis=1), -1, axis=0)
    transitions = [
        (next_entries == exit_states[:, None]).argmax(axis=1) for exit_states in exits
    ]
    return np.stack(transitions, axis=1), np.stack(token_counts, axis=1)


def compute_prefix_counts(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count per chunk, using a Hillis-Steele scan of the state maps."""
    transitions = transitions.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(transitions):
        intermediate = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], intermediate, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], intermediate, axis=1
        )
        stride *= 2
    return counts[:, 0]


def _count_chunk_tokens(
    transducer: CountingTransducer, chunks: np.ndarray, is_piece_end: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-chunk token counts, one array per scan.

    Each scan ends in the start state, so the transition table can be trimmed between scans. It
    would otherwise keep growing throughout a very long text.
    """
    start = 0
    boundaries = np.flatnonzero(is_piece_end[:, -1]) + 1
    while start < len(chunks):
        end = boundaries.take(
            np.searchsorted(boundaries, start + _CHUNKS_PER_SCAN), mode="clip"
        )
        transducer.trim()
        state_maps = build_state_maps(
            transducer, chunks[start:end], is_piece_end[start:end]
        )
        yield np.diff(compute_prefix_counts(*state_maps), prepend=0)
        start = end


def count_texts(
    vocabulary: Vocabulary,
    transducer: CountingTransducer,
    chunk_bytes: int,
    texts: pa.Array,
) -> pa.Array:
    """Return the token count of each text, or 0 for a null text."""
    data, offsets = flatten_texts(texts)
    if len(data) == 0:
        return pa.array(np.zeros(len(texts), np.int64))
    segments, special_ids, text_segments = pieces.split_on_special_tokens(
        data, offsets, vocabulary.special_ids
    )
    char_classes = pieces.classify_bytes(data, vocabulary.character_kinds)
    is_boundary = pieces.cuts_keeping_spaces(data, char_classes, segments)

    # Padding and special-token strings are processed as one-byte pieces of one token each. The
    # resulting overcount is subtracted at the end.
    special_bytes = np.diff(segments) * (special_ids >= 0)
    is_boundary[concat_ranges(segments[:-1], special_bytes)] = True
    lengths = np.diff(offsets)
    padding = -lengths % chunk_bytes
    overcount = padding + totals(special_bytes - (special_ids >= 0), text_segments)
    pad_positions = np.repeat(offsets[1:], padding)
    chunks = np.insert(data, pad_positions, 0).reshape(-1, chunk_bytes)
    is_piece_end = np.insert(is_boundary[1:], pad_positions, True).reshape(
        -1, chunk_bytes
    )

    token_counts = np.concatenate(
        [*_count_chunk_tokens(transducer, chunks, is_piece_end)]
    )
    return pa.array(
        totals(token_counts, lengths_to_offsets((lengths + padding) // chunk_bytes))
        - overcount
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add or overwrite `n_bytes` and `n_tokens`, computed over each row's full `text`.

    Counts match the tokenizers library with `add_special_tokens=False`; a special-token string
    inside a text counts as one token. Both values are 0 for null or empty text. Rows are processed
    without a shuffle, regardless of id, and duplicate rows get identical results.
    """
    transducer = CountingTransducer(TokenTransitions(vocabulary))
    count_udf = batched_arrow_udf(
        partial(count_texts, vocabulary, transducer, chunk_bytes), "long"
    )
    text = F.col("text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf(text)})
