"""BPE encoding and decoding using batched merge rounds.

The distinct pieces (pre-tokens) of a batch are stored in one flat symbol array. Each round merges
the lowest-ranked pair in every piece and drops fully merged pieces from the array. Token ids match
the tokenizers library without added special tokens; a special token's string within a text is
encoded as that token.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearline.llm import pieces
from yearline.llm.arrays import (
    count_true_per_list,
    flatten_lists,
    flatten_texts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    text_array,
)
from yearline.llm.corpus import batched_arrow_udf, expand_struct
from yearline.llm.vocabulary import NO_MERGE, Vocabulary
from yearline.llm.words import Words

# Larger batches have a lower proportion of distinct pieces.
ENCODE_BYTES = 5 * 2**19

_PIECE_END = NO_MERGE + 1


def _drop_overlapping_pairs(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other overlapping pair, from the left: `aaaaa` merges into `aa aa a`.

    A run whose start is not in `positions` is deferred, as the start determines which pairs merge.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[
        ((positions - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[positions])
    ]


def _find_local_rank_minima(ranks: np.ndarray, radius: int) -> np.ndarray:
    """Return a mask of pairs with no lower rank within `radius`, the maximum token length.

    No higher-priority rule can consume their symbols, so they can merge before the rest of their
    piece. Otherwise a text without spaces would need one round per applicable merge rule.
    """
    block_minima = np.pad(
        np.minimum.reduceat(ranks, np.arange(0, len(ranks), radius)), 1, "edge"
    )
    min_ranks = np.minimum.reduce(
        [block_minima[:-2], block_minima[1:-1], block_minima[2:]]
    )
    return (
        ranks
        == np.repeat(np.where(min_ranks < NO_MERGE, min_ranks, -1), radius)[
            : len(ranks)
        ]
    )


def merge_pieces(vocabulary: Vocabulary, piece_texts: pa.Array) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each piece. Pieces must be non-empty."""
    data, offsets = flatten_texts(piece_texts)
    lengths = np.diff(offsets)
    last_positions = offsets[1:] - 1
    symbols = vocabulary.byte_ids.take(data)
    symbols[last_positions] = vocabulary.last_byte_ids[data[last_positions]]
    # For each symbol, track the rank of the pair it starts and its original byte offset.
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    ranks[last_positions] = _PIECE_END
    byte_offsets = np.arange(len(symbols), dtype=np.int32)
    tokens = symbols.copy()

    while len(symbols):
        starts = lengths_to_offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        can_merge = min_ranks < NO_MERGE
        target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), lengths)
        is_candidate = ranks == target_ranks
        if lengths.max() > vocabulary.longest_token:
            is_candidate |= _find_local_rank_minima(ranks, vocabulary.longest_token)
        merge_positions = _drop_overlapping_pairs(np.flatnonzero(is_candidate), ranks)
        tokens[byte_offsets[merge_positions]] = symbols[merge_positions] = (
            vocabulary.merges[ranks[merge_positions], 2]
        )
        tokens[byte_offsets[merge_positions + 1]] = -1

        ranks[merge_positions] = ranks[merge_positions + 1]
        for neighbours in (merge_positions - 1, merge_positions):
            ranks[neighbours[ranks[neighbours] != _PIECE_END]] = -1
        active = target_ranks >= 0
        active[merge_positions + 1] = False
        active = np.flatnonzero(active)
        symbols = symbols[active]
        ranks = ranks[active]
        byte_offsets = byte_offsets[active]
        lengths = np.diff(np.flatnonzero(ranks == _PIECE_END), prepend=-1)
        changed = np.flatnonzero(ranks < 0)
        ranks[changed] = vocabulary.ranks(symbols[changed], symbols[changed + 1])

    return list_array(tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets])


def _normalize_texts(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Apply Unicode composition and lowercasing. Latin-1 texts only need lowercasing."""
    texts = text_array(data, offsets)
    has_non_latin1 = count_true_per_list(data >= 0xC4, offsets) > 0
    normalized = map(
        vocabulary.normalizer.normalize_str, texts.filter(has_non_latin1).to_pylist()
    )
    return pc.replace_with_mask(
        pc.utf8_lower(texts), has_non_latin1, pa.array(normalized, texts.type)
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them into one list per range of `offsets`."""
    gathered = lists.take(indices)
    return list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    data, offsets = flatten_texts(texts)
    segments, special_ids, text_segments = pieces.split_on_special_tokens(
        data, offsets, vocabulary.special_ids
    )
    if vocabulary.normalizer is not None:
        data, segments = flatten_texts(_normalize_texts(vocabulary, data, segments))
    char_classes = pieces.classify_bytes(data, vocabulary.character_kinds)
    keeps_spaces = vocabulary.normalizer is None
    pre_tokenize = (
        pieces.cuts_keeping_spaces if keeps_spaces else pieces.cuts_between_words
    )
    is_boundary = pre_tokenize(data, char_classes, segments)
    is_special = special_ids >= 0
    special_starts = segments[:-1][is_special]
    is_boundary[
        concat_ranges(special_starts + 1, np.diff(segments)[is_special] - 1)
    ] = False

    piece_offsets = np.flatnonzero(is_boundary)
    dict_encoded = text_array(data, piece_offsets).dictionary_encode()
    merged = merge_pieces(vocabulary, dict_encoded.dictionary)
    # Append an empty entry after the merged pieces, then one entry per special token occurrence.
    extra_entries = pa.array([[], *special_ids[is_special, None].tolist()], merged.type)
    entry_indices = dict_encoded.indices.to_numpy(zero_copy_only=False, writable=True)
    if not keeps_spaces:
        entry_indices[char_classes[piece_offsets[:-1]] == pieces.SPACE] = len(merged)
    entry_indices[np.searchsorted(piece_offsets, special_starts)] = len(
        merged
    ) + np.arange(1, len(extra_entries))
    text_piece_offsets = np.searchsorted(piece_offsets, segments[text_segments])
    return _concat_lists(
        pa.concat_arrays([merged, extra_entries]), entry_indices, text_piece_offsets
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode each text as a list of token ids. A null text yields an empty list."""
    if vocabulary.normalizer is None:
        return _encode(vocabulary, texts)
    # Whitespace produces no tokens, so each distinct word is normalized and split only once.
    words = Words.of(texts)
    word_ids, distinct_words = words.numbered()
    return _concat_lists(_encode(vocabulary, distinct_words), word_ids, words.offsets)


def decode_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text, looking up each token's bytes in `tokens`."""
    ids, offsets = flatten_lists(id_lists)
    in_vocabulary = (ids >= 0) & (ids < len(tokens))
    data, token_offsets = flatten_texts(
        tokens.take(ids[in_vocabulary].astype(np.int32))
    )
    byte_strings = text_array(
        data, token_offsets[lengths_to_offsets(in_vocabulary)[offsets]]
    ).cast(pa.large_binary())
    return pa.array(
        (raw.decode(errors="replace") for raw in byte_strings.to_pylist()), pa.string()
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text` into `token_ids`, replacing any column of that name.

    Null or empty text yields no tokens, and nothing is truncated or padded. Rows are encoded
    without a shuffle, regardless of their id, and duplicate rows get identical results.
    """
    encode_udf = batched_arrow_udf(
        partial(encode_texts, vocabulary), "array<int>", ENCODE_BYTES
    )
    return expand_struct(
        docs, F.struct(encode_udf(F.col("text").cast("string")).alias("token_ids"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into `decoded`, replacing any column of that name.

    Special tokens are kept as text, and an end-of-word marker becomes a space. Null and unknown ids
    are skipped, a null list yields an empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = batched_arrow_udf(
        partial(decode_ids, pa.array(vocabulary.tokens, pa.large_binary())), "string"
    )
    return df.withColumn("decoded", decode_udf("token_ids"))
