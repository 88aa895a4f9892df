"""Suffix arrays and maximal repeats for a batch of symbol sequences."""

import numpy as np

from yearline.llm.arrays import parent_indices

# Maximum number of symbols compared per step, to bound working memory.
_SYMBOLS_PER_STEP = 2**20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, and in typical text
    few remain after two passes (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = order[tied][key_order]
        is_group_start = np.ones(len(tied) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_len]
        prefix_len *= 2
    return order


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of distinct suffixes, using growing blocks."""
    lengths = np.zeros(len(left), np.int64)
    matching, step = np.flatnonzero(symbols[left] == symbols[right]), 2
    while len(matching):
        step = max(1, min(2 * step, _SYMBOLS_PER_STEP // len(matching)))
        offsets = lengths[matching, None] + np.arange(step)
        left_block, right_block = (
            symbols.take(starts[matching, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_block != right_block
        has_mismatch = mismatches.any(axis=1)
        lengths[matching] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        matching = matching[~has_mismatch]
    return lengths


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    If both follow the same symbol, the LCP is one less than that of the two longer suffixes. Only
    other pairs are compared, O(n log n) symbols in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    irreducible = np.flatnonzero(
        (symbols[positions - 1] != symbols[predecessors - 1]) & (positions != order[:1])
    )
    ends = positions.copy()
    ends[irreducible] += _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(ends) - positions)[order]


def find_maximal_repeats(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal repeats within each sequence.

    The innermost LCP interval around a suffix gives its longest repeated prefix. That repeat is
    maximal unless the suffix one position earlier has a longer one. Occurrences contained in
    another reported repeat are omitted, but occurrences may overlap.
    """
    sequence_ids = parent_indices(offsets)
    num_sequences = len(offsets) - 1
    # Give each sequence its own alphabet and terminator so they can all share one suffix array.
    alphabet_size = int(symbols.max(initial=0)) + 2
    terminators = np.arange(num_sequences) * alphabet_size
    text = np.insert(
        sequence_ids * alphabet_size + symbols + 1, offsets[1:], terminators
    )
    order = suffix_array(text)
    lcp = lcp_array(text, order)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = repeat_lengths[np.arange(len(symbols)) + sequence_ids]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]
