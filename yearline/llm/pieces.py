"""BPE pre-tokenization: split UTF-8 texts into the pieces within which merges are applied.

The standard split patterns depend only on a few neighbouring characters, so they are implemented
as vectorized array operations over a whole batch of texts.
"""

import re
from itertools import pairwise

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)
KIND_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}

# Contraction suffixes that form a separate piece together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def classify_bytes(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Return the character class of the code point that each byte belongs to."""
    byte_kinds = kinds.take(data)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        positions = (lead_positions[widths == width] + np.arange(width)[:, None]).clip(
            max=len(data) - 1
        )
        code_points = data[positions[0]].astype(np.int32) & (0x7F >> width)
        for continuation_positions in positions[1:]:
            code_points = code_points << 6 | data[continuation_positions] & 0x3F
        byte_kinds[positions] = kinds.take(code_points, mode="clip")
    return byte_kinds


def split_on_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_ids: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into segments at special tokens.

    Returns the byte offsets of the segments, each segment's special token id (-1 for ordinary
    text), and per-text offsets into the segments.
    """
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
    )
    if not special_ids or not pattern.search(data):
        return offsets, np.full(len(offsets) - 1, -1), np.arange(len(offsets))
    segment_offsets = [0]
    segment_token_ids = []
    text_offsets = [0]
    for start, end in pairwise(offsets.tolist()):
        for match in pattern.finditer(data.data, start, end):
            segment_offsets += match.span()
            segment_token_ids += (-1, special_ids[match[0]])
        segment_offsets.append(end)
        segment_token_ids.append(-1)
        text_offsets.append(len(segment_token_ids))
    return (
        np.array(segment_offsets),
        np.array(segment_token_ids),
        np.array(text_offsets),
    )


def _find_class_boundaries(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of character class or segment boundaries, and one of segment boundaries only.

    Both masks include the end position.
    """
    is_segment_boundary = np.zeros(len(kinds) + 1, bool)
    is_segment_boundary[offsets] = True
    is_boundary = is_segment_boundary.copy()
    is_boundary[1:-1] |= kinds[1:] != kinds[:-1]
    return is_boundary, is_segment_boundary


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_segment_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, start=1):
            matches = matches[~is_segment_boundary[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True


def cuts_keeping_spaces(
    data: np.ndarray, kinds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boundary mask for character class runs (with any leading space) and contractions.

    Unless a whitespace run ends its segment, its last character is split off. If that character is
    an ASCII space, it becomes part of the next piece.
    """
    is_boundary, is_segment_boundary = _find_class_boundaries(kinds, offsets)
    is_last_space = (kinds == SPACE) & is_boundary[1:] & ~is_segment_boundary[1:]
    is_boundary[1:] &= ~(is_last_space & (data == ord(" ")))
    is_boundary[:-1] |= is_last_space & (data < 0x80)
    multibyte_positions = np.flatnonzero(is_last_space & (data >= 0x80)) - 1
    is_boundary[multibyte_positions - (data[multibyte_positions] < 0xC0)] = True
    _split_contractions(data, is_boundary, is_segment_boundary)
    return is_boundary


def cuts_between_words(
    data: np.ndarray, kinds: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boundary mask for character class runs, individual digits and contractions."""
    is_boundary, is_segment_boundary = _find_class_boundaries(kinds, offsets)
    is_boundary[:-1] |= (kinds == NUMBER) & ((data & 0xC0) != 0x80)
    _split_contractions(data, is_boundary, is_segment_boundary)
    return is_boundary
