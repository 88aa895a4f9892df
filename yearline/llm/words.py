"""Tokenize batches of texts into words on ASCII whitespace, and hash words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from yearline.llm.arrays import (
    flatten_texts,
    hash_pairs,
    lengths_to_offsets,
    find_true_runs,
    text_array,
)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of `data`. Text `i` spans the words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. A null text has no words."""
        data, byte_offsets = flatten_texts(texts)
        starts, ends = find_true_runs(_is_word_byte(data), byte_offsets)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's ID and the vocabulary in ID order."""
        words = text_array(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        word_ids, vocabulary = self.numbered()
        return text_hashes(vocabulary)[word_ids]


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words by repeatedly doubling the window width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
