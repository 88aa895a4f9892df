"""Load a byte-level BPE vocabulary from a `tokenizer.json` file into arrays."""

import json
import os
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import Split

from yearline.llm.pieces import KIND_PATTERNS, OTHER

NO_MERGE = np.iinfo(np.int32).max - 1

# The split pattern and normalizers required for vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merge rules. The size depends only on the file, so it ships in task closures."""

    tokens: list[bytes]
    longest_token: int
    special_ids: dict[bytes, int]
    # The token id of each single byte, inside a piece and at the end of a piece.
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    # One row per merge rule, in rank order: left, right and merged token ids.
    merges: np.ndarray
    # Each rule's token pair packed into a sorted key array, and the rank for each key.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    character_kinds: np.ndarray
    # Set for vocabularies with an end-of-word suffix, which lowercase text and drop whitespace.
    normalizer: Normalizer | None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each token pair's merge rank by binary search, or `NO_MERGE` if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_keys, keys).clip(
            max=len(self.pair_keys) - 1
        )
        return np.where(
            self.pair_keys[indices] == keys,
            self.pair_ranks[indices],
            np.int32(NO_MERGE),
        )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each code point to its character class, per the tokenizers library's Unicode version."""
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.arange(len(char_classes), dtype="<u4")
    code_points[0xD800:0xE000] = 0
    for offset in range(0, len(code_points), 2**16):
        plane = code_points[offset : offset + 2**16].tobytes().decode("utf-32-le")
        for char_class, pattern in KIND_PATTERNS.items():
            matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
                plane
            )
            for _, (start, end) in matches:
                char_classes[offset + start : offset + end] = char_class
    return char_classes


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in the file: itself if printable, else one above U+00FF."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        or byte_level.get("type") != "ByteLevel"
        or byte_level["add_prefix_space"]
    ):
        return False
    if not model.get("end_of_word_suffix"):
        return (
            not splits
            and byte_level.get("use_regex", True)
            and spec["normalizer"] is None
        )
    return (
        [split.get("pattern") for split in splits] == [{"Regex": _WORD_PATTERN}]
        and not byte_level.get("use_regex", True)
        and (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and not any(token["normalized"] for token in spec["added_tokens"])
    )


def _has_valid_merge_order(merges: np.ndarray, vocab_size: int) -> bool:
    """Check that each token is produced by at most one rule, ranked before any that uses it."""
    ranks = np.arange(len(merges))
    token_ranks = np.full(vocab_size, -1)
    token_ranks[merges[:, 2]] = ranks
    has_unique_outputs = (token_ranks[merges[:, 2]] == ranks).all()
    return bool(
        has_unique_outputs and (token_ranks[merges[:, :2]].max(axis=1) < ranks).all()
    )


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a vocabulary from a local directory, which defaults to `TOKENIZER_DIR`.

    Two families are supported: plain byte-level BPE, and lowercased byte-level BPE with an
    end-of-word suffix. Other files are rejected to avoid diverging from the tokenizers library.
    """
    return _read_vocabulary_file(Path(directory or os.environ["TOKENIZER_DIR"], name))


@cache
def _read_vocabulary_file(path: Path) -> Vocabulary:
    spec = json.loads(path.read_text(encoding="utf-8"))
    if not _is_supported(spec):
        raise ValueError(f"{path} is not a supported kind of byte-level BPE")
    ids = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix") or ""
    byte_chars = _bytes_to_unicode()
    to_latin1 = {ord(char): byte for byte, char in enumerate(byte_chars)}
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }

    tokens = [b""] * (max(*ids.values(), *special_ids.values()) + 1)
    for token_str, token_id in ids.items():
        if suffix and token_str.endswith(suffix):
            token_str = token_str.removesuffix(suffix) + " "
        tokens[token_id] = token_str.translate(to_latin1).encode("latin-1", "replace")
    for content, token_id in special_ids.items():
        tokens[token_id] = content

    rules = (
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in spec["model"]["merges"]
    )
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in rules], np.int32)
    if not _has_valid_merge_order(merges, len(tokens)):
        raise ValueError(f"The merge rules of {path} are not in the order of their use")
    keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
    key_order = np.argsort(keys).astype(np.int32)
    return Vocabulary(
        tokens=tokens,
        longest_token=max(map(len, tokens)),
        special_ids=special_ids,
        byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
        last_byte_ids=np.array([ids[char + suffix] for char in byte_chars], np.int32),
        merges=merges,
        pair_keys=keys[key_order],
        pair_ranks=key_order,
        character_kinds=_build_char_class_table(),
        normalizer=Tokenizer.from_file(str(path)).normalizer if suffix else None,
    )
