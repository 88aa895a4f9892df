"""Ragged arrays: many short lists stored as one flat array plus the start offset of each list."""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each given position in the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers, returning 0 for an empty list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_true_per_list(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list. Cheaper than `totals` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one span. Ends are exclusive."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values. Runs never cross list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mask_to_span_lists(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each list's runs of true values, relative to its start, as a `SPANS_SCHEMA` column."""
    starts, ends = find_true_runs(mask, offsets)
    list_starts = offsets[parent_indices_at(starts, offsets)]
    return list_array(
        struct_array(start=starts - list_starts, end=ends - list_starts),
        np.searchsorted(starts, offsets),
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build an Arrow string array from bytes and offsets, without copying or validating UTF-8."""
    buffers = (pa.py_buffer(np.ascontiguousarray(array)) for array in (offsets, data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned integers to 64 bits with the SplitMix64 finaliser."""
    mixed = first * _GOLDEN_GAMMA + second
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
