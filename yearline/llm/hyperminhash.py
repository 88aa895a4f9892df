"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a hash select a bucket. A 16-bit register encodes each bucket's minimum hash as its
leading-zero count and the mantissa bits after the first set bit. An empty register is 0.
"""

import math

import numpy as np

from yearline.llm.arrays import hash_pairs, parent_indices

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FLOAT_BITS = 53
_OCTAVES = 2.0 ** -np.arange(33)

# Per-bucket probe order for filling an empty register from another bucket.
_DENSIFICATION_ORDER = np.argsort(
    hash_pairs(np.arange(BUCKETS**2, dtype=np.uint64), 1).reshape(BUCKETS, BUCKETS),
    axis=1,
)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of 64-bit hashes. Each set must be sorted."""
    register_idx = parent_indices(offsets) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    remaining_bits = (hashes[min_idx] << BUCKET_BITS) >> (64 - _FLOAT_BITS)
    fraction, bit_length = np.frexp((remaining_bits | 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros((len(offsets) - 1) * BUCKETS, np.uint16)
    registers[register_idx[min_idx]] = (
        _FLOAT_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the expected number of register collisions between two disjoint sets.

    A bucket's minimum is approximately exponentially distributed. The mantissa divides each octave
    (power-of-two interval) into equal cells, and two minima collide if they fall in the same cell.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    octave_probs = np.diff(np.exp(-np.outer(rate + other_rates, _OCTAVES)), axis=1)
    cell_widths = _OCTAVES[1:] / (1 << MANTISSA_BITS)
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (octave_probs * cell_widths).sum(axis=1)
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard similarity and occupied bucket count per other set."""
    num_matches = ((other_registers == registers) & (registers > 0)).sum(axis=1)
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def choose_band_params(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that roughly satisfy `miss_rate`."""
    for band_width in range(16, 0, -1):
        mismatch_prob = max(1 - similarity**band_width, miss_rate)
        num_bands = (
            math.ceil(math.log(miss_rate) / math.log(mismatch_prob))
            if mismatch_prob < 1
            else BUCKETS
        )
        if num_bands * band_width <= BUCKETS:
            return num_bands, band_width
    raise ValueError(
        f"{BUCKETS} registers cannot find pairs as far apart as {similarity}"
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag each register with its bucket index and fill empty registers from non-empty ones.

    Without densification, all short texts would collide on their empty bands (Shrivastava, 2017).
    """
    tagged = registers.astype(np.uint32) << BUCKET_BITS | np.arange(
        BUCKETS, dtype=np.uint32
    )
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER.T:
        if len(row) == 0:
            break
        source_bucket = probes[bucket]
        occupied = registers[row, source_bucket] > 0
        tagged[row[occupied], bucket[occupied]] = tagged[
            row[occupied], source_bucket[occupied]
        ]
        row, bucket = row[~occupied], bucket[~occupied]
    return tagged


def band_keys(registers: np.ndarray, num_bands: int, band_width: int) -> np.ndarray:
    """Compute one 64-bit LSH key per band of compressed registers for each sketch."""
    tagged = _densify(registers)
    keys = np.tile(
        hash_pairs(np.arange(num_bands, dtype=np.uint64), 1), (len(registers), 1)
    )
    for i in range(band_width):
        keys = hash_pairs(keys, tagged[:, i * num_bands : (i + 1) * num_bands])
    return keys.view(np.int64)
