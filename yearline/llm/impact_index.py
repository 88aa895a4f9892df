"""An impact-ordered inverted index over one shard of integer vectors, searched score-at-a-time.

Each dimension is a term. Its postings are grouped into segments of similar weight, and a query
scans the segments of all terms by descending impact (Anh and Moffat, 2006). Weights are signed, so
unread postings can raise or lower a score, by an amount bounded by the remaining segments' impacts.
"""

from dataclasses import dataclass

import numpy as np

from yearline.llm.arrays import lengths_to_offsets, concat_ranges

# The weights of each sign are quantised to this many impact levels per dimension.
NUM_LEVELS = 24
# Each segment's postings are padded to blocks of this size, which are much faster to fetch.
BLOCK_SIZE = 16
# Fraction of the postings to read between early-termination checks.
_STRIDE = 1 / 8
# Keep scanning while the candidate set exceeds this fraction of the shard.
_RESCORE_FRACTION = 1 / 8


@dataclass(frozen=True)
class ImpactIndex:
    """Vectors ordered by ID, with their non-zero components indexed as posting segments."""

    vectors: np.ndarray
    # One row per block. Unused slots hold the sentinel row index `len(vectors)`.
    postings: np.ndarray
    # One row per segment: dimension, first block, block count, min weight and max weight.
    segments: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "ImpactIndex":
        """Build an index from an integer matrix."""
        dimension, row = np.nonzero(vectors.T)
        weight = vectors[row, dimension]
        step = np.abs(vectors).max(axis=0) // NUM_LEVELS + 1
        level = np.sign(weight) * (np.abs(weight) // step[dimension] + 1)
        segment_key = dimension * (2 * NUM_LEVELS + 1) + level + NUM_LEVELS
        order = np.argsort(segment_key, kind="stable")
        _, starts, sizes = np.unique(
            segment_key[order], return_index=True, return_counts=True
        )
        weight_bounds = (
            ufunc.reduceat(weight[order], starts) for ufunc in (np.minimum, np.maximum)
        )
        block_offsets = lengths_to_offsets(-(-sizes // BLOCK_SIZE))
        postings = np.full(block_offsets[-1] * BLOCK_SIZE, len(vectors))
        postings[concat_ranges(block_offsets[:-1] * BLOCK_SIZE, sizes)] = row[order]
        segments = np.stack(
            [
                dimension[order[starts]],
                block_offsets[:-1],
                np.diff(block_offsets),
                *weight_bounds,
            ]
        )
        return cls(vectors, postings.reshape(-1, BLOCK_SIZE), segments.T)

    def _rescored(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        scores = self.vectors[rows] @ query
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` row indices, their exact scores and the number of postings read.

        The search terminates early once the lowest exact score of the current top `k` prunes most
        rows. All remaining candidates are rescored exactly, with ties broken by lowest row index.
        """
        query_segments = self.segments.compress(query[self.segments[:, 0]] != 0, axis=0)
        dimension, starts, sizes, min_weight, max_weight = query_segments.T
        query_weight = query[dimension].astype(np.float64)
        contribution = query_weight * (min_weight + max_weight) / 2
        error = np.abs(query_weight) * (max_weight - min_weight) / 2
        impact = np.abs(contribution) + error
        order = np.argsort(-impact)
        term_starts = np.flatnonzero(np.diff(dimension, prepend=-1))
        scan_offsets = lengths_to_offsets(sizes[order])
        split_points = np.searchsorted(
            scan_offsets[:-1], np.arange(_STRIDE, 1, _STRIDE) * scan_offsets[-1]
        )

        num_rows, postings_read = len(self.vectors), 0
        k = min(k, num_rows)
        partial_scores = np.zeros(num_rows)
        error_bounds = impact.copy()
        tolerance = 1e-12 * impact.sum()
        for batch in np.split(order, split_points):
            rows = self.postings.take(
                concat_ranges(starts[batch], sizes[batch]), axis=0
            ).ravel()
            partial_scores += np.bincount(
                rows, contribution[batch].repeat(sizes[batch] * BLOCK_SIZE), num_rows
            )[:num_rows]
            postings_read += len(rows)
            # A row has at most one posting per term, either unread or read with quantisation error.
            error_bounds[batch] = error[batch]
            max_error = np.maximum.reduceat(error_bounds, term_starts).sum() + tolerance
            threshold = (
                self.vectors[np.argpartition(partial_scores, -k)[-k:]] @ query
            ).min()
            is_candidate = partial_scores >= threshold - max_error
            if np.count_nonzero(is_candidate) <= max(k, _RESCORE_FRACTION * num_rows):
                break
        return *self._rescored(np.flatnonzero(is_candidate), query, k), postings_read
