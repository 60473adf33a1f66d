"""Pairwise intersection sizes between two blocks of sets."""

import numpy as np
import pyarrow as pa

from starmart.llm.common.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_by_weight,
    to_ragged,
    concat_ranges,
)

# Elements shared by more than this fraction of a tile's pairs are cheaper to count with a matrix product.
_DENSE_SHARE = 1 / 512
_CELLS_PER_BATCH = 1 << 21


def overlap_counts(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Return the intersection size of each left and right set. Sets are Arrow lists of distinct elements."""
    (left, left_offsets), (right, right_offsets) = to_ragged(left_sets), to_ragged(
        right_sets
    )
    counts = np.zeros((len(left_sets), len(right_sets)), np.int64)
    elements, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left_index = _InvertedIndex(codes[: len(left)], left_offsets, len(elements))
    right_index = _InvertedIndex(codes[len(left) :], right_offsets, len(elements))
    pair_counts = left_index.counts * right_index.counts

    dense = np.flatnonzero(pair_counts > _DENSE_SHARE * counts.size)
    for chunk in split_by_weight(
        np.full(len(dense), max(counts.shape)), _CELLS_PER_BATCH
    ):
        counts += (
            left_index.matrix(dense[chunk]) @ right_index.matrix(dense[chunk]).T
        ).astype(np.int64)

    sparse = np.flatnonzero(
        (pair_counts > 0) & (pair_counts <= _DENSE_SHARE * counts.size)
    )
    for chunk in split_by_weight(pair_counts[sparse], _CELLS_PER_BATCH):
        left_codes = np.repeat(sparse[chunk], left_index.counts[sparse[chunk]])
        flat_indices = np.repeat(
            left_index.of(sparse[chunk]), right_index.counts[left_codes]
        ) * counts.shape[1] + right_index.of(left_codes)
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


class _InvertedIndex:
    """Maps each element to the sets that contain it."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, n_elements: int):
        self.counts = np.bincount(codes, minlength=n_elements)
        self._starts = lengths_to_offsets(self.counts)
        self._sets = offsets_to_row_indices(offsets)[np.argsort(codes)]
        self._height = len(offsets) - 1

    def of(self, elements: np.ndarray) -> np.ndarray:
        return self._sets[concat_ranges(self._starts[elements], self.counts[elements])]

    def matrix(self, elements: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self._height, len(elements)), np.float32)
        incidence[
            self.of(elements),
            np.repeat(np.arange(len(elements)), self.counts[elements]),
        ] = 1
        return incidence
