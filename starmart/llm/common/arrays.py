"""NumPy helpers for use inside tasks.

A ragged array is a flat array with `bounds`: row i holds the values from bounds[i] up to bounds[i + 1].
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_COMPARISON_BATCH_SIZE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs start, start + 1, ... of the given lengths, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_ragged(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of an Arrow column of lists. A null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def duplicate_run_mask(first: np.ndarray) -> np.ndarray:
    """Given `run_starts`, whether each value equals one of its neighbours."""
    return ~(first & np.roll(first, -1))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most `limit`. A heavier row is a slice of its own."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(
        left.astype(np.uint64, copy=False) * _GOLDEN_RATIO
        + right.astype(np.uint64, copy=False)
    )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Fold every run of `width` values in about log2(width) steps. The halves given to `combine` may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def match_lengths(
    left: np.ndarray,
    left_at: np.ndarray,
    right: np.ndarray,
    right_at: np.ndarray,
    limits: np.ndarray,
    step: int = 1,
) -> np.ndarray:
    """For each pair of positions, how many values agree from there on, up to its limit. `step` -1 goes backwards."""
    lengths = np.zeros(len(limits), np.int64)
    active, width = np.flatnonzero(limits > 0), 1
    while len(active):
        ahead = lengths[active, None] + np.arange(width)
        ours = left.take(left_at[active, None] + step * ahead, mode="clip")
        theirs = right.take(right_at[active, None] + step * ahead, mode="clip")
        agree = (ours == theirs) & (ahead < limits[active, None])
        unbroken = agree.all(axis=1)
        lengths[active] += np.where(unbroken, width, agree.argmin(axis=1))
        active = active[unbroken]
        width = min(4 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
    return lengths
