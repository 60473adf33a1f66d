"""A suffix array over the word ids of one shard, with vectorised phrase search."""

import numpy as np

from starmart.llm.common.arrays import duplicate_run_mask, match_lengths, run_start_mask


class SuffixArray:
    """The suffixes of `ids`, sorted by at least their first `depth` ids.

    Word ids are positive, and 0 terminates each text. Query phrases are slices of the `phrases` array,
    defined by `starts` and `lengths`. Each contains at most `depth` ids, all positive.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids = ids
        self.order = _sort_suffixes(ids, depth)

    def longest_matches(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of each phrase's longest matching prefix."""
        insertion_points = self._search(phrases, starts, lengths, past_equal=False)
        prev_suffix, next_suffix = (
            self.order.take(insertion_points + shift, mode="clip") for shift in (-1, 0)
        )
        prev_lcp, next_lcp = (
            match_lengths(phrases, starts, self.ids, suffix, lengths)
            for suffix in (prev_suffix, next_suffix)
        )
        return np.maximum(prev_lcp, next_lcp), np.where(
            prev_lcp > next_lcp, prev_suffix, next_suffix
        )

    def occurrences(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching index in `order` and its occurrence count."""
        lower_bound, upper_bound = (
            self._search(phrases, starts, lengths, past_equal)
            for past_equal in (False, True)
        )
        return lower_bound, upper_bound - lower_bound

    def _search(
        self,
        phrases: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            phrase_starts = starts[active]
            suffix_starts = self.order[mid]
            lcp = match_lengths(
                phrases, phrase_starts, self.ids, suffix_starts, lengths[active]
            )
            is_greater = (
                phrases.take(phrase_starts + lcp, mode="clip")
                > self.ids[suffix_starts + lcp]
            )
            go_right = np.where(lcp == lengths[active], past_equal, is_greater)
            low[active[go_right]] = mid[go_right] + 1
            high[active[~go_right]] = mid[~go_right]
        return low


def _sort_suffixes(ids: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    n_suffixes = len(ids)
    rank = np.append(ids.astype(np.int64), 0)
    base = max(n_suffixes, rank.max()) + 1
    order = np.arange(n_suffixes)
    tied = np.arange(n_suffixes)
    prefix_len = 1
    while len(tied) and prefix_len < max(depth, 2):
        suffixes = order[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_len, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[duplicate_run_mask(is_run_start)]
        prefix_len = 2 * prefix_len
    return order
