"""Exact Jaccard similarity self-join on word shingles using PartEnum signatures.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Similarly sized sets
that meet the threshold have a bounded Hamming distance. The shingle domain is hashed into enough
parts that at least one contains at most `tolerance` differences, and each part is divided into cells.
Each set emits a signature for every combination of `cells - tolerance` cells in each part, so similar
sets always share a signature. Candidate pairs are then verified exactly. Shingles are represented by
64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from starmart.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    hash_pairs,
    mix64,
    offsets_to_row_indices,
    to_ragged,
    concat_ranges,
    run_start_mask,
)
from starmart.llm.common.frames import (
    select_texts_with_id,
    map_shards,
    deduplicate_by_doc_id,
    working_space,
)
from starmart.llm.common.linking import (
    assign_candidate_groups,
    with_similarity_components,
)
from starmart.llm.common.overlaps import overlap_counts
from starmart.llm.common.repeats import SALTED_KEYS_SCHEMA, build_salted_keys
from starmart.llm.common.words import NON_SPACE, split_words
from starmart.sources.scratch import materialize

# Extra parts as a fraction of the required minimum. They let nearly all sets skip their empty signatures.
_EXTRA_PARTS_RATIO = 0.03


@dataclass(frozen=True)
class PartEnum:
    """The PartEnum signature scheme.

    `cells` and `tolerance` trade off signature count against candidate count without affecting the result.
    """

    threshold: Fraction
    cells: int = 3
    tolerance: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < self.cells):
            raise ValueError("Expected 0 < threshold <= 1 and 0 <= tolerance < cells.")

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of the given sets and the set index of each signature.

        A pair is matched in the size band of its smaller set. The larger set is at most one band higher,
        so every set emits signatures for its own band and the one below.
        """
        sizes = np.diff(offsets)
        band_limits = [0]
        while band_limits[-1] < sizes.max(initial=0):
            band_limits.append(int((band_limits[-1] + 1) / self.threshold))
        bands = np.searchsorted(band_limits, sizes)
        band_signatures = [
            self._sign(shingles, offsets, np.take(band_limits, band, mode="clip"))
            for band in (bands, bands - 1)
        ]
        keys, set_indices = map(np.concatenate, zip(*band_signatures))
        return keys, set_indices

    def linked(self, left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
        """Return a boolean matrix of the set pairs that meet the threshold, using integer arithmetic."""
        intersection_sizes = overlap_counts(left, right)
        union_sizes = (
            np.add.outer(np.diff(to_ragged(left)[1]), np.diff(to_ragged(right)[1]))
            - intersection_sizes
        )
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def _max_differences(self, smaller_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator

    def _sign(
        self, shingles: np.ndarray, offsets: np.ndarray, band_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate each set's signatures for the size band whose upper bound is its entry in `band_limits`."""
        sizes = np.diff(offsets)
        num_parts = (
            np.ceil(
                self._max_differences(band_limits)
                * (1 + _EXTRA_PARTS_RATIO)
                / (self.tolerance + 1)
            ).astype(np.int64)
            + 1
        )
        part_offsets = lengths_to_offsets(num_parts)
        part_to_set = offsets_to_row_indices(part_offsets)
        cell_indices = (
            shingles % np.repeat(num_parts * self.cells, sizes).view(np.uint64)
        ).view(np.int64)
        cell_hashes = np.zeros(len(part_to_set) * self.cells, np.uint64)
        np.add.at(
            cell_hashes,
            np.repeat(part_offsets[:-1] * self.cells, sizes) + cell_indices,
            mix64(shingles),
        )
        cell_hashes = cell_hashes.reshape(-1, self.cells)

        # Unrelated sets collide on empty cells. Skip a set's empty signatures if changing all its
        # non-empty ones would take more differences than the threshold allows.
        differences_to_miss = np.bincount(
            part_to_set,
            np.minimum((cell_hashes != 0).sum(axis=1), self.tolerance + 1),
            len(sizes),
        )
        emit_empty = (
            differences_to_miss <= self._max_differences(np.minimum(sizes, band_limits))
        )[part_to_set]

        part_keys = hash_pairs(
            band_limits[part_to_set], concat_ranges(np.zeros_like(num_parts), num_parts)
        )
        keys, set_indices = [], []
        for subset_id, cell_subset in enumerate(
            combinations(range(self.cells), self.cells - self.tolerance)
        ):
            subset_hashes = sum(cell_hashes[:, index] for index in cell_subset)
            emit_mask = ((subset_hashes != 0) | emit_empty) & (
                band_limits[part_to_set] > 0
            )
            keys.append(
                hash_pairs(part_keys + np.uint64(subset_id), subset_hashes)[emit_mask]
            )
            set_indices.append(part_to_set[emit_mask])
        return np.concatenate(keys), np.concatenate(set_indices)


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cells: int = 3,
    tolerance: int = 1,
) -> DataFrame:
    """Cluster documents whose shingle sets have Jaccard similarity >= `threshold`, with no false negatives.

    Text is split on ASCII whitespace and ASCII-lowercased. Returns one row per `doc_id`, with `n_shingles`,
    `component_id` (the smallest id in its connected component) and `n_links` (its number of direct matches).
    Raising `cells` or `tolerance` yields more signatures and fewer false candidates, which suits larger corpora.

    A text shorter than `shingle_words` becomes a single shingle. Null or blank texts have no shingles and
    match nothing. Texts are never truncated. Rows with a null id are dropped; for duplicate ids, the text
    that sorts last is used. Empty input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    scheme = PartEnum(
        Fraction(threshold).limit_denominator(1_000_000), cells, tolerance
    )

    def compute_signatures(shard: pa.RecordBatch) -> dict:
        keys, set_indices = scheme.signatures(
            *shingle_sets(shard["text"], shingle_words)
        )
        return build_salted_keys(keys, shard["doc_id"].to_numpy()[set_indices])

    def compute_features(shard: pa.RecordBatch) -> dict:
        shingles, offsets = shingle_sets(shard["text"], shingle_words)
        sizes = np.diff(offsets)
        is_candidate = shard["groups"].is_valid().to_numpy(zero_copy_only=False)
        return {
            "id": shard["doc_id"],
            "size": sizes,
            "fingerprint": pa.array(
                [
                    xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ]
            ),
            "content": to_list_array(
                shingles[is_candidate.repeat(sizes)].view(np.int64),
                lengths_to_offsets(sizes * is_candidate),
            ),
            "groups": shard["groups"],
        }

    texts = select_texts_with_id(documents)
    with working_space(documents.sparkSession):
        groups = materialize(
            assign_candidate_groups(
                map_shards(texts, compute_signatures, SALTED_KEYS_SCHEMA)
            ).withColumnRenamed("id", "doc_id")
        )
        texts_with_groups = deduplicate_by_doc_id(texts).join(groups, "doc_id", "left")
        schema = "id long, size long, fingerprint binary, content array<long>, groups array<long>"
        within_half_distance = PartEnum((1 + scheme.threshold) / 2).linked
        clusters = with_similarity_components(
            materialize(map_shards(texts_with_groups, compute_features, schema)),
            scheme.linked,
            within_half_distance,
        )
        return materialize(
            clusters.toDF("doc_id", "n_shingles", "component_id", "n_links"),
            outlive_scope=True,
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `cluster_by_jaccard` cluster, preserving all columns.

    For duplicate ids, the row whose text sorts last is kept. All rows with a null id are kept.
    """
    clusters = cluster_by_jaccard(documents, shingle_words, threshold)
    ids_to_drop = materialize(
        clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    canonical_docs = documents.join(
        ids_to_drop, documents["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )
    duplicate_ids = materialize(
        select_texts_with_id(documents)
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    unique_rows, duplicate_rows = (
        canonical_docs.join(
            duplicate_ids, canonical_docs["doc_id"] == duplicate_ids["doc_id"], how
        )
        for how in ("left_anti", "left_semi")
    )
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return unique_rows.union(
        duplicate_rows.groupBy("doc_id").agg(max_text_row).select("row.*")
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a ragged array (values, offsets)."""
    words = split_words(texts, NON_SPACE, lower=True)
    is_short = (words.counts > 0) & (words.counts < width)
    positions, offsets = words.windows(width)
    short_text_hashes = [
        xxh3_64_intdigest(
            b" ".join(
                words.data[words.starts[first] : words.ends[first + count - 1]].split()
            )
        )
        for first, count in zip(words.bounds[:-1][is_short], words.counts[is_short])
    ]
    shingles = np.insert(
        words.hashes(width)[positions],
        offsets[:-1][is_short],
        np.array(short_text_hashes, np.uint64),
    )
    offsets = offsets + lengths_to_offsets(is_short)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles) | run_start_mask(
        offsets_to_row_indices(offsets)
    )
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
