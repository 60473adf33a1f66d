"""Exact substring deduplication using seed-and-extend.

For each window of `min_words` words, the n-gram of `seed_words` words with the smallest hash is its
anchor (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Identical windows have the same anchor,
so joining documents on anchors finds every duplicate. Each match is extended word by word in both
directions and kept if it reaches `min_words`. Extension is limited to the windows that selected the
anchor; the next anchor continues from there, and overlapping matches are merged into maximal spans.

For hot anchors, which occur too often to compare pairwise, the full windows are instead counted by
their 64-bit hashes. Both strategies give the same result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    struct,
)

from starmart.llm.common.arrays import (
    to_list_array,
    lengths_to_offsets,
    match_lengths,
    offsets_to_row_indices,
    to_ragged,
    concat_ranges,
    run_start_mask,
    sliding_reduce,
)
from starmart.llm.common.frames import (
    select_texts_with_id,
    map_shards,
    deduplicate_by_doc_id,
    working_space,
)
from starmart.llm.common.repeats import (
    SALTED_KEYS_SCHEMA,
    build_salted_keys,
    filter_duplicate_keys,
)
from starmart.llm.common.words import NON_SPACE, TokenizedTexts, split_words
from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import skew_safe_join
from starmart.sources.scratch import materialize

# Approximate number of anchor occurrences extended in one vectorised batch.
_SEEDS_PER_BATCH = 10_000
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class _Anchors:
    """Anchor occurrences in a shard. `start` and `end` give the word range of the windows that selected each one."""

    keys: np.ndarray
    rows: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def among(self, keys: pa.Array) -> "_Anchors":
        mask = pc.is_in(self.keys, keys.flatten()).to_numpy(zero_copy_only=False)
        return _Anchors(*(values[mask] for values in vars(self).values()))


def remove_duplicate_passages(
    documents: DataFrame,
    min_words: int = 50,
    seed_words: int = 12,
    hot_key_threshold: int = 64,
) -> DataFrame:
    """Remove every passage of at least `min_words` words that is duplicated within or across documents.

    All occurrences are removed. Words are split on ASCII whitespace and compared exactly. Returns one
    row per `doc_id`, with `n_words`, `n_removed`, the removed `spans` (zero-based word offsets, end
    exclusive) and `kept_text`, the remaining words joined by spaces. `seed_words` and `hot_key_threshold`
    (the occurrence count above which an anchor falls back to full-window hashing) affect only performance.

    Null or blank texts have no words, and long texts are never truncated. Rows with a null id are
    dropped. Rows with the same id are deduplicated, keeping the text that sorts last. Empty input
    gives an empty result.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("Passages and seeds need at least one word.")
    texts_df = select_texts_with_id(documents)
    with working_space(documents.sparkSession):
        matches_df = _find_duplicate_spans(
            texts_df, min_words, min(seed_words, min_words), hot_key_threshold
        )
        spans_df = matches_df.groupBy("doc_id").agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans")
        )
        spans_df = materialize(spans_df, outlive_scope=True)
    return map_shards(
        deduplicate_by_doc_id(texts_df)
        .join(spans_df, "doc_id", "left")
        .select("doc_id", "text", "spans.start", "spans.end"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, spans array<struct<start long, end long>>, kept_text string",
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window_size: int, seed_size: int, hot_key_threshold: int
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) whose union covers exactly the duplicated windows."""

    def extract_anchor_keys(shard: pa.RecordBatch) -> dict:
        _, anchors = _winnow(shard["text"], window_size, seed_size)
        return build_salted_keys(anchors.keys, shard["doc_id"].to_numpy()[anchors.rows])

    def extract_contexts(shard: pa.RecordBatch) -> dict:
        words, anchors = _winnow(shard["text"], window_size, seed_size)
        seeds = anchors.among(shard["keys"])
        byte_ranges = zip(
            words.starts[seeds.start].tolist(), words.ends[seeds.end - 1].tolist()
        )
        return {
            "key": seeds.keys,
            "doc_id": shard["doc_id"].take(seeds.rows),
            "start": seeds.start - words.bounds[seeds.rows],
            "lead": seeds.position - seeds.start,
            "text": pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }

    def hash_windows(shard: pa.RecordBatch) -> dict:
        words, anchors = _winnow(shard["text"], window_size, seed_size)
        seeds = anchors.among(shard["keys"])
        window_counts = seeds.end - seeds.start - window_size + 1
        starts = concat_ranges(seeds.start, window_counts)
        rows = np.repeat(seeds.rows, window_counts)
        doc_ids = shard["doc_id"].to_numpy()[rows]
        return build_salted_keys(
            words.hashes(window_size)[starts],
            doc_ids,
            start=starts - words.bounds[rows],
        )

    duplicate_anchors_df = materialize(
        filter_duplicate_keys(
            map_shards(texts_df, extract_anchor_keys, SALTED_KEYS_SCHEMA)
        )
    )
    hot_keys_df = (
        duplicate_anchors_df.groupBy("key")
        .agg((count("*") > hot_key_threshold).alias("crowded"))
        .filter("crowded")
    )
    doc_keys_df = materialize(
        skew_safe_join(duplicate_anchors_df, materialize(hot_keys_df), "key", "left")
        .groupBy(col("id").alias("doc_id"), col("crowded").isNotNull().alias("crowded"))
        .agg(collect_set("key").alias("keys"))
    )
    deduped_df = deduplicate_by_doc_id(texts_df)
    n_batches = max(
        duplicate_anchors_df.count() // _SEEDS_PER_BATCH,
        8 * get_shuffle_partitions(texts_df.sparkSession),
    )

    schema = "key long, doc_id long, start long, lead long, text binary"
    extended_df = (
        map_shards(
            deduped_df.join(doc_keys_df.filter(~col("crowded")), "doc_id"),
            extract_contexts,
            schema,
        )
        .withColumn("lot", pmod("key", lit(n_batches)))
        .groupBy("lot")
        .applyInArrow(
            lambda seeds: _extend_seeds(seeds, window_size),
            "doc_id long, start long, end long",
        )
    )
    windows_df = map_shards(
        deduped_df.join(doc_keys_df.filter("crowded"), "doc_id"),
        hash_windows,
        f"{SALTED_KEYS_SCHEMA}, start long",
    )
    return extended_df.union(
        filter_duplicate_keys(windows_df).select(
            "id", "start", col("start") + window_size
        )
    )


def _winnow(
    texts: pa.Array, window_size: int, seed_size: int
) -> tuple[TokenizedTexts, _Anchors]:
    words = split_words(texts, NON_SPACE, lower=False)
    hashes = words.hashes(seed_size)
    # Pack the position into the low bits so that the minimum identifies the leftmost smallest hash.
    packed = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    starts, bounds = words.windows(window_size)
    positions = (
        sliding_reduce(packed, window_size - seed_size + 1, np.minimum)[starts]
        & _POSITION_MASK
    ).view(np.int64)
    run_starts = np.flatnonzero(run_start_mask(positions))
    run_lengths = np.diff(run_starts, append=len(positions))
    rows = np.searchsorted(bounds, run_starts, "right") - 1
    keys = hashes[positions[run_starts]].view(np.int64)
    return words, _Anchors(
        keys,
        rows,
        positions[run_starts],
        starts[run_starts],
        starts[run_starts] + run_lengths + window_size - 1,
    )


def _extend_seeds(seeds: pa.Table, window_size: int) -> pa.Table:
    """Extend each anchor occurrence against the others with its key, stopping once its context is fully matched."""
    seeds = seeds.sort_by([("key", "ascending"), ("text", "ascending")])
    words = split_words(seeds["text"], NON_SPACE, lower=False)
    n_before = seeds["lead"].to_numpy()
    positions = words.bounds[:-1] + n_before
    n_after = words.counts - n_before
    group_bounds = np.append(
        np.flatnonzero(run_start_mask(seeds["key"].to_numpy())), len(seeds)
    )
    group_start = group_bounds[offsets_to_row_indices(group_bounds)]
    group_size = np.diff(group_bounds)[offsets_to_row_indices(group_bounds)]

    left = np.zeros_like(positions)
    right = np.zeros_like(positions)
    active, shift = np.flatnonzero(group_size > 1), 1
    while len(active):
        other = (
            group_start[active]
            + (active - group_start[active] + shift) % group_size[active]
        )
        left_limit = np.minimum(n_before[active], n_before[other])
        right_limit = np.minimum(n_after[active], n_after[other])
        left_match = match_lengths(
            words.ids,
            positions[active] - 1,
            words.ids,
            positions[other] - 1,
            left_limit,
            step=-1,
        )
        right_match = match_lengths(
            words.ids, positions[active], words.ids, positions[other], right_limit
        )
        is_long_enough = left_match + right_match >= window_size
        left[active] = np.maximum(left[active], left_match * is_long_enough)
        right[active] = np.maximum(right[active], right_match * is_long_enough)
        shift += 1
        active = active[
            (shift < group_size[active])
            & ((left[active] < n_before[active]) | (right[active] < n_after[active]))
        ]

    anchor_offset = seeds["start"].to_numpy() + n_before
    return pa.table(
        {
            "doc_id": seeds["doc_id"],
            "start": anchor_offset - left,
            "end": anchor_offset + right,
        }
    ).filter(left + right > 0)


def _remove_spans(shard: pa.RecordBatch) -> dict:
    """Merge each document's sorted matches into maximal spans and remove the words they cover."""
    words = split_words(shard["text"], NON_SPACE, lower=False)
    (starts, bounds), (ends, _) = to_ragged(shard["start"]), to_ragged(shard["end"])
    rows = offsets_to_row_indices(bounds)
    offsets = words.bounds[rows]
    running_max_end = np.maximum.accumulate(ends + offsets) - offsets
    is_span_start = run_start_mask(rows) | (starts > np.roll(running_max_end, 1))
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]

    keep_mask = np.ones(len(words.ids), bool)
    keep_mask[concat_ranges(starts + offsets[is_span_start], ends - starts)] = False
    kept_bounds = lengths_to_offsets(keep_mask)[words.bounds]
    kept_words = words.vocabulary.cast(pa.string()).take(words.ids[keep_mask])
    return {
        "doc_id": shard["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_bounds),
        "spans": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            lengths_to_offsets(is_span_start)[bounds],
        ),
        "kept_text": pc.binary_join(to_list_array(kept_words, kept_bounds), " "),
    }
