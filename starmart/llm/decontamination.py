"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds a suffix array for one corpus shard at a time and binary-searches it for every
suffix of every benchmark item, so the corpus is never shuffled. The benchmark's size is computed first,
and it is broadcast in blocks of about `block_bytes`. Each block requires one pass over the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Positions are zero-based
word offsets. In either table, a text that is null or has no words matches nothing. Texts are never
truncated, duplicate items count once, and either table may be empty.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.llm.common.arrays import (
    to_list_array,
    match_lengths,
    offsets_to_row_indices,
    split_by_weight,
    concat_ranges,
)
from starmart.llm.common.frames import (
    filter_by_text,
    select_texts_with_id,
    map_shards,
    iter_shards,
)
from starmart.llm.common.words import ALPHANUMERIC, split_words
from starmart.llm.suffix_array import SuffixArray
from starmart.operators.frames import union_all
from starmart.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
_OCCURRENCES_PER_BATCH = 1 << 19


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all exact matches of at least `min_words` words, plus full matches of shorter items.

    `benchmark` has `item_id` and `text`. Returns one row per `doc_id`, with `n_words`, the sorted maximal
    `matches` (`start`, `length`, `item_id`, `item_start`), and `n_hit`, the number of words they cover.
    Rows with a null id are dropped. Rows with the same id are merged, taking the union of their
    matches and the maximum word count.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<start long, length long, item_id {item_type}, item_start long>"
    )

    def search_shard(block: Broadcast, shard: pa.RecordBatch) -> dict:
        index = _ShardIndex(shard["text"], block.value)
        return {
            "doc_id": shard["doc_id"],
            "n_words": index.word_counts,
            "matches": index.maximal_matches(min_words),
        }

    texts = select_texts_with_id(documents)
    schema = f"doc_id long, n_words long, matches array<{match_type}>"
    block_matches = union_all(
        map_shards(texts, partial(search_shard, block), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    matches = sort_array(flatten(collect_set("matches")))
    doc_matches = block_matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), matches.alias("matches")
    )
    return doc_matches.withColumn("n_hit", _count_covered_words(col("matches")))


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows with a match as defined by `find_overlaps`. Rows are checked independently, regardless of id."""

    def is_clean(block: Broadcast, texts: pa.Array) -> np.ndarray:
        return (
            _ShardIndex(texts, block.value)
            .maximal_matches(min_words)
            .value_lengths()
            .to_numpy()
            == 0
        )

    for block_id, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        # Materialize between passes so that executors do not hold several blocks at once.
        documents = filter_by_text(
            materialize(documents) if block_id else documents, partial(is_clean, block)
        )
    return documents


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For each suffix (`item_id`, `item_start`), return the `length` of its longest prefix found in any document.

    `doc_id` and `start` identify one occurrence. Suffixes whose first word is not in the corpus are
    omitted. Use this to measure benchmark leakage before choosing a threshold.
    """

    def search_partition(
        block: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        items = block.value
        best = np.zeros((3, len(items["word_ids"])), np.int64)
        for shard in iter_shards(batches):
            index = _ShardIndex(shard["text"], items)
            rows, starts = index.locate(index.longest_at)
            best = np.where(
                index.longest > best[0],
                [index.longest, shard["doc_id"].to_numpy()[rows], starts],
                best,
            )
        columns = [items["item_ids"].take(items["item"]), items["offset"], *best]
        yield pa.record_batch(
            columns, ["item_id", "item_start", "length", "doc_id", "start"]
        ).filter(best[0] > 0)

    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {item_type}, item_start long, length long, doc_id long, start long"
    )
    texts = select_texts_with_id(documents)
    block_matches = union_all(
        texts.mapInArrow(partial(search_partition, block), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    )
    best_matches = block_matches.groupBy("item_id", "item_start").agg(
        F.max(struct("length", "doc_id", "start")).alias("best")
    )
    return best_matches.select("item_id", "item_start", "best.*")


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the tokenized benchmark in blocks, with the `item`, `offset` and `length` of each suffix."""
    items = (
        benchmark.select("item_id", col("text").cast("string"))
        .filter(col("text") != "")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", col("item_id").cast("string"), "text"))
    n_blocks = items.agg(zeroifnull(F.sum(item_bytes))).first()[0] // block_bytes + 1
    for block_id in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        words = split_words(block["text"], ALPHANUMERIC, lower=True)
        item_indices = offsets_to_row_indices(words.bounds)
        positions = np.arange(len(words.ids))
        yield benchmark.sparkSession.sparkContext.broadcast(
            {
                "item_ids": block["item_id"].combine_chunks(),
                "vocabulary": words.vocabulary,
                "word_ids": words.ids,
                "item": item_indices,
                "offset": positions - words.bounds[item_indices],
                "length": words.bounds[item_indices + 1] - positions,
            }
        )


class _ShardIndex:
    """A suffix array over a document shard, with the `longest` match for each suffix of a benchmark block."""

    def __init__(self, texts: pa.Array, items: dict):
        words = split_words(texts, ALPHANUMERIC, lower=True)
        self.word_counts = words.counts
        self._items = items
        self._text_starts = words.bounds + np.arange(len(words.bounds))
        self._index = SuffixArray(
            np.insert(words.ids + 1, words.bounds[1:], 0),
            items["length"].max(initial=0),
        )
        vocab_mapping = (
            pc.index_in(items["vocabulary"], words.vocabulary)
            .fill_null(len(words.vocabulary))
            .to_numpy()
        )
        self._phrases = vocab_mapping[items["word_ids"]] + 1
        suffixes = np.arange(len(self._phrases))
        self.longest, self.longest_at = self._index.longest_matches(
            self._phrases, suffixes, items["length"]
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard positions to row indices and word offsets within those rows."""
        rows = np.searchsorted(self._text_starts, positions, "right") - 1
        return rows, positions - self._text_starts[rows]

    def maximal_matches(self, min_words: int) -> pa.ListArray:
        """Return each document's matches that meet the minimum length and cannot be extended in either direction."""
        items = self._items
        suffixes, positions = self._match_starts(min_words)
        rows, starts = self.locate(positions)
        lengths = match_lengths(
            self._phrases,
            suffixes,
            self._index.ids,
            positions,
            items["length"][suffixes],
        )
        fields = [
            starts,
            lengths,
            items["item_ids"].take(items["item"][suffixes]),
            items["offset"][suffixes],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "length", "item_id", "item_start"]
        )
        return to_list_array(
            matches, np.searchsorted(rows, np.arange(len(self._text_starts)))
        )

    def _match_starts(self, min_words: int) -> np.ndarray:
        """Return the benchmark suffix and shard position where each match starts, sorted by position."""
        offsets = self._items["offset"]
        min_lengths = np.minimum(max(min_words, 1), offsets + self._items["length"])
        hits = np.flatnonzero(self.longest >= min_lengths)
        range_starts, counts = self._index.occurrences(
            self._phrases, hits, min_lengths[hits]
        )
        pair_chunks = [np.zeros((2, 0), np.int64)]
        for chunk in split_by_weight(counts, _OCCURRENCES_PER_BATCH):
            suffixes = np.repeat(hits[chunk], counts[chunk])
            positions = self._index.order[
                concat_ranges(range_starts[chunk], counts[chunk])
            ]
            is_match_start = (offsets[suffixes] == 0) | (
                self._phrases[suffixes - 1] != self._index.ids[positions - 1]
            )
            pair_chunks.append(
                np.stack([suffixes[is_match_start], positions[is_match_start]])
            )
        pairs = np.concatenate(pair_chunks, axis=1)
        return pairs[:, np.lexsort(pairs)]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def merge_span(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        n_covered = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(end.alias("end"), n_covered.alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("end"), zero.alias("words")), merge_span
    )["words"]
