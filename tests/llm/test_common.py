from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from starmart.llm.common.frames import SHARD_BYTES, map_shards, iter_shards
from starmart.llm.common.repeats import build_salted_keys
from starmart.llm.common.words import ALPHANUMERIC, NON_SPACE, split_words
from tests.llm.corpus import alphanumeric_words, spaced_words

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

hypothesis_settings = settings(deadline=None, database=None)


@pytest.mark.parametrize(
    ("word_bytes", "lower", "expected"),
    [(ALPHANUMERIC, True, alphanumeric_words), (NON_SPACE, False, spaced_words)],
)
@hypothesis_settings
@given(st.lists(st.none() | st.text() | st.text(st.characters(max_codepoint=0xA0))))
def test_split_words_matches_regex_reference(word_bytes, lower, expected, texts):
    words = split_words(pa.array(["left out", *texts])[1:], word_bytes, lower=lower)
    assert words.counts.tolist() == [len(expected(text)) for text in texts]
    assert words.vocabulary.take(words.ids).to_pylist() == [
        word for text in texts for word in expected(text)
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 30), st.just(1) | st.integers(1, 70))),
        min_size=1,
        max_size=4,
    )
)
def test_salting_detects_duplicate_keys_exactly_with_bounded_group_size(runs_by_shard):
    keys, salted_rows = [], []
    for runs in runs_by_shard:
        shard_keys = [key for key, length in runs for _ in range(length)]
        salted_rows += zip(
            *build_salted_keys(
                np.array(shard_keys, np.int64), len(keys) + np.arange(len(shard_keys))
            ).values()
        )
        keys += shard_keys
    group_sizes = Counter((key, salt) for key, salt, _ in salted_rows)
    key_counts = Counter(keys)
    duplicate_rows = {
        row for key, salt, row in salted_rows if group_sizes[key, salt] > 1
    }
    assert duplicate_rows == {
        row for row, key in enumerate(keys) if key_counts[key] > 1
    }
    assert max(group_sizes.values(), default=0) < 20


def test_shards_split_on_row_boundaries_at_size_limit():
    batch = pa.record_batch(
        {"text": ["ab", None, "cd", "e", "longer than a shard", "f"]}
    )
    assert [len(shard) for shard in iter_shards([batch, batch[:0]], limit=4)] == [
        3,
        1,
        1,
        1,
    ]


def test_task_buffers_at_most_two_shards_of_large_partition(spark):
    def measure_shard(shard):
        return {"rows": [len(shard)], "held": [shard.get_total_buffer_size()]}

    texts_df = (
        spark.newSession()
        .range(0, 3000, 1, 1)
        .select(repeat(lit("word "), 2000).alias("text"))
    )
    shard_stats = map_shards(texts_df, measure_shard, "rows long, held long").collect()
    assert sum(shard.rows for shard in shard_stats) == 3000
    assert max(shard.held for shard in shard_stats) <= 2 * SHARD_BYTES


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "1000000")
    map_shards(
        session.sql("SELECT 'word' AS text"),
        lambda shard: {"rows": [len(shard)]},
        "rows long",
    ).collect()
    assert session.conf.get(BATCH_SETTING) == "1000000"


def test_arrow_and_numpy_share_an_allocator_in_a_task(spark):
    def get_pool_backend(shard):
        return {"pool": [pa.default_memory_pool().backend_name]}

    assert map_shards(
        spark.sql("SELECT 'word' AS text"), get_pool_backend, "pool string"
    ).collect() == [("system",)]
