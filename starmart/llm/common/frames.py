"""DataFrame helpers for corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, transform, xxhash64
from pyspark.sql.types import StructType

from starmart.llm.common.arrays import split_by_weight
from starmart.sources.scratch import scratch_scope

# Bytes of text a task processes at a time. Memory usage is about 25 times this size.
SHARD_BYTES = 3 << 20
# Arrow batch size: two shards, minus headroom for the row that crosses the limit.
BATCH_BYTES = 2 * SHARD_BYTES - (256 << 10)

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_shards(
    batches: Iterable[pa.RecordBatch], limit: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into shards with at most `limit` bytes of `text`. An oversized row gets its own shard."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow` while limiting executor off-heap memory usage.

    Several copies of each batch are held off-heap, so `BATCH_BYTES_CONF` is set to `BATCH_BYTES` if
    it is unset. The setting is not restored, because Spark only reads it when the result is computed.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)

    def run_with_system_pool(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share NumPy's allocator so that Arrow and NumPy can reuse each other's freed memory.
        previous_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from func(batches)
        finally:
            pa.set_memory_pool(previous_pool)
            # Workers are reused across tasks and would otherwise retain their peak allocation.
            pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_with_system_pool, schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each shard of `df`. It must return a dict of columns matching `schema`."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(shard)) for shard in iter_shards(batches))

    return map_batches(df, process_partition, schema)


def filter_by_text(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows with a vectorised predicate on `text`, without a shuffle."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shard.filter(predicate(shard["text"])) for shard in iter_shards(batches)
        )

    renamed_df = with_positional_names(df, "text")
    return map_batches(renamed_df, filter_partition, renamed_df.schema).toDF(
        *df.columns
    )


def with_positional_names(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Rename all columns except `keep_cols` by position to avoid conflicting, duplicate or dotted names."""
    return df.toDF(
        *(name if name in keep_cols else f"_{i}" for i, name in enumerate(df.columns))
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id."""
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.filter(col("doc_id").isNotNull())


def deduplicate_by_doc_id(texts: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the text that sorts last. A later join on the id reuses this shuffle."""
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def document_join_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: body(x))[0]


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up each step's shuffle files once it is materialized, and drop the scratch tables on exit."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
