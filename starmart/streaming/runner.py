"""Exactly-once delivery of a stream into a store."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from starmart.operators.frames import create_empty_df
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Store, Write

FILES_PER_BATCH = 1000


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    build_writes: Callable[[DataFrame], Iterable[Write]],
    *,
    output_mode: str = "append",
    poll_seconds: int | None = None,
) -> None:
    """Run a streaming query, committing each micro-batch's writes atomically with its batch ID.

    Spark may replay the last batch after a restart, so batches already in the store are not written
    again. Returns once all available files are processed or, if `poll_seconds` is set, polls for
    new files until the query is stopped.
    """
    mark = f"{name}_batch"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(mark, -1):
            # Spark's state store only commits a batch's state once the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            store.commit(build_writes(batch), {mark: batch_id})

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if mark not in store.marks:
        # No files have arrived yet. Create empty tables so readers can still query them.
        with scratch_scope():
            store.commit(
                build_writes(create_empty_df(store.spark, stream.schema)), {mark: -1}
            )
