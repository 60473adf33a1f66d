"""Streaming ingestion of sales CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.frames import create_empty_df
from starmart.plans.ingest.loads import (
    audit_table_name,
    load_files,
    load_lines,
    find_pending_files,
)
from starmart.sources.csv import find_csv_folder, list_files
from starmart.sources.schemas import SALES_CSV
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Store, Write
from starmart.sources.tables import stream_table
from starmart.streaming.runner import FILES_PER_BATCH, run_stream


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest sales CSV lines as they arrive and return the cumulative per-file audit table.

    The source is a table of lines or a folder of CSV files. Output tables are shared with the batch
    load, so the two jobs can alternate. Spark's file source emits each file only once, so this job
    checks for modified files at startup and in every batch.
    """
    store = Store(spark, out_dir)
    folder = find_csv_folder(spark, data_dir, SALES_CSV)
    if folder:
        stream = list_files(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
        )
        with scratch_scope():
            changed_files = find_pending_files(
                store, SALES_CSV, folder, arrived=create_empty_df(spark, stream.schema)
            )
            if not changed_files.isEmpty():
                store.commit(load_files(store, SALES_CSV, folder, changed_files))
    else:
        stream = stream_table(spark, data_dir, SALES_CSV, files_per_batch)

    def build_writes(batch: DataFrame) -> list[Write]:
        if folder:
            return load_files(
                store,
                SALES_CSV,
                folder,
                find_pending_files(store, SALES_CSV, folder, arrived=batch),
            )
        return load_lines(store, SALES_CSV, batch)

    run_stream(stream, store, "live_sales_csv", build_writes, poll_seconds=poll_seconds)
    return store.read(audit_table_name(SALES_CSV)).drop("last_line_id")
