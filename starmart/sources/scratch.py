"""Intermediate tables in the cluster's shared checkpoint folder.

A result reused by several steps is written once as Parquet. Unlike a cache, it survives executor
loss, allows column pruning in later steps, and gives the optimizer accurate size statistics.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import TemporaryFolder

# Stack of open scopes, innermost last. Each scope tracks its scratch table folders.
_scopes: ContextVar[tuple[list[TemporaryFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)
_local_folder_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    with _local_folder_lock:
        return _get_local_folder().name


@cache
def _get_local_folder() -> TemporaryDirectory:
    """Return the per-process temporary folder, which is deleted on exit."""
    return TemporaryDirectory(prefix="starmart-", ignore_cleanup_errors=True)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, outlive_scope: bool = False
) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back, using `spark` if given.

    With `outlive_scope`, the table survives cleanup of the innermost `scratch_scope`, so it can be returned from it.
    """
    spark = spark or df.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if scopes := _scopes.get()[: -1 if outlive_scope else None]:
        scopes[-1].append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside a block or decorated function when it exits.

    Use this when the result is persisted elsewhere. Unscoped scratch tables remain until the application exits.
    """
    folders: list[TemporaryFolder] = []
    token = _scopes.set((*_scopes.get(), folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.remove()
