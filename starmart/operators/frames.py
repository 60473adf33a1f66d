"""Basic DataFrame helpers."""

from collections.abc import Iterable
from functools import lru_cache, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Size of a narrow row in a sort or hash table: about ten times its size in a compressed shuffle.
ROW_BYTES_IN_MEMORY = 128
# Fewer rows do not justify the overhead of a separate task, even if a core is idle.
MIN_ROWS_PER_TASK = 20_000
# Per-row overhead in a broadcast hash table.
HASH_ENTRY_BYTES = 48
# An executor's tasks share a broadcast, so it may use the memory budget of this many tasks.
TASKS_PER_BROADCAST = 4


def union_all(frames: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `pad`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), frames)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def fits_hash_table(rows: DataFrame) -> bool:
    """Return whether `rows` fits uncompressed in each executor's memory. Spark only checks compressed file size."""
    row_bytes = rows._jdf.schema().defaultSize() + HASH_ENTRY_BYTES
    return row_count(
        rows
    ) * row_bytes <= TASKS_PER_BROADCAST * _get_advisory_partition_bytes(
        rows.sparkSession
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@lru_cache(maxsize=16)
def row_count(rows: DataFrame) -> int:
    return rows.count()


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate the partitions needed to sort or group these materialized tables at the advisory partition size.

    By default, Spark sizes partitions by compressed bytes and never exceeds the configured shuffle partition count.
    """
    spark = tables[0].sparkSession
    total_rows = sum(map(row_count, tables))
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_rows // MIN_ROWS_PER_TASK
    )
    return max(
        ceil(total_rows * ROW_BYTES_IN_MEMORY / _get_advisory_partition_bytes(spark)),
        usable_cores,
        2,
    )


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
