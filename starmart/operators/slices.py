"""Range partitioning of sorted data into contiguous slices, one per task.

Spark evaluates a window over an entire table, or over one very large group, in a single task. A sort
is distributed, and its range boundaries include the tie-breaker, so even a heavily skewed value is split
across partitions. The operators in `ordered` and `tiles` therefore sort first and then process each slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starmart.functions.columns import ColumnLike

GROUP = "_group"
SLICE = "_slice"
POSITION = "_position"


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Sort the rows and add a `SLICE` ID and an increasing `POSITION` that is consecutive within each slice.

    There are at most as many slices as shuffle partitions. Spark resamples the range boundaries on
    every evaluation, so the result must be materialized before it is reused.
    """
    position_cols = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return df.orderBy(*order_by).withColumns(position_cols)


def build_group_key(partition_by: Sequence[str]) -> Column:
    """Build a single non-null join key from the partition columns, so groups with null keys still match."""
    return struct(*partition_by) if partition_by else lit(0)
