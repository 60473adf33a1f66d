"""Per-group operations that never shuffle an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, struct

from starmart.functions.columns import ColumnLike, alias_columns
from starmart.operators.frames import get_shuffle_partitions
from starmart.operators.joins import skew_safe_join, materialize_unless_small

# Up to this limit, a group's partial top-N results from all partitions are small enough to merge in one task.
SMALL_TOP_N_LIMIT = 20


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. With partial aggregation, each task shuffles one row per key."""
    value_columns = [name for name in rows.columns if name not in key]
    latest = rows.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return latest.select(*key, "_row.*")


def top_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark keeps only each partition's top rows before the shuffle. For a large `limit` even these add up,
    so an intermediate salted stage reduces them across many tasks before the final ranking.
    """

    def select_top_rows(candidates: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, row_number).filter(
            col(rank_column) <= limit
        )

    if limit > SMALL_TOP_N_LIMIT:
        salted = rows.withColumn(
            "_hand", spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
        )
        rows = select_top_rows(salted, *group_by, "_hand").drop("_hand")
    return select_top_rows(rows, *group_by)


def with_group_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    source: DataFrame | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, treating null as its own group.

    Aggregates are computed over `source` (default: `rows`), which is scanned again and should be materialized.
    """
    source = rows if source is None else source
    totals = materialize_unless_small(
        source.groupBy(*group_by).agg(*alias_columns(aggregates))
    )
    return skew_safe_join(rows, totals, group_by, null_safe=True, probe=source)


def with_grand_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row. `rows` is scanned twice and should be materialized."""
    totals = rows.agg(struct(*alias_columns(aggregates))).scalar()
    return rows.withColumn("_totals", totals).select(*rows.columns, "_totals.*")
