"""Exact NTILE over tables of any size."""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, least, lit, when

from starmart.functions.columns import ColumnLike, any_of, as_column
from starmart.operators.frames import union_all
from starmart.operators.slices import POSITION, SLICE, sort_into_slices
from starmart.sources.scratch import materialize, scratch_scope

_MEASURE = "_measure"


def rows_in_first_tiles(tile: Column, row_count: ColumnLike, num_tiles: int) -> Column:
    """Return the cumulative row count of tiles 1 through `tile`. Remainder rows go to the first tiles."""
    row_count = as_column(row_count)
    return tile * call_function("div", row_count, lit(num_tiles)) + least(
        tile, row_count % num_tiles
    )


def tile_of_rank(rank: ColumnLike, row_count: ColumnLike, num_tiles: int) -> Column:
    """Return the 1-based tile number of the row at position `rank`."""
    end_ranks = (
        rows_in_first_tiles(lit(tile), row_count, num_tiles)
        for tile in range(1, num_tiles)
    )
    return sum(
        ((as_column(rank) > end_rank).cast("int") for end_rank in end_ranks), lit(1)
    )


def with_tiles(
    df: DataFrame,
    measures: Mapping[str, ColumnLike],
    key: str,
    num_tiles: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an NTILE column per named measure, sorted ascending with nulls first and ties broken by the unique `key`.

    Each tile is defined by its first row. Only the measures and the key are sorted to find these
    boundaries; the full table is compared against them without a shuffle. The boundaries become literals
    in the query plan, so use `partition_by` only for a small, known set of groups, such as reporting dates.
    `df` is scanned several times and should be materialized.
    """
    if num_tiles < 1:
        raise ValueError("tiles must be positive")
    boundaries = _find_tile_boundaries(df, measures, key, num_tiles, partition_by)

    def build_tile_column(name: str) -> Column:
        measure = as_column(measures[name])
        group_flags = {}
        for boundary in boundaries[name]:
            is_above = (
                measure.isNotNull()
                if boundary[name] is None
                else measure > boundary[name]
            )
            is_at_or_above = is_above | (
                measure.eqNullSafe(boundary[name]) & (col(key) >= boundary[key])
            )
            group = tuple(boundary[column] for column in partition_by)
            group_flags.setdefault(group, []).append(
                when(is_at_or_above, 1).otherwise(0)
            )
        cases = (
            when(_matches_group(partition_by, group), sum(flags, lit(1)))
            for group, flags in group_flags.items()
        )
        return coalesce(*cases, lit(1)).alias(name)

    return df.select("*", *map(build_tile_column, measures))


def _matches_group(partition_by: Sequence[str], group: tuple) -> Column:
    return ~any_of(
        ~col(column).eqNullSafe(value) for column, value in zip(partition_by, group)
    )


def _find_tile_boundaries(
    df: DataFrame,
    measures: Mapping[str, ColumnLike],
    key: str,
    num_tiles: int,
    partition_by: Sequence[str],
) -> dict[str, list[Row]]:
    """Return, for each measure, the first row of every tile after the first in each group.

    All measures are stacked and sorted together. A small per-slice summary then locates the boundary rows.
    """
    names = list(measures)
    group_cols = [_MEASURE, *partition_by]
    measure_dfs = (
        df.select(
            lit(index).alias(_MEASURE),
            *partition_by,
            as_column(measures[name]).alias(name),
            key
        )
        for index, name in enumerate(names)
    )
    with scratch_scope():
        ranked = materialize(
            sort_into_slices(
                union_all(measure_dfs, pad=True), [*group_cols, *names, key]
            )
        )
        slice_summaries = (
            ranked.groupBy(*group_cols, SLICE)
            .agg(F.min(POSITION), count("*"))
            .collect()
        )
        group_ranges: dict[tuple, list[range]] = {}
        for *group, _, start, size in sorted(
            slice_summaries, key=lambda summary: summary[SLICE]
        ):
            group_ranges.setdefault(tuple(group), []).append(range(start, start + size))
        positions = [
            pos
            for ranges in group_ranges.values()
            for pos in _iter_boundary_positions(ranges, num_tiles)
        ]
        boundaries = ranked.filter(col(POSITION).isin(positions)).collect()
    return {
        name: [row for row in boundaries if row[_MEASURE] == index]
        for index, name in enumerate(names)
    }


def _iter_boundary_positions(
    position_ranges: Sequence[range], num_tiles: int
) -> Iterator[int]:
    """Yield the start position of every tile after the first, given a group's ordered position ranges."""
    cumulative_counts = list(accumulate(map(len, position_ranges)))
    tile_size, remainder = divmod(cumulative_counts[-1], num_tiles)
    for tile in range(1, min(num_tiles, cumulative_counts[-1])):
        offset = tile * tile_size + min(tile, remainder)
        range_index = bisect_right(cumulative_counts, offset)
        yield position_ranges[range_index][offset - cumulative_counts[range_index]]
