"""Exact ordered window functions over a whole table or over groups of any size.

The sorted rows are split into slices (contiguous ranges), and each slice is windowed independently. State from
other slices (preceding row count, running sum, last value) comes from a small table of per-slice aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    max_by,
    min_by,
    when,
)

from starmart.functions.columns import ColumnLike, as_column, alias_columns
from starmart.functions.numbers import coalesce_zero
from starmart.operators.slices import (
    GROUP,
    POSITION,
    SLICE,
    build_group_key,
    sort_into_slices,
)
from starmart.sources.scratch import materialize

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class OrderedFunction:
    """A window function decomposed into a per-slice result and a carryover from other slices."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def row_number() -> OrderedFunction:
    """Compute the 1-based row number as a bigint."""
    return OrderedFunction(
        within=lambda window: F.row_number().over(window).cast("long"),
        summary=count("*"),
        across=lambda count_col, window: F.sum(count_col).over(
            window.rowsBetween(_START, -1)
        ),
        combine=lambda within, offset: within + coalesce_zero(offset),
    )


def running_sum(value: ColumnLike) -> OrderedFunction:
    """Compute the cumulative sum through the current row; null until the first non-null value."""
    return OrderedFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summary=F.sum(value),
        across=lambda sum_col, window: F.sum(sum_col).over(
            window.rowsBetween(_START, -1)
        ),
        combine=lambda within, offset: coalesce(within + offset, within, offset),
    )


def total(value: ColumnLike) -> OrderedFunction:
    """Compute the sum over all rows in the group."""
    return OrderedFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=F.sum(value),
        across=lambda sum_col, window: F.sum(sum_col).over(
            window.rowsBetween(_START, _END)
        ),
        combine=_coalesce_overall,
    )


def last_preceding_value(value: ColumnLike) -> OrderedFunction:
    """Get the last non-null value before the current row."""
    return _last_value(value, -1, coalesce)


def last_group_value(value: ColumnLike) -> OrderedFunction:
    """Get the last non-null value in the entire group."""
    return _last_value(value, _END, _coalesce_overall)


def lead_value(value: ColumnLike) -> OrderedFunction:
    """Get the next row's value, or null for the last row. Input values must not be null."""
    return OrderedFunction(
        within=lead(value).over,
        summary=min_by(value, POSITION),
        across=lambda first_value_col, window: lead(first_value_col).over(window),
    )


def with_ordered_windows(
    rows: DataFrame,
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
    **functions: OrderedFunction,
) -> DataFrame:
    """Add one column per function, as if evaluated over `Window.partitionBy(partition_by).orderBy(order_by)`.

    The sort key must be unique within each group. The sorted rows are materialized eagerly, so
    reusing the result does not recompute `rows`.
    """
    sliced_df = materialize(
        sort_into_slices(rows, [*partition_by, *order_by]).withColumn(
            GROUP, build_group_key(partition_by)
        )
    )
    slice_window = Window.partitionBy(SLICE, *partition_by).orderBy(POSITION)
    within = {
        name: function.within(slice_window) for name, function in functions.items()
    }

    num_slices = len(sliced_df.inputFiles())
    if num_slices <= 1:
        # The sorted data is small enough for a single task, so no carryover is needed.
        return sliced_df.coalesce(1).select(*rows.columns, *alias_columns(within))

    windowed_df = sliced_df.repartitionById(num_slices, SLICE).withColumns(within)
    carryover_df = broadcast(
        _compute_slice_carryover(sliced_df, functions, grouped=bool(partition_by))
    )
    combined_cols = {
        name: function.combine(col(name), col(f"_carried_{name}"))
        for name, function in functions.items()
    }
    return windowed_df.join(carryover_df, [GROUP, SLICE], "left").select(
        *rows.columns, *alias_columns(combined_cols)
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, functions: Mapping[str, OrderedFunction], grouped: bool
) -> DataFrame:
    """Compute each group's carryover from other slices, returning at most two rows per slice."""
    if grouped:
        # A group that spans multiple slices must come first in one of them, so only those groups need aggregating.
        leading_groups_df = (
            sliced_df.groupBy(SLICE)
            .agg(min_by(GROUP, POSITION).alias(GROUP))
            .select(GROUP)
        )
        sliced_df = sliced_df.join(broadcast(leading_groups_df), GROUP, "left_semi")
    summary_cols = {name: function.summary for name, function in functions.items()}
    cross_slice_window = Window.partitionBy(GROUP).orderBy(SLICE)
    carryover_cols = {
        f"_carried_{name}": function.across(name, cross_slice_window)
        for name, function in functions.items()
    }
    return (
        sliced_df.groupBy(GROUP, SLICE)
        .agg(*alias_columns(summary_cols))
        .select(GROUP, SLICE, *alias_columns(carryover_cols))
    )


def _last_value(
    value: ColumnLike, frame_end: int, combine: Callable[[Column, Column], Column]
) -> OrderedFunction:
    def last_non_null(column: ColumnLike, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(
            window.rowsBetween(_START, frame_end)
        )

    slice_last_value = max_by(value, when(as_column(value).isNotNull(), col(POSITION)))
    return OrderedFunction(
        lambda window: last_non_null(value, window),
        slice_last_value,
        last_non_null,
        combine,
    )


def _coalesce_overall(within: Column, overall: Column) -> Column:
    """Return the overall result, falling back to the per-slice result for single-slice groups with no summary."""
    return coalesce(overall, within)
