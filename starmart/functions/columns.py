"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default`. A null condition does not match."""
    case_expr = F
    for condition, label in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
