"""Grouped sums and counts that can be updated incrementally without rescanning the source rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from starmart.operators.frames import union_all


@dataclass(frozen=True)
class IncrementalAggregate:
    """Incrementally maintained sums and conditional counts per group.

    The totals also track the row count and the number of non-null values in each sum. These determine
    when a group is empty and must be dropped, and when a sum has no values left and reverts to null.
    """

    group_by: Sequence[str]
    sums: Mapping[str, Column]
    counts: Mapping[str, Column] = field(default_factory=dict)

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` into per-group totals."""
        return df.groupBy(*self.group_by).agg(
            count("*").alias("row_count"),
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(
                count(value).alias(f"{name}_values")
                for name, value in self.sums.items()
            ),
            *(
                count_if(condition).alias(name)
                for name, condition in self.counts.items()
            ),
        )

    def update(
        self, totals: DataFrame, added: DataFrame, removed: DataFrame
    ) -> DataFrame:
        """Return `totals` after applying the inserts in `added` and the deletes in `removed`."""
        measures = [name for name in totals.columns if name not in self.group_by]
        retractions = self.of(removed).withColumns(
            {name: -col(name) for name in measures}
        )
        return (
            union_all([totals, self.of(added), retractions])
            .groupBy(*self.group_by)
            .agg(
                *(
                    F.sum(name).cast(totals.schema[name].dataType).alias(name)
                    for name in measures
                )
            )
            .filter(col("row_count") > 0)
            .withColumns(
                {name: when(col(f"{name}_values") > 0, col(name)) for name in self.sums}
            )
        )
