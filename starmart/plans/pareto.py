"""Pareto analysis for products and customers: cumulative profit and 80/95 tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmart.functions.labels import pareto_tier
from starmart.functions.numbers import percent
from starmart.operators.ordered import (
    row_number,
    running_sum,
    total,
    with_ordered_windows,
)


def with_pareto(
    totals: DataFrame, key: str = "product_key", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by descending `total_profit`, breaking ties by `key`, and assign Pareto tiers.

    Adds `profit_rank`, `running_profit`, `grand_profit`, `cumulative_profit_pct` and `pareto_tier`.
    Losses sort last, so the cumulative percentage may exceed 100% before ending at 100%.
    """
    ranked = with_ordered_windows(
        totals,
        [desc("total_profit"), key],
        partition_by,
        profit_rank=row_number(),
        running_profit=running_sum("total_profit"),
        grand_profit=total("total_profit"),
    )
    return ranked.withColumns(
        {
            "cumulative_profit_pct": percent("running_profit", "grand_profit"),
            "pareto_tier": pareto_tier(
                "total_profit", "running_profit", "grand_profit"
            ),
        }
    )
