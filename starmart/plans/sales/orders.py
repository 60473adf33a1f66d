"""Global order rankings and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit

from starmart.functions.numbers import money_sum
from starmart.operators.ordered import (
    row_number,
    running_sum,
    total,
    with_ordered_windows,
)
from starmart.operators.tiles import tile_of_rank
from starmart.plans.lines import filter_numbered_lines
from starmart.sources.schemas import SALES
from starmart.sources.tables import read_table


def compute_order_values(sales: DataFrame) -> DataFrame:
    """Return the earliest order date and total sales amount for each order number."""
    orders = filter_numbered_lines(sales).groupBy("order_number")
    return orders.agg(
        F.min("order_date").alias("order_date"),
        money_sum("sales_amount").alias("order_value"),
    )


def assign_order_quintiles(sales: DataFrame) -> DataFrame:
    """Compute each order's rank, quintile and running revenue by ascending value, breaking ties by order number."""
    ranked = with_ordered_windows(
        compute_order_values(sales).drop("order_date"),
        ["order_value", "order_number"],
        value_rank=row_number(),
        running_revenue=running_sum("order_value"),
        order_count=total(lit(1)),
    )
    quintile = tile_of_rank("value_rank", "order_count", 5).alias("quintile")
    return ranked.select(
        "order_number", "order_value", "value_rank", quintile, "running_revenue"
    )


def compute_running_revenue(sales: DataFrame) -> DataFrame:
    """Compute each order's sequence number and running revenue in date order. Null dates sort last."""
    return with_ordered_windows(
        compute_order_values(sales),
        [asc_nulls_last("order_date"), "order_number"],
        order_sequence=row_number(),
        running_revenue=running_sum("order_value"),
    )


def order_value_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders into value quintiles to separate high-value from low-value orders."""
    return assign_order_quintiles(read_table(spark, data_dir, SALES))


def global_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative company revenue after each order, to show when a target was reached."""
    return compute_running_revenue(read_table(spark, data_dir, SALES))
