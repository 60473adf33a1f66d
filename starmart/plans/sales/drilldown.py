"""Drill-down tables: denormalized order lines and sales rollups at every hierarchy level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
    year,
)

from starmart.functions.columns import alias_columns
from starmart.functions.dates import month_end, month_start
from starmart.functions.numbers import money, money_sum, coalesce_zero
from starmart.operators.frames import estimate_num_partitions, union_all
from starmart.plans.lines import (
    filter_dated_lines,
    days_to_ship,
    join_lines,
    with_profit,
)
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_star, read_tables

HIERARCHY = ("category", "subcategory")
CELL_KEY = (*HIERARCHY, "month_start")
LEVELS = [0, 1, 2]


def flatten_star(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize order lines with a matching customer and product, adding cost, profit and days to ship."""
    lines = with_profit(sales, products, "category", "subcategory")
    return join_lines(
        lines, customers.select("customer_key", "country"), "customer_key", probe=sales
    ).select(
        "order_number",
        "customer_key",
        "product_key",
        "order_date",
        month_start("order_date").alias("month_start"),
        "country",
        "category",
        "subcategory",
        "quantity",
        "sales_amount",
        money("line_cost").alias("line_cost"),
        money("line_profit").alias("line_profit"),
        days_to_ship().alias("days_to_ship"),
    )


def roll_up_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales over three product levels by three time levels, with exact order and customer counts.

    Level 0 is the grand total, 1 is category or year, and 2 is subcategory or month. A plain
    GROUPING SETS with two distinct counts would shuffle each line 27 times. Instead, all measures are
    first made additive at the finest grain (`CELL_KEY`), and only those few cells expand to the nine levels.
    """
    lines = with_profit(filter_dated_lines(sales), products, *HIERARCHY).withColumn(
        "month_start", month_start("order_date")
    )
    sums = {
        "units": F.sum("quantity"),
        "revenue": money_sum("sales_amount"),
        "profit": money_sum("line_profit"),
    }
    distinct_columns = {"orders": "order_number", "customers": "customer_key"}
    levels = explode(lit(LEVELS))
    partial_aggs = [
        lines.groupBy(*CELL_KEY)
        .agg(*alias_columns(sums))
        .withColumn("product_level", levels)
        .withColumn("time_level", levels),
        *(
            _count_first_occurrences(
                lines, column, name, estimate_num_partitions(sales)
            )
            for name, column in distinct_columns.items()
        ),
    ]
    product_level = col("product_level")
    time_level = col("time_level")
    group_keys = {
        "category": when(product_level >= 1, col("category")),
        "subcategory": when(product_level >= 2, col("subcategory")),
        "sales_year": when(time_level >= 1, year("month_start")),
        "sales_month": when(time_level >= 2, F.month("month_start")),
    }
    totals = {name: coalesce_zero(F.sum(name)) for name in distinct_columns} | {
        name: F.sum(name) for name in sums
    }
    return (
        union_all(partial_aggs, pad=True)
        .groupBy(product_level, time_level, *alias_columns(group_keys))
        .agg(*alias_columns(totals))
    )


def _count_first_occurrences(
    lines: DataFrame, column: str, output_column: str, num_partitions: int
) -> DataFrame:
    """Count the first occurrences of `column` values within each rollup group, per cell and level pair.

    Summing over a group's cells gives its distinct count. The windows receive at most one row per
    value and cell, however many lines contain the value. Duplicates are rare, so deduplication runs
    after the shuffle, where rows per task are bounded, rather than over a whole input split.
    """
    occurrences = lines.select(column, *CELL_KEY).dropna(subset=column)
    occurrences = (
        occurrences.repartition(num_partitions, column, *CELL_KEY)
        .distinct()
        .repartition(num_partitions, column)
    )
    counts = []
    for product_level in LEVELS:
        month_window = Window.partitionBy(column, *HIERARCHY[:product_level]).orderBy(
            "month_start"
        )
        occurrences = occurrences.withColumn(
            f"seen_{product_level}", lag("month_start").over(month_window)
        )
        prev_month = col(f"seen_{product_level}")
        month = col("month_start")
        for time_level, is_repeat in enumerate(
            (
                prev_month.isNotNull(),
                year(prev_month) == year(month),
                prev_month == month,
            )
        ):
            first_count = F.count("*") - count_if(is_repeat)
            counts.append(
                {
                    "product_level": lit(product_level),
                    "time_level": lit(time_level),
                    output_column: first_count,
                }
            )
    cells = occurrences.groupBy(*CELL_KEY).agg(
        array(*(struct(*alias_columns(count)) for count in counts)).alias("counts")
    )
    return cells.select(*CELL_KEY, inline("counts"))


def sales_detail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Write the star schema as one denormalized table, partitioned by month, with a partition for undated lines.

    If `month` is set to any day of a month, only that month is read and overwritten.
    """
    sales, customers, products = read_star(spark, data_dir)
    partitions = None
    if month:
        partitions = [month.replace(day=1)]
        sales = sales.filter(col("order_date").between(partitions[0], month_end(month)))
    store = Store(spark, out_dir)
    store.commit(
        [
            Replace(
                "sales_detail",
                flatten_star(sales, customers, products),
                "month_start",
                partitions,
            )
        ]
    )
    return store.read("sales_detail")


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales by category, subcategory, year and month, with exact counts at each level."""
    return roll_up_sales(*read_tables(spark, data_dir, SALES, PRODUCTS))
