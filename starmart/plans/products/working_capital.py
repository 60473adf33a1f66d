"""Working capital tied up in inventory, per Pareto tier.

Each stock snapshot is forward-filled until the product's next one, with no staleness limit. Snapshots
containing nulls are dropped, and same-day duplicates resolve to the lowest level. Stock levels are
represented as date intervals and never exploded to one row per day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    day,
    greatest,
    last,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from starmart.functions.dates import explode_months, month_start
from starmart.functions.numbers import money, coalesce_zero, ratio
from starmart.operators.frames import estimate_num_partitions, union_all
from starmart.operators.joins import materialize_unless_small
from starmart.plans.products.wide_table import tier_products
from starmart.sources.schemas import PRODUCTS, SALES, STOCK
from starmart.sources.tables import read_tables

UNSOLD = "Unsold"


def aggregate_monthly_stock(
    stock: DataFrame, sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute `days_in_stock`, `unit_days` and `units_sold` per product and month.

    Only days with a known stock level are included, and `days` counts them. Snapshots and sales are
    merged into one timeline per product, bounded in size by the number of calendar days. Most
    product-days have a single event, so partial aggregation gains little and events are repartitioned
    into partitions of bounded size before grouping.
    """
    snapshots = stock.dropna().select(
        "product_key", col("stock_date").alias("day"), "units_on_hand"
    )
    sale_events = sales.select(
        "product_key", col("order_date").alias("day"), "quantity"
    ).filter(col("day") >= first_day)
    events = union_all([snapshots, sale_events], pad=True).filter(
        col("day") <= last_day
    )
    num_partitions = estimate_num_partitions(stock, sales)
    by_day = events.repartition(num_partitions, "product_key", "day").groupBy(
        "product_key", "day"
    )
    daily = by_day.agg(
        F.min("units_on_hand").alias("reading"), F.sum("quantity").alias("sold")
    )
    product_window = Window.partitionBy("product_key").orderBy("day")
    intervals = daily.repartition(num_partitions, "product_key").select(
        "product_key",
        "sold",
        last("reading", ignorenulls=True).over(product_window).alias("level"),
        greatest("day", lit(first_day)).alias("start"),
        least(lead("day").over(product_window) - 1, lit(last_day)).alias("end"),
    )
    level = col("level")
    overlap_days = (
        datediff(
            least("end", F.last_day("month_start")), greatest("start", "month_start")
        )
        + 1
    )
    return (
        intervals.filter(level.isNotNull() & (col("start") <= col("end")))
        .withColumn(
            "month_start", explode_months(month_start("start"), month_start("end"))
        )
        .groupBy("product_key", "month_start")
        .agg(
            F.sum(overlap_days).alias("days"),
            F.sum(when(level > 0, overlap_days).otherwise(0)).alias("days_in_stock"),
            F.sum(greatest(level, lit(0)).cast("long") * overlap_days).alias(
                "unit_days"
            ),
            F.sum(when(col("start") >= col("month_start"), col("sold"))).alias(
                "units_sold"
            ),
        )
    )


def compute_stock_value(
    monthly_stock: DataFrame, products: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Roll up the result of `aggregate_monthly_stock` by tier and month, valued at each product's cost."""
    product_costs = (
        products.select("product_key", "cost")
        .join(tiers, "product_key", "left")
        .fillna(UNSOLD, "pareto_tier")
    )
    days_in_month = day(F.last_day("month_start"))
    held_value, sold_value = (
        coalesce_zero(F.sum(col("cost") * col(name)))
        for name in ("unit_days", "units_sold")
    )
    return (
        monthly_stock.join(materialize_unless_small(product_costs), "product_key")
        .groupBy("pareto_tier", "month_start")
        .agg(
            count("*").alias("sku_count"),
            ratio(F.sum("days_in_stock"), F.sum("days")).alias("availability"),
            ratio(F.sum("unit_days"), days_in_month).alias("avg_units"),
            ratio(held_value, days_in_month).alias("avg_stock_value"),
            money(sold_value).alias("cost_of_sales"),
        )
        .withColumn(
            "turns", try_divide(col("cost_of_sales").cast("double"), "avg_stock_value")
        )
    )


def inventory_working_capital(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2025, 12, 31)
) -> DataFrame:
    """Report monthly inventory value, turnover and availability per Pareto tier."""
    sales, products, stock = read_tables(spark, data_dir, SALES, PRODUCTS, STOCK)
    return compute_stock_value(
        aggregate_monthly_stock(stock, sales, first_day, last_day),
        products,
        tier_products(sales, products),
    )
