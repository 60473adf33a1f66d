"""Daily backlog of unshipped orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starmart.plans.lines import filter_numbered_lines
from starmart.plans.logistics.wide_table import aggregate_country_orders
from starmart.settings import SLA_DAYS
from starmart.sources.schemas import CUSTOMERS, SALES
from starmart.sources.tables import read_tables


def count_backlog(
    sales: DataFrame,
    customers: DataFrame,
    first_day: date,
    last_day: date,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Count open and overdue orders for every country and day from `first_day` to `last_day`.

    An order is open from its first order date until its last line ships. To avoid joining each order to
    every day it is open, the counts are running sums of deltas: +1 on entering the backlog, -1 on leaving.
    """
    day_count = (last_day - first_day).days + 1
    if day_count < 1:
        raise ValueError("last_day lies before first_day")

    def day_offset(day: Column) -> Column:
        """Return days since `first_day`, clamped to [0, day_count]. Null maps to the day after the period."""
        return greatest(least(datediff(day, lit(first_day)), lit(day_count)), lit(0))

    def delta(day: Column, open_orders: Column, overdue_orders: Column) -> Column:
        return struct(
            day.alias("day"),
            open_orders.alias("open_orders"),
            overdue_orders.alias("overdue_orders"),
        )

    all_shipped = F.count("shipping_date") == F.count("*")
    orders = aggregate_country_orders(
        filter_numbered_lines(sales),
        customers,
        closed_on=when(all_shipped, F.max("shipping_date")),
    )
    intervals = (
        orders.dropna(subset="order_date")
        .groupBy("country", "order_date", "closed_on")
        .count()
    )

    close_day = day_offset(col("closed_on"))
    open_day = least(day_offset(col("order_date")), close_day)
    overdue_day = least(day_offset(date_add("order_date", sla_days + 1)), close_day)
    count = col("count")
    zero = lit(0).cast("long")
    deltas = array(
        delta(lit(0), zero, zero),
        delta(open_day, count, zero),
        delta(overdue_day, zero, count),
        delta(close_day, -count, -count),
    )

    measures = ("open_orders", "overdue_orders")
    daily_deltas = intervals.select("country", inline(deltas)).filter(
        col("day") < day_count
    )
    daily_deltas = daily_deltas.groupBy("country", "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    country_window = Window.partitionBy("country").orderBy("day")
    running_totals = daily_deltas.select(
        "country",
        sequence("day", lead("day", default=day_count).over(country_window) - 1).alias(
            "days"
        ),
        *(F.sum(name).over(country_window).alias(name) for name in measures),
    )
    daily_backlog = running_totals.withColumn("day", explode("days"))
    return daily_backlog.select(
        "country", date_add(lit(first_day), "day").alias("backlog_date"), *measures
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2021, 1, 1),
    last_day: date = date(2025, 12, 31),
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Return the daily backlog of unshipped and overdue orders per country."""
    return count_backlog(
        *read_tables(spark, data_dir, SALES, CUSTOMERS), first_day, last_day, sla_days
    )
