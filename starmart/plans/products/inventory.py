"""Inventory analysis: unsold products, SKU rationalization impact, safety stock and stock-outs."""

from datetime import date
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lead,
    var_pop,
    when,
)

from starmart.functions.columns import ColumnLike
from starmart.functions.dates import month_end
from starmart.functions.labels import LONG_TAIL, TOP_TIER
from starmart.functions.numbers import money, money_sum, coalesce_zero
from starmart.operators.joins import skew_safe_join
from starmart.plans.lines import filter_dated_lines, join_lines, filter_numbered_lines
from starmart.plans.products.wide_table import tier_products
from starmart.settings import REPORT_DATE
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_tables

# Z-score for a 95% service level (the probability of no stock-out during the lead time).
SERVICE_FACTOR = 1.645


def find_unsold_products(
    sales: DataFrame,
    products: DataFrame,
    today: date = REPORT_DATE,
    idle_months: int = 12,
) -> DataFrame:
    """Return products with no sales in the last `idle_months` calendar months, including the current month."""
    sales_stats = sales.groupBy("product_key").agg(
        count("*").alias("line_count"), F.max("order_date").alias("last_order_date")
    )
    last_order = col("last_order_date")
    return (
        products.join(sales_stats, "product_key", "left")
        .filter(last_order.isNull() | (last_order <= month_end(today, -idle_months)))
        .select(
            "product_key",
            "product_name",
            "category",
            "start_date",
            when(col("line_count").isNull(), "never_sold")
            .otherwise("dormant")
            .alias("sales_state"),
            coalesce_zero("line_count").alias("line_count"),
            last_order,
        )
    )


def measure_long_tail_exposure(sales: DataFrame, tiers: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by whether all, some or none of an order's lines are Long Tail.

    `tiers` should be materialized and contain the tier of every product sold.
    """
    lines = join_lines(
        filter_numbered_lines(sales),
        tiers.select("product_key", "pareto_tier"),
        "product_key",
    )
    is_long_tail = col("pareto_tier") == LONG_TAIL
    # An order number may have been reused for several customers.
    purchases = materialize(
        lines.groupBy("order_number", "customer_key").agg(
            bool_and(is_long_tail).alias("only_tail"),
            bool_or(is_long_tail).alias("any_tail"),
            money_sum(when(is_long_tail, col("sales_amount"))).alias(
                "long_tail_revenue"
            ),
            money_sum(when(~is_long_tail, col("sales_amount"))).alias("other_revenue"),
        )
    )
    exposure = (
        when(bool_and("only_tail"), "all")
        .when(bool_or("any_tail"), "some")
        .otherwise("none")
    )
    orders = purchases.groupBy("order_number").agg(
        exposure.alias("exposure"), F.min("customer_key").alias("counted_for")
    )
    return (
        skew_safe_join(purchases, orders, "order_number")
        .groupBy("exposure")
        .agg(
            count_if(col("customer_key").eqNullSafe(col("counted_for"))).alias(
                "orders"
            ),
            count_distinct("customer_key").alias("customers"),
            *(
                money(coalesce_zero(F.sum(name))).alias(name)
                for name in ("long_tail_revenue", "other_revenue")
            ),
        )
    )


def compute_safety_stock(
    sales: DataFrame,
    tiers: DataFrame,
    year: int,
    lead_days: int = 7,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute the safety stock and reorder point for each Top Tier product from its daily demand in `year`.

    Days without sales count as zero demand. The mean and variance account for them through the
    number of days in the year, which avoids joining products to a calendar table.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    days = (year_end - year_start).days + 1
    daily = (
        sales.filter(
            col("order_date").between(year_start, year_end) & (col("quantity") > 0)
        )
        .groupBy("product_key", "order_date")
        .agg(F.sum("quantity").alias("units"))
    )
    active_days = count("*")
    active_mean = avg("units")
    squared_deviations = (
        active_days * var_pop("units")
        + active_mean**2 * active_days * (days - active_days) / days
    )
    demand = daily.groupBy("product_key").agg(
        (F.sum("units") / days).alias("mean_daily_units"),
        F.sqrt(squared_deviations / (days - 1)).alias("stddev_daily_units"),
    )
    top_products = tiers.filter(col("pareto_tier") == TOP_TIER).select("product_key")
    safety_stock = service_factor * col("stddev_daily_units") * sqrt(lead_days)
    return (
        top_products.join(demand, "product_key", "left")
        .fillna(0.0, ["mean_daily_units", "stddev_daily_units"])
        .withColumns(
            {
                "safety_stock": safety_stock,
                "reorder_point": lead_days * col("mean_daily_units") + safety_stock,
            }
        )
    )


def find_sales_gaps(
    sales: DataFrame, tiers: DataFrame, min_missed_lines: float = 10
) -> DataFrame:
    """Find gaps after a Top Tier product's sales in which at least `min_missed_lines` lines were expected.

    Expected lines are the product's usual share of shop-wide lines times the shop-wide lines during
    the gap, so low seasons and closures do not cause false positives. An ongoing gap is measured
    up to the shop's last sales date and has a null `sold_again`.
    """
    daily = materialize(
        filter_dated_lines(sales)
        .groupBy("product_key", "order_date")
        .agg(count("*").alias("lines"))
    )
    # The unpartitioned window is safe because its input has only one row per calendar day.
    shop_daily = daily.groupBy("order_date").agg(F.sum("lines").alias("shop_lines"))
    shop_daily = materialize(
        shop_daily.withColumn(
            "shop_by_evening", F.sum("shop_lines").over(Window.orderBy("order_date"))
        )
    )
    top_products = tiers.filter(col("pareto_tier") == TOP_TIER).select("product_key")
    top_daily = skew_safe_join(daily, shop_daily, "order_date").join(
        top_products, "product_key"
    )

    def agg_over_product(aggregate: Column) -> Column:
        return aggregate.over(Window.partitionBy("product_key"))

    def lead_by_date(value: ColumnLike) -> Column:
        return lead(value).over(Window.partitionBy("product_key").orderBy("order_date"))

    lines_before_day = col("shop_by_evening") - col("shop_lines")
    share = agg_over_product(F.sum("lines")) / (
        agg_over_product(F.max("shop_by_evening"))
        - agg_over_product(F.min(lines_before_day))
    )
    gap_end = coalesce(
        lead_by_date("order_date") - 1, shop_daily.agg(F.max("order_date")).scalar()
    )
    lines_at_gap_end = coalesce(
        lead_by_date(lines_before_day),
        shop_daily.agg(F.max("shop_by_evening")).scalar(),
    )
    gaps = top_daily.select(
        "product_key",
        col("order_date").alias("last_sold"),
        lead_by_date("order_date").alias("sold_again"),
        datediff(gap_end, "order_date").alias("silent_days"),
        (share * (lines_at_gap_end - col("shop_by_evening"))).alias("missed_lines"),
    )
    return gaps.filter(col("missed_lines") >= min_missed_lines)


def top_tier_stockouts(
    spark: SparkSession, data_dir: str, *, min_missed_lines: float = 10
) -> DataFrame:
    """Find suspected stock-outs: periods when a Top Tier product had no sales while other products kept selling."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    return find_sales_gaps(sales, tier_products(sales, products), min_missed_lines)


def unsold_products(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = REPORT_DATE,
    idle_months: int = 12,
) -> DataFrame:
    """List catalogue products that never sold or have stopped selling."""
    return find_unsold_products(
        *read_tables(spark, data_dir, SALES, PRODUCTS), today, idle_months
    )


def sku_rationalization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of delisting Long Tail products: lost orders and co-purchased revenue at risk."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    return measure_long_tail_exposure(
        sales, materialize(tier_products(sales, products))
    )


def top_tier_safety_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = REPORT_DATE.year - 1,
    lead_days: int = 7,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute the safety stock and reorder point for each Top Tier product."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    return compute_safety_stock(
        sales, tier_products(sales, products), year, lead_days, service_factor
    )
