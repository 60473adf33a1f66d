"""Pricing reports: revenue lost to discounts and profitability of loss leaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, year

from starmart.functions.numbers import money, money_sum, coalesce_zero, percent
from starmart.operators.groups import with_group_totals
from starmart.operators.joins import skew_safe_join
from starmart.plans.lines import (
    filter_dated_lines,
    filter_numbered_lines,
    aggregate_by_product,
    with_profit,
)
from starmart.plans.products.tiers import LABEL_COLUMNS
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_tables


def measure_discounts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the revenue lost to sales below list price, per category and year.

    The star schema has no price list, so a product's list price is inferred as its most frequent line
    price that year, with ties going to the higher price. Only lines with a positive price and quantity
    are included.
    """
    price = col("price")
    list_price = col("list_price")
    units = col("units")
    price_points = materialize(
        filter_dated_lines(sales)
        .filter((price > 0) & (col("quantity") > 0))
        .groupBy("product_key", year("order_date").alias("sales_year"), "price")
        .agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    most_common_price = F.max(struct("lines", "price"))["price"]
    with_list_price = with_group_totals(
        price_points, ["product_key", "sales_year"], list_price=most_common_price
    )
    is_discounted = price < list_price
    return (
        skew_safe_join(
            with_list_price,
            products.select("product_key", "category"),
            "product_key",
            probe=price_points,
        )
        .groupBy("category", "sales_year")
        .agg(
            F.sum(units).alias("units"),
            coalesce_zero(F.sum(when(is_discounted, units))).alias("discounted_units"),
            money_sum(list_price * units).alias("list_revenue"),
            money(
                coalesce_zero(F.sum(when(is_discounted, (list_price - price) * units)))
            ).alias("discount"),
        )
        .withColumn("discount_pct", percent("discount", "list_revenue"))
    )


def evaluate_loss_leaders(sales: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare each loss leader's loss with the profit from companion products in the same orders.

    `totals` is a materialized result of `aggregate_by_product`. Each loss leader in an order is credited
    with that order's full companion profit, so one that still does not pay off is not worth keeping.
    """
    flagged_totals = totals.withColumn("loses", coalesce_zero("total_profit") < 0)
    lines = with_profit(filter_numbered_lines(sales), flagged_totals, "loses")
    # Within an order, all companion products are grouped into a single row with a null `leader`.
    order_profits = lines.groupBy(
        "order_number", when(col("loses"), col("product_key")).alias("leader")
    )
    order_profits = materialize(
        order_profits.agg(money_sum("line_profit").alias("profit"))
    )
    leader_orders = order_profits.dropna(subset="leader").select(
        "order_number", col("leader").alias("product_key")
    )
    companions = order_profits.filter(col("leader").isNull()).select(
        "order_number", "profit"
    )
    companion_totals = (
        skew_safe_join(leader_orders, companions, "order_number", "left")
        .groupBy("product_key")
        .agg(count("*").alias("orders"), F.sum("profit").alias("companion_profit"))
    )
    companion_profit = money(coalesce_zero("companion_profit"))
    loss_leaders = flagged_totals.filter("loses").join(
        companion_totals, "product_key", "left"
    )
    return loss_leaders.select(
        "product_key",
        *LABEL_COLUMNS,
        "total_profit",
        coalesce_zero("orders").alias("orders"),
        companion_profit.alias("companion_profit"),
        (companion_profit + col("total_profit") > 0).alias("pays_off"),
    )


def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue lost to discounts per category and year."""
    return measure_discounts(*read_tables(spark, data_dir, SALES, PRODUCTS))


def loss_leader_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each loss leader's companion profit outweighs its loss."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    return evaluate_loss_leaders(
        sales, materialize(aggregate_by_product(sales, products, LABEL_COLUMNS))
    )
