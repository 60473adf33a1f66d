"""Reconciliation of totals across the four wide tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.functions.columns import alias_columns
from starmart.functions.numbers import money_sum
from starmart.plans.lines import join_lines, line_profit
from starmart.sources.tables import read_star


def reconcile_lines(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order lines by the five flags that determine which wide tables include them.

    The product table requires `known_product`, and the customer table also requires `known_customer`.
    The trends table requires `known_product` and `has_order_date`, and the logistics table requires
    `has_country`. Only lines with `has_profit` contribute to a sum of line profits.
    """
    customer_lookup = customers.select(
        "customer_key", "country", lit(True).alias("customer_found")
    )
    product_lookup = products.select(
        "product_key", "cost", lit(True).alias("product_found")
    )
    lines = join_lines(sales, product_lookup, "product_key", "left")
    lines = join_lines(lines, customer_lookup, "customer_key", "left", probe=sales)
    flag_sources = {
        "known_customer": col("customer_found"),
        "has_country": col("country"),
        "known_product": col("product_found"),
        "has_order_date": col("order_date"),
        "has_profit": line_profit(),
    }
    return lines.groupBy(
        *alias_columns(
            {flag: value.isNotNull() for flag, value in flag_sources.items()}
        )
    ).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        money_sum("sales_amount").alias("revenue"),
        money_sum(line_profit()).alias("profit"),
    )


def reconcile_wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every order line that any of the four wide tables drops."""
    return reconcile_lines(*read_star(spark, data_dir))
