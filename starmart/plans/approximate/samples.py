"""Stratified sampling of complete orders for low-latency dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, xxhash64

from starmart.functions.numbers import money_sum
from starmart.operators.groups import top_per_group, with_group_totals
from starmart.operators.joins import skew_safe_join
from starmart.plans.lines import join_lines, filter_numbered_lines, with_country
from starmart.plans.logistics.wide_table import ORDER_KEY
from starmart.sources.schemas import CUSTOMERS, SALES
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_tables

SAMPLE_TABLE = "sampled_sales"


def sample_order_lines(
    sales: DataFrame, customers: DataFrame, orders_per_country: int, seed: int
) -> DataFrame:
    """Sample orders uniformly within each country and return all their lines with a sampling `weight`.

    Selects the orders with the smallest seeded hashes, so the result is independent of row order and partitioning.
    """
    orders = materialize(
        with_country(filter_numbered_lines(sales), customers)
        .select(*ORDER_KEY)
        .distinct()
    )
    hashed_orders = orders.withColumn(
        "ticket", xxhash64(lit(seed).cast("long"), *ORDER_KEY)
    )
    sampled_orders = top_per_group(
        hashed_orders,
        ["country"],
        ["ticket", "order_number"],
        orders_per_country,
        "draw",
    )
    weight = greatest(count("*") / orders_per_country, lit(1.0))
    sampled_orders = with_group_totals(
        sampled_orders, ["country"], orders, weight=weight
    )
    sampled_orders = materialize(sampled_orders.select(*ORDER_KEY, "weight"))
    # Semi-join on order number first so that only a few lines reach the customer join.
    lines = join_lines(
        filter_numbered_lines(sales),
        sampled_orders.select("order_number"),
        "order_number",
        "left_semi",
    )
    return skew_safe_join(
        with_country(lines, customers, probe=sales), sampled_orders, ORDER_KEY
    )


@scratch_scope()
def sampled_dashboard_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    orders_per_country: int = 500,
    seed: int = 0
) -> DataFrame:
    """Write the lines of a weighted per-country order sample and return one summary row per sampled order."""
    lines = sample_order_lines(
        *read_tables(spark, data_dir, SALES, CUSTOMERS), orders_per_country, seed
    )
    store = Store(spark, out_dir)
    store.commit([Replace(SAMPLE_TABLE, lines)])
    return (
        store.read(SAMPLE_TABLE)
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            money_sum("sales_amount").alias("revenue"),
            F.max("weight").alias("weight"),
        )
    )
