"""Customer value analysis: country rankings, cumulative profit and demographic breakdowns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, grouping_id

from starmart.functions.dates import age_on
from starmart.functions.labels import age_group
from starmart.functions.numbers import money_sum, percent, ratio
from starmart.operators.groups import (
    top_per_group,
    with_grand_totals,
    with_group_totals,
)
from starmart.plans.customers.wide_table import (
    SHARE_COLUMNS,
    customer_name,
    compute_customer_totals,
)
from starmart.plans.lines import with_profit
from starmart.plans.pareto import with_pareto
from starmart.settings import REPORT_DATE
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_star


def compute_customer_profits(
    sales: DataFrame, profiles: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the profiles of customers with sales, plus `total_profit`. Omitting the order count saves a shuffle."""
    profits = (
        with_profit(sales, products)
        .groupBy("customer_key")
        .agg(money_sum("line_profit").alias("total_profit"))
    )
    return profits.join(profiles, "customer_key")


def rank_within_countries(profits: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` customers by profit in each country. `profits` should be materialized."""
    candidates = profits.dropna(subset="total_profit").select(
        "customer_key", "country", "customer_name", "total_profit"
    )
    ranked = top_per_group(
        candidates,
        ["country"],
        [desc("total_profit"), "customer_key"],
        places,
        "country_rank",
    )
    ranked = with_group_totals(
        ranked, ["country"], candidates, country_total_profit=money_sum("total_profit")
    )
    ranked = ranked.withColumn(
        "profit_contribution_pct", percent("total_profit", "country_total_profit")
    )
    return ranked.select(
        "customer_key",
        "country",
        "country_rank",
        "customer_name",
        "total_profit",
        *SHARE_COLUMNS
    )


def aggregate_customers(totals: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate customer count, orders, revenue and profit per group. Expects one row per customer."""
    return totals.groupBy(*group_by).agg(
        count("*").alias("customers"),
        F.sum("total_orders").alias("orders"),
        money_sum("total_revenue").alias("revenue"),
        money_sum("total_profit").alias("profit"),
    )


def cube_customers(totals: DataFrame) -> DataFrame:
    """Build a cube of customer metrics over country, age group and gender.

    `level` is the grouping ID, which distinguishes a rolled-up dimension from a null value.
    Its bits are 4 for country, 2 for age group and 1 for gender, set when that dimension is rolled up.
    """
    dimensions = ("country", "age_group", "gender")
    aggregated = aggregate_customers(totals, *dimensions)
    measures = aggregated.columns[len(dimensions) :]
    sums = (F.sum(name).alias(name) for name in measures)
    cube = aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"), *sums
    )
    return cube.select("level", *dimensions, *measures)


def country_leaderboard(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each country's most profitable customers, with their share of the country's profit."""
    sales, customers, products = read_star(spark, data_dir)
    profiles = customers.select(
        "customer_key", "country", customer_name().alias("customer_name")
    )
    return rank_within_countries(
        materialize(compute_customer_profits(sales, profiles, products)), places
    )


def customer_profit_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative profit over all customers and assign the same Pareto tiers used for products."""
    sales, customers, products = read_star(spark, data_dir)
    profits = compute_customer_profits(
        sales, customers.select("customer_key"), products
    )
    return with_pareto(profits, "customer_key").drop("grand_profit")


def grand_total_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's fraction of total profit, to measure customer concentration."""
    sales, customers, products = read_star(spark, data_dir)
    profits = materialize(
        compute_customer_profits(sales, customers.select("customer_key"), products)
    )
    profits_with_total = with_grand_totals(
        profits, grand_total=money_sum("total_profit")
    )
    return profits_with_total.withColumn("share", ratio("total_profit", "grand_total"))


def demographic_cube(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Precompute customer value for every combination of country, age group and gender."""
    totals = compute_customer_totals(
        *read_star(spark, data_dir), "country", "birthdate", "gender"
    )
    return cube_customers(
        totals.withColumn("age_group", age_group(age_on(today, "birthdate")))
    )
