"""The product wide table and the transformations that build it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from starmart.functions.labels import efficiency_status
from starmart.functions.numbers import percent, ratio
from starmart.plans.lines import aggregate_by_product
from starmart.plans.pareto import with_pareto
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Store
from starmart.sources.tables import read_tables

ATTRIBUTES = ("category", "product_name", "maintenance")

METRIC_COLUMNS = (
    "product_key",
    *ATTRIBUTES,
    "order_count",
    "total_units",
    "total_revenue",
    "total_cost",
    "total_profit",
    "avg_selling_price",
    "avg_unit_cost",
)
COLUMNS = (
    *METRIC_COLUMNS,
    "profit_margin_pct",
    "roi_pct",
    "profit_contribution_pct",
    "cumulative_profit_pct",
    "product_status",
    "pareto_tier",
)


def compute_product_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the attributes, order count, units, revenue, cost and profit of each sold product."""
    return aggregate_by_product(
        sales, products, ATTRIBUTES, order_count=count_distinct("order_number")
    )


def with_unit_economics(totals: DataFrame) -> DataFrame:
    """Add price and cost per unit, margin, return on cost and the efficiency class."""
    return totals.withColumns(
        {
            "avg_selling_price": ratio("total_revenue", "total_units"),
            "avg_unit_cost": ratio("total_cost", "total_units"),
            "profit_margin_pct": percent("total_profit", "total_revenue"),
            "roi_pct": percent("total_profit", "total_cost"),
            "product_status": efficiency_status("total_profit", "total_cost"),
        }
    )


def with_profit_curve(totals: DataFrame) -> DataFrame:
    """Add the Pareto curve columns and each product's share of total profit."""
    return with_pareto(totals).withColumn(
        "profit_contribution_pct", percent("total_profit", "grand_profit", digits=4)
    )


def tier_products(
    sales: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each sold product's key and Pareto tier, plus `extra_columns` from `aggregate_by_product`."""
    profits = aggregate_by_product(sales, products).select(
        "product_key", "total_profit", *extra_columns
    )
    return with_pareto(profits).select("product_key", "pareto_tier", *extra_columns)


def product_360_from_totals(totals: DataFrame) -> DataFrame:
    """Build the wide table from the result of `compute_product_totals`."""
    return with_unit_economics(with_profit_curve(totals)).select(*COLUMNS)


def build_product_360(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build one row per sold product, regardless of customer, with unit economics, efficiency and Pareto tier."""
    return product_360_from_totals(compute_product_totals(sales, products))


@scratch_scope()
def product_360(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the product wide table: unit economics, profit curve, efficiency and Pareto tier."""
    wide_table = build_product_360(*read_tables(spark, data_dir, SALES, PRODUCTS))
    return Store(spark, out_dir).publish("product_360", wide_table)


def product_base_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's volume, revenue and cost without the overhead of ranking."""
    totals = compute_product_totals(*read_tables(spark, data_dir, SALES, PRODUCTS))
    return with_unit_economics(totals).select(*METRIC_COLUMNS)


def product_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's margin, return on cost and efficiency class."""
    totals = aggregate_by_product(*read_tables(spark, data_dir, SALES, PRODUCTS))
    return with_unit_economics(totals).select(
        "product_key", "profit_margin_pct", "roi_pct", "product_status"
    )


def product_running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative profit curve as both amounts and percentages."""
    curve = with_profit_curve(
        aggregate_by_product(*read_tables(spark, data_dir, SALES, PRODUCTS))
    )
    amount_columns = ("total_profit", "grand_profit", "running_profit")
    return curve.select(
        "product_key",
        *amount_columns,
        "profit_contribution_pct",
        "cumulative_profit_pct"
    )


def product_pareto_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's Pareto tier."""
    return tier_products(*read_tables(spark, data_dir, SALES, PRODUCTS))
