"""Pareto tier reports: profit concentration and products to discontinue, monitor or promote."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, when, year

from starmart.functions.labels import EFFICIENCY_CLASSES, LONG_TAIL, MID_TIER, TOP_TIER
from starmart.functions.numbers import money_sum, percent, compare_ratio
from starmart.operators.ordered import row_number, with_ordered_windows
from starmart.plans.lines import filter_dated_lines, days_to_ship, aggregate_by_product
from starmart.plans.pareto import with_pareto
from starmart.plans.products.wide_table import with_unit_economics
from starmart.settings import SLA_DAYS
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.tables import read_tables

LABEL_COLUMNS = ("product_name", "category")


def summarize_tiers(tiered_products: DataFrame) -> DataFrame:
    """Aggregate SKU count, units, revenue and profit per tier, with each tier's share of SKUs and profit."""
    tier_totals = tiered_products.groupBy("pareto_tier").agg(
        count("*").alias("sku_count"),
        F.sum("total_units").alias("units"),
        money_sum("total_revenue").alias("revenue"),
        money_sum("total_profit").alias("profit"),
    )
    global_window = Window.partitionBy()
    sku_share, profit_share = (
        percent(name, F.sum(name).over(global_window))
        for name in ("sku_count", "profit")
    )
    return tier_totals.select(
        "pareto_tier",
        "sku_count",
        sku_share.alias("sku_share_pct"),
        "units",
        "revenue",
        "profit",
        profit_share.alias("profit_share_pct"),
    )


def list_long_tail(tiered_products: DataFrame) -> DataFrame:
    """Return Long Tail products ranked by ascending profit, nulls first."""
    long_tail = tiered_products.filter(col("pareto_tier") == LONG_TAIL)
    long_tail = long_tail.select(
        "product_key", *LABEL_COLUMNS, "total_units", "total_profit", "last_order_date"
    )
    return with_ordered_windows(
        long_tail, ["total_profit", "product_key"], cut_rank=row_number()
    )


def shipping_measures(sla_days: int) -> dict[str, Column]:
    """Return the watchlist's aggregate expressions: total, late and unshipped line counts."""
    return {
        "line_count": count("*"),
        "late_lines": count_if(days_to_ship() > sla_days),
        "unshipped_lines": count_if(col("shipping_date").isNull()),
    }


def list_top_tier(tiered_products: DataFrame) -> DataFrame:
    """Return Top Tier products with their position on the profit curve and their `shipping_measures`."""
    curve_columns = ("total_profit", "profit_rank", "cumulative_profit_pct")
    top_tier = tiered_products.filter(col("pareto_tier") == TOP_TIER)
    return top_tier.select(
        "product_key",
        *LABEL_COLUMNS,
        *curve_columns,
        "line_count",
        "late_lines",
        "unshipped_lines"
    )


def is_rising_star() -> Column:
    """Return a predicate matching Mid Tier products with a high or excellent return on cost."""
    is_efficient = (
        compare_ratio(
            "total_profit", "total_cost", EFFICIENCY_CLASSES["High Efficiency"]
        )
        >= 0
    )
    return (col("pareto_tier") == MID_TIER) & is_efficient


def list_rising_stars(tiered_products: DataFrame) -> DataFrame:
    rising_products = with_unit_economics(tiered_products.filter(is_rising_star()))
    return rising_products.select(
        "product_key", *LABEL_COLUMNS, "total_profit", "roi_pct", "product_status"
    )


def tier_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's rank, tier and prior-year tier for every year in which it had sales."""
    yearly_totals = aggregate_by_product(
        filter_dated_lines(sales), products, per={"sales_year": year("order_date")}
    )
    yearly_tiers = with_pareto(
        yearly_totals.select("product_key", "sales_year", "total_profit"),
        partition_by=["sales_year"],
    )
    product_window = Window.partitionBy("product_key").orderBy("sales_year")
    sold_last_year = lag("sales_year").over(product_window) == col("sales_year") - 1
    return yearly_tiers.select(
        "product_key",
        "sales_year",
        col("total_profit").alias("year_profit"),
        "profit_rank",
        "pareto_tier",
        when(sold_last_year, lag("pareto_tier").over(product_window)).alias(
            "previous_tier"
        ),
    )


def pareto_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit concentration: SKU count, units, revenue and profit per Pareto tier."""
    return summarize_tiers(
        with_pareto(
            aggregate_by_product(*read_tables(spark, data_dir, SALES, PRODUCTS))
        )
    )


def long_tail_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List Long Tail products as clearance candidates, least profitable first."""
    totals = aggregate_by_product(
        *read_tables(spark, data_dir, SALES, PRODUCTS),
        LABEL_COLUMNS,
        last_order_date=F.max("order_date")
    )
    return list_long_tail(with_pareto(totals))


def top_tier_watchlist(
    spark: SparkSession, data_dir: str, *, sla_days: int = SLA_DAYS
) -> DataFrame:
    """List Top Tier products with their late and unshipped line counts."""
    totals = aggregate_by_product(
        *read_tables(spark, data_dir, SALES, PRODUCTS),
        LABEL_COLUMNS,
        **shipping_measures(sla_days)
    )
    return list_top_tier(with_pareto(totals))


def rising_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-efficiency Mid Tier products as candidates for more marketing."""
    return list_rising_stars(
        with_pareto(
            aggregate_by_product(
                *read_tables(spark, data_dir, SALES, PRODUCTS), LABEL_COLUMNS
            )
        )
    )


def pareto_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute Pareto tiers for each year and report year-over-year tier changes and new entries."""
    return tier_by_year(*read_tables(spark, data_dir, SALES, PRODUCTS))
