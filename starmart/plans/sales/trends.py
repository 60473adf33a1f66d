"""Monthly profit and growth rates, company-wide and per product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lag, lead, when, year

from starmart.functions.dates import explode_months, month_index, month_start
from starmart.functions.numbers import growth_pct, money, money_sum, coalesce_zero
from starmart.operators.frames import fits_broadcast
from starmart.plans.lines import filter_dated_lines, with_profit
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.store import Store
from starmart.sources.tables import read_tables


def aggregate_by_month(
    sales: DataFrame, products: DataFrame, *keys: str, probe: DataFrame | None = None
) -> DataFrame:
    """Sum profit by month and `keys` over lines with an order date and a matching product."""
    return (
        with_profit(filter_dated_lines(sales), products, probe=probe)
        .groupBy(*keys, month_start("order_date").alias("month_start"))
        .agg(money_sum("line_profit").alias("monthly_profit"))
    )


def month_trends_from_totals(
    monthly: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Compute profit growth against lags of 1 and 12 rows, keeping `passthrough_columns`.

    The window is unpartitioned, but its input has only one row per calendar month.
    """
    month_window = Window.orderBy("month_start")
    lagged_profits = (
        lag("monthly_profit", offset).over(month_window) for offset in (1, 12)
    )
    return monthly.select(
        *_month_columns(), *_growth_columns(*lagged_profits), *passthrough_columns
    )


def priced_measures() -> dict[str, Column]:
    """Return amount and quantity, null unless both are set. Their sums give total `line_profit` for any unit cost."""
    is_priced = col("sales_amount").isNotNull() & col("quantity").isNotNull()
    return {
        "priced_revenue": when(is_priced, money("sales_amount")),
        "priced_units": when(is_priced, col("quantity")),
    }


def compute_monthly_profit_at_cost(
    product_months: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly profit from `priced_measures` summed by product and month."""
    profit = col("priced_revenue") - col("cost") * col("priced_units")
    with_cost = product_months.join(
        products.select("product_key", "cost"), "product_key"
    )
    return with_cost.groupBy("month_start").agg(
        money_sum(profit).alias("monthly_profit")
    )


def build_month_trends(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute trends for months with sales. Lags are row-based, so gaps shift comparisons to earlier months."""
    if not fits_broadcast(products.select("product_key", "cost")):
        # The product table is too large to broadcast, so pre-aggregate to shuffle fewer rows in the join.
        by_product = filter_dated_lines(sales).groupBy(
            "product_key", month_start("order_date").alias("month_start")
        )
        sums = by_product.agg(
            *(F.sum(value).alias(name) for name, value in priced_measures().items())
        )
        return month_trends_from_totals(compute_monthly_profit_at_cost(sums, products))
    return month_trends_from_totals(aggregate_by_month(sales, products))


def fill_calendar(monthly: DataFrame) -> DataFrame:
    """Fill in missing months and compute trends. Missing profit becomes 0; `has_sales` is false for filled months."""
    next_sales_month = lead("month_start").over(Window.orderBy("month_start"))
    spans = monthly.select(
        col("month_start").alias("sold_in"),
        coalesce(add_months(next_sales_month, -1), "month_start").alias("span_end"),
        "monthly_profit",
    )
    has_sales = col("month_start") == col("sold_in")
    calendar = spans.withColumn(
        "month_start", explode_months("sold_in", "span_end")
    ).withColumns(
        {
            "has_sales": has_sales,
            "monthly_profit": money(
                coalesce_zero(when(has_sales, col("monthly_profit")))
            ),
        }
    )
    return month_trends_from_totals(calendar, "has_sales")


def build_product_month_trends(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's profit in months with sales against exactly 1 and 12 calendar months earlier."""
    month_window = Window.partitionBy("product_key").orderBy("month_number")

    def sum_profit_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("monthly_profit").over(
            month_window.rangeBetween(start_offset, end_offset)
        )

    monthly = aggregate_by_month(sales, products, "product_key").withColumn(
        "month_number", month_index("month_start")
    )
    return monthly.select(
        "product_key",
        "month_start",
        "monthly_profit",
        *_growth_columns(sum_profit_between(-1, -1), sum_profit_between(-12, -12)),
        sum_profit_between(-11, 0).alias("trailing_profit"),
    )


def _month_columns() -> list[Column]:
    month = col("month_start")
    return [
        month,
        year(month).alias("sales_year"),
        F.month(month).alias("sales_month"),
        col("monthly_profit"),
    ]


def _growth_columns(
    prev_month_profit: Column, prev_year_profit: Column
) -> list[Column]:
    return [
        prev_month_profit.alias("prev_month_profit"),
        growth_pct("monthly_profit", prev_month_profit).alias("mom_growth_pct"),
        prev_year_profit.alias("prev_year_profit"),
        growth_pct("monthly_profit", prev_year_profit).alias("yoy_growth_pct"),
    ]


def month_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the wide trend table: monthly profit with month-over-month and year-over-year growth."""
    trends = build_month_trends(*read_tables(spark, data_dir, SALES, PRODUCTS))
    return Store(spark, out_dir).publish("month_trends", trends)


def month_trends_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly profit, so growth always compares the correct calendar months."""
    return fill_calendar(
        aggregate_by_month(*read_tables(spark, data_dir, SALES, PRODUCTS))
    )


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit for each month with sales."""
    return aggregate_by_month(*read_tables(spark, data_dir, SALES, PRODUCTS)).select(
        *_month_columns()
    )


def monthly_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit with the two lagged values used to calculate growth."""
    return build_month_trends(*read_tables(spark, data_dir, SALES, PRODUCTS)).drop(
        "mom_growth_pct", "yoy_growth_pct"
    )


def product_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit and growth per product, to identify growing and declining products early."""
    return build_product_month_trends(*read_tables(spark, data_dir, SALES, PRODUCTS))
