"""Product profit drivers: category mix, margins, year-over-year effects and price elasticity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    explode,
    lit,
    ln,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    year,
)

from starmart.functions.numbers import (
    money,
    money_sum,
    coalesce_zero,
    percent,
    prorate,
    ratio,
)
from starmart.operators.groups import with_grand_totals
from starmart.operators.tiles import with_tiles
from starmart.plans.lines import filter_dated_lines, aggregate_by_product
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_tables


def compare_categories(totals: DataFrame) -> DataFrame:
    """Aggregate product totals into volume, profit and margin per category."""
    categories = totals.groupBy("category").agg(
        count("*").alias("sku_count"),
        F.sum("total_units").alias("units"),
        money_sum("total_revenue").alias("revenue"),
        money_sum("total_profit").alias("profit"),
    )
    with_totals = with_grand_totals(
        materialize(categories), all_units=F.sum("units"), all_profit=F.sum("profit")
    )
    return with_totals.select(
        *categories.columns,
        percent("profit", "revenue").alias("margin_pct"),
        percent("units", "all_units").alias("unit_share_pct"),
        percent("profit", "all_profit").alias("profit_share_pct"),
    )


def correlate_margin_and_roi(totals: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of ROI on margin, both measured in percent."""
    points = totals.filter((col("total_revenue") > 0) & (col("total_cost") > 0)).select(
        (100 * ratio("total_profit", "total_revenue")).alias("margin"),
        (100 * ratio("total_profit", "total_cost")).alias("roi"),
    )
    has_variance = F.min("margin") < F.max("margin")
    correlation = try_divide(
        covar_pop("roi", "margin"), stddev_pop("roi") * stddev_pop("margin")
    )
    return points.agg(
        count("*").alias("product_count"),
        when(has_variance, correlation).alias("correlation"),
        when(has_variance, regr_slope("roi", "margin")).alias("slope"),
        when(has_variance, regr_intercept("roi", "margin")).alias("intercept"),
    )


def build_profit_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year profit change into three additive effects.

    The volume effect is a product's change in units at the prior year's unit profit, and the price effect
    is the residual. Products sold in only one of the two years count towards the range effect.
    """
    valid_lines = filter_dated_lines(sales).filter(
        (col("quantity") > 0) & col("sales_amount").isNotNull()
    )
    products_with_cost = products.filter(col("cost").isNotNull())
    yearly = aggregate_by_product(
        valid_lines, products_with_cost, ["category"], per={"year": year("order_date")}
    )

    def sum_for_year(years_back: int, measure: str) -> Column:
        return F.sum(when(col("years_back") == years_back, col(measure)))

    year_over_year = (
        yearly.withColumn("years_back", explode(lit([0, 1])))
        .groupBy(
            "product_key",
            "category",
            (col("year") + col("years_back")).alias("sales_year"),
        )
        .agg(
            sum_for_year(0, "total_units").alias("units"),
            sum_for_year(0, "total_profit").alias("profit"),
            sum_for_year(1, "total_units").alias("prev_units"),
            sum_for_year(1, "total_profit").alias("prev_profit"),
        )
        .withColumn(
            "volume",
            prorate("prev_profit", col("units") - col("prev_units"), "prev_units"),
        )
    )
    profit_change = coalesce_zero("profit") - coalesce_zero("prev_profit")
    amounts = {
        "prev_profit": col("prev_profit"),
        "profit": col("profit"),
        "volume_effect": col("volume"),
        "price_effect": profit_change - col("volume"),
        "range_effect": when(col("volume").isNull(), profit_change),
    }
    bridges = year_over_year.groupBy("category", "sales_year").agg(
        *(
            money(coalesce_zero(F.sum(amount))).alias(name)
            for name, amount in amounts.items()
        )
    )
    # Drop the extra year that the year offset creates after the last year of sales.
    bridges = with_grand_totals(materialize(bridges), coming_year=F.max("sales_year"))
    return bridges.filter(col("sales_year") < col("coming_year")).drop("coming_year")


def estimate_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate price elasticity per subcategory as the within-product slope of log quantity on log price.

    Price differences between products are ignored. The centred sums come from a single aggregation
    per product, which avoids joining the means back to the sales lines.
    """
    x, y = ln("price"), ln("quantity")
    moments = (
        sales.filter((col("price") > 0) & (col("quantity") > 0))
        .groupBy("product_key")
        .agg(
            count("*").alias("line_count"),
            (covar_pop(x, y) * count("*")).alias("xy"),
            (var_pop(x) * count("*")).alias("xx"),
            (F.min("price") < F.max("price")).alias("repriced"),
        )
    )
    return (
        moments.filter("repriced")
        .join(products, "product_key")
        .groupBy("subcategory")
        .agg(
            count("*").alias("product_count"),
            F.sum("line_count").alias("line_count"),
            F.round(try_divide(F.sum("xy"), F.sum("xx")), 6).alias("elasticity"),
        )
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare categories by profit, margin and volume to identify those with high volume but low profit."""
    return compare_categories(
        aggregate_by_product(
            *read_tables(spark, data_dir, SALES, PRODUCTS), ["category"]
        )
    )


def margin_roi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between margin and ROI (return on cost) across products."""
    return correlate_margin_and_roi(
        aggregate_by_product(*read_tables(spark, data_dir, SALES, PRODUCTS))
    )


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year profit change into volume, price and range effects."""
    return build_profit_bridge(*read_tables(spark, data_dir, SALES, PRODUCTS))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per subcategory, to test whether discounts increase volume."""
    return estimate_elasticity(*read_tables(spark, data_dir, SALES, PRODUCTS))


def global_ntile(spark: SparkSession, data_dir: str, *, tiles: int = 10) -> DataFrame:
    """Assign products to global quantile buckets by units and by profit, to show where the two diverge."""
    totals = aggregate_by_product(*read_tables(spark, data_dir, SALES, PRODUCTS))
    measures = {"units_tile": "total_units", "profit_tile": "total_profit"}
    return with_tiles(
        materialize(totals.select("product_key", *measures.values())),
        measures,
        "product_key",
        tiles,
    )
