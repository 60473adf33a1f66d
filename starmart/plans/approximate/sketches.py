"""Approximate distinct counts, quantiles and best sellers from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    year,
)

from starmart.functions.dates import month_start
from starmart.operators.groups import with_group_totals
from starmart.plans.lines import filter_dated_lines, filter_numbered_lines, with_profit
from starmart.plans.logistics.wide_table import aggregate_country_orders
from starmart.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_table, read_tables

SKETCH_TABLE = "category_month_sketches"

# 2^14 registers take 8 KB and give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = (50, 90, 99)
# With this many counters, the error in a product's count is below 0.035% of the total line count.
TRACKED_PRODUCTS = 10_000


def sketch_category_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers and orders, with one row per category and month."""
    return (
        with_profit(filter_dated_lines(sales), products, "category")
        .groupBy("category", month_start("order_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_key", HLL_BITS).alias("customers"),
            # Append a suffix because HLL sketches ignore empty strings, which are valid order numbers.
            hll_sketch_agg(concat("order_number", lit("#")), HLL_BITS).alias("orders"),
        )
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Roll up the monthly sketches into monthly, yearly and all-time estimates per category."""
    starts = {
        "month": col("month_start"),
        "year": trunc("month_start", "year"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("category", "grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def estimate_order_quantiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country.

    The sketch operates on doubles, so each estimate is mapped back to an exact order value.
    """
    orders = materialize(
        aggregate_country_orders(filter_numbered_lines(sales), customers)
        .select("country", "revenue")
        .dropna()
    )
    revenue_double = col("revenue").cast("double")
    estimates = percentile_approx(
        revenue_double, [pct / 100 for pct in QUANTILES], QUANTILE_ACCURACY
    )
    exact_values = (
        F.max(when(revenue_double <= col("estimates")[i], col("revenue")))
        for i in range(len(QUANTILES))
    )
    return (
        with_group_totals(orders, ["country"], estimates=estimates)
        .groupBy("country")
        .agg(
            count("*").alias("orders"),
            *(
                value.alias(f"p{pct}_value")
                for value, pct in zip(exact_values, QUANTILES)
            ),
        )
    )


def estimate_best_sellers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least `min_share` of each year's order lines, using a frequent-items sketch.

    Estimates are filtered at 90% of `min_share`. Every product that reaches `min_share` is returned,
    and none below 80% of it is.
    """
    if not 0.0035 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.0035 and 1 for the sketch to resolve it"
        )
    threshold = 0.9 * min_share
    top_k = call_function(
        "approx_top_k",
        col("product_key"),
        lit(int(2 / min_share)),
        lit(TRACKED_PRODUCTS),
    )
    yearly = (
        filter_dated_lines(sales)
        .dropna(subset="product_key")
        .groupBy(year("order_date").alias("sales_year"))
        .agg(count("*").alias("year_lines"), top_k.alias("leaders"))
    )
    candidates = yearly.select(
        "sales_year",
        "year_lines",
        inline("leaders").alias("product_key", "lines_estimate"),
    )
    best_sellers = candidates.filter(
        col("lines_estimate") >= threshold * col("year_lines")
    )
    return best_sellers.select(
        "sales_year", "product_key", "year_lines", "lines_estimate"
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per category and month, and use them to estimate distinct customers and orders."""
    store = Store(spark, out_dir)
    store.commit(
        [
            Replace(
                SKETCH_TABLE,
                sketch_category_months(*read_tables(spark, data_dir, SALES, PRODUCTS)),
            )
        ]
    )
    return estimate_periods(store.read(SKETCH_TABLE))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country, since the mean can be misleading."""
    return estimate_order_quantiles(*read_tables(spark, data_dir, SALES, CUSTOMERS))


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find each year's most frequently ordered products in bounded memory, regardless of catalogue size."""
    return estimate_best_sellers(read_table(spark, data_dir, SALES), min_share)
