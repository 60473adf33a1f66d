"""SLA breaches by country and period, their severity and their effect on repurchase rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
    year,
)

from starmart.functions.dates import month_start
from starmart.functions.numbers import ratio
from starmart.plans.lines import (
    filter_dated_lines,
    days_to_ship,
    get_customer_countries,
    filter_numbered_lines,
)
from starmart.plans.logistics.wide_table import (
    build_country_logistics,
    aggregate_country_orders,
    is_late,
)
from starmart.settings import REPURCHASE_WINDOW_DAYS, SLA_DAYS
from starmart.sources.schemas import CUSTOMERS, SALES
from starmart.sources.tables import read_tables

PERCENTILES = (50, 90, 99)


def get_orders_with_ship_time(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders with a non-null order number and `days_to_ship`."""
    return aggregate_country_orders(filter_numbered_lines(sales), customers).filter(
        col("days_to_ship").isNotNull()
    )


def find_sla_breaches(logistics: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Return the countries whose average shipping time breaches the SLA, ranked by descending late rate.

    The windows are unpartitioned, but the logistics table has only one row per country.
    """
    share = ratio("late_orders", F.sum("late_orders").over(Window.partitionBy()))
    rank_window = Window.orderBy(desc("late_shipment_rate"), "country")
    metric_cols = (
        "avg_days_to_ship",
        "late_orders",
        "total_orders",
        "late_shipment_rate",
    )
    return (
        logistics.select("country", *metric_cols, share.alias("share_of_late_orders"))
        .filter(col("avg_days_to_ship") > sla_days)
        .withColumn("breach_rank", row_number().over(rank_window))
    )


def find_anomalies(
    orders: DataFrame,
    sla_days: int = SLA_DAYS,
    min_orders: int = 30,
    max_z: float = 3.0,
) -> DataFrame:
    """Z-test each month's late order count against the country's late rate in all other months.

    Each month is excluded from its own baseline so that an outlier cannot mask itself by inflating it.
    """
    monthly_counts = orders.groupBy(
        "country", month_start("order_date").alias("month_start")
    ).agg(count("*").alias("orders"), count_if(is_late(sla_days)).alias("late_orders"))
    order_count = col("orders")
    late_count = col("late_orders")
    baseline = col("baseline_rate")
    country_window = Window.partitionBy("country")
    other_late, other_orders = (
        F.sum(metric).over(country_window) - metric
        for metric in (late_count, order_count)
    )
    z_score = try_divide(
        late_count - order_count * baseline,
        sqrt(order_count * baseline * (1 - baseline)),
    )
    return (
        monthly_counts.withColumn("baseline_rate", ratio(other_late, other_orders))
        .withColumn("z_score", F.round(z_score, 4))
        .withColumn(
            "is_anomaly",
            coalesce(
                (order_count >= min_orders) & (col("z_score") > max_z), lit(False)
            ),
        )
    )


def compute_shipping_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact percentiles of days to ship per country and year, without interpolation.

    Uses a histogram with one row per distinct `days_to_ship` in each group, regardless of order volume.
    """
    group_cols = ("country", "sales_year")
    histogram = (
        orders.withColumn("sales_year", year("order_date"))
        .groupBy(*group_cols, "days_to_ship")
        .count()
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "no_slower": F.sum("count").over(window.orderBy("days_to_ship")),
            "orders": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("no_slower") >= percent * col("orders")
        return F.min(when(meets_threshold, col("days_to_ship"))).alias(
            f"p{percent}_days"
        )

    max_days = F.max("days_to_ship").alias("max_days")
    return cumulative.groupBy(*group_cols, "orders").agg(
        *map(percentile, PERCENTILES), max_days
    )


def compare_repurchase_rates(
    sales: DataFrame,
    customers: DataFrame,
    first_order_until: date,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Compute one-year repurchase rates per country, split by whether the customer's first order shipped late.

    All lines on the earliest order date count as the first order. Customers are excluded if none of it has
    shipped, or if it was placed after `first_order_until`, since their repurchase window is incomplete.
    """
    order_days = (
        filter_dated_lines(sales)
        .groupBy("customer_key", "order_date")
        .agg(F.max(days_to_ship()).alias("days_to_ship"))
    )
    window = Window.partitionBy("customer_key").orderBy("order_date")
    first_orders = (
        order_days.withColumns(
            {
                "visit": row_number().over(window),
                "next_day": lead("order_date").over(window),
            }
        )
        .filter(
            (col("visit") == 1)
            & (col("order_date") <= first_order_until)
            & col("days_to_ship").isNotNull()
        )
        .join(get_customer_countries(customers), "customer_key")
    )
    repurchase_count = count_if(
        datediff("next_day", "order_date") <= REPURCHASE_WINDOW_DAYS
    )
    return first_orders.groupBy(
        "country", is_late(sla_days).alias("first_order_late")
    ).agg(
        count("*").alias("customers"),
        repurchase_count.alias("returned_customers"),
        ratio(repurchase_count, count("*")).alias("return_rate"),
    )


def country_sla_breach(
    spark: SparkSession, data_dir: str, *, sla_days: int = SLA_DAYS
) -> DataFrame:
    """List the countries whose average shipping time breaches the SLA, ranked by descending late rate."""
    return find_sla_breaches(
        build_country_logistics(
            *read_tables(spark, data_dir, SALES, CUSTOMERS), sla_days
        ),
        sla_days,
    )


def sla_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    sla_days: int = SLA_DAYS,
    min_orders: int = 30,
    max_z: float = 3.0,
) -> DataFrame:
    """Detect months in which a country's late rate is significantly above its baseline."""
    return find_anomalies(
        get_orders_with_ship_time(*read_tables(spark, data_dir, SALES, CUSTOMERS)),
        sla_days,
        min_orders,
        max_z,
    )


def ship_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail shipping times per country and year, which an average would hide."""
    return compute_shipping_percentiles(
        get_orders_with_ship_time(*read_tables(spark, data_dir, SALES, CUSTOMERS))
    )


def late_shipping_customer_health(
    spark: SparkSession,
    data_dir: str,
    *,
    first_order_until: date = date(2024, 12, 31),
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Show per country whether customers whose first order shipped late have a lower repurchase rate."""
    return compare_repurchase_rates(
        *read_tables(spark, data_dir, SALES, CUSTOMERS), first_order_until, sla_days
    )
