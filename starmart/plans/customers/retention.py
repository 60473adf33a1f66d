"""Customer retention and repurchase analysis.

Every job first aggregates a customer's order lines to monthly or daily grain. The per-customer windows
that follow are therefore bounded by the date range, regardless of how many lines an account has.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    median,
    when,
)

from starmart.functions.dates import (
    explode_months,
    month_start,
    calendar_months_between,
)
from starmart.functions.numbers import money, money_sum, coalesce_zero, ratio
from starmart.operators.groups import with_grand_totals
from starmart.operators.joins import skew_safe_join
from starmart.plans.lines import filter_dated_lines, get_customer_countries, with_profit
from starmart.settings import REPORT_DATE, REPURCHASE_WINDOW_DAYS
from starmart.sources.schemas import CUSTOMERS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_star, read_tables


def build_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-order month and months since that order."""
    activity = (
        filter_dated_lines(sales)
        .groupBy("customer_key", month_start("order_date").alias("month"))
        .agg(money_sum("sales_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .join(customers.select("customer_key"), "customer_key")
    )
    cohorts = activity.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("active_customers"), money_sum("revenue").alias("revenue"))
    # Every customer is active in their first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        ratio("active_customers", cohort_size).alias("retention_rate"),
        "revenue",
    )


def measure_order_gaps(
    sales: DataFrame, customers: DataFrame, today: date = REPORT_DATE
) -> DataFrame:
    """Summarize the gaps between each repeat customer's order dates and flag when the current gap is the longest."""
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    order_dates = (
        filter_dated_lines(sales).select("customer_key", "order_date").distinct()
    )
    return (
        order_dates.withColumn("gap", datediff("order_date", previous_date))
        .groupBy("customer_key")
        .agg(
            count("*").alias("order_days"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            datediff(lit(today), F.max("order_date")).alias("days_since_last"),
        )
        .filter(col("order_days") > 1)
        .join(customers.select("customer_key"), "customer_key")
        .withColumn("overdue", col("days_since_last") > col("max_gap_days"))
    )


def count_active_customers(
    sales: DataFrame, customers: DataFrame, active_months: int = 12
) -> DataFrame:
    """Return the exact count of customers with an order in the trailing `active_months`, per country and month.

    Avoids a distinct count over a sliding window: each customer contributes +1 when an active period
    starts and -1 when it expires, and a running sum of these deltas gives the monthly count.
    """
    customer_window = Window.partitionBy("customer_key").orderBy("month_start")
    prev_month = lag("month_start").over(customer_window)
    next_month = lead("month_start").over(customer_window)
    activity = (
        filter_dated_lines(sales)
        .select("customer_key", month_start("order_date").alias("month_start"))
        .distinct()
    )
    activity = activity.withColumns(
        {
            "is_first": prev_month.isNull(),
            "begins": prev_month.isNull()
            | (calendar_months_between(prev_month, "month_start") > active_months),
            "runs_out": next_month.isNull()
            | (calendar_months_between("month_start", next_month) > active_months),
        }
    )
    deltas = materialize(
        activity.join(get_customer_countries(customers), "customer_key")
        .groupBy("country", "month_start")
        .agg(
            *(count_if(flag).alias(flag) for flag in ("is_first", "begins", "runs_out"))
        )
    )
    activations = deltas.select(
        "country", "month_start", "begins", col("is_first").alias("new_customers")
    )
    lapses = deltas.select(
        "country",
        add_months("month_start", active_months).alias("month_start"),
        col("runs_out").alias("lapsed_customers"),
    )
    date_ranges = with_grand_totals(
        deltas, first=F.min("month_start"), last=F.max("month_start")
    )
    date_ranges = date_ranges.select("country", "first", "last").distinct()
    month_spine = date_ranges.select(
        "country", explode_months("first", "last").alias("month_start")
    )

    join_keys = ["country", "month_start"]
    country_window = Window.partitionBy("country").orderBy("month_start")
    active_count = F.sum(col("begins") - col("lapsed_customers")).over(country_window)
    filled = (
        month_spine.join(activations, join_keys, "left")
        .join(lapses, join_keys, "left")
        .fillna(0)
    )
    return filled.select(
        *join_keys,
        active_count.alias("active_customers"),
        "new_customers",
        "lapsed_customers"
    )


def compute_entry_category_value(
    sales: DataFrame, customers: DataFrame, products: DataFrame, first_order_until: date
) -> DataFrame:
    """Compute each entry category's first-day profit and its customers' profit over the following year.

    Customers count towards every category they bought on their first order date. Those acquired after
    `first_order_until` are excluded because they do not yet have a full year of history.
    """
    daily_profit = materialize(
        with_profit(filter_dated_lines(sales), products, "category")
        .groupBy("customer_key", "order_date", "category")
        .agg(money_sum("line_profit").alias("profit"))
    )
    in_next_year = datediff("order_date", "first_day").between(
        1, REPURCHASE_WINDOW_DAYS
    )
    acquisitions = (
        daily_profit.groupBy("customer_key", "order_date")
        .agg(F.sum("profit").alias("profit"))
        .withColumn(
            "first_day", F.min("order_date").over(Window.partitionBy("customer_key"))
        )
        .filter(col("first_day") <= first_order_until)
        .groupBy("customer_key", "first_day")
        .agg(
            bool_or(in_next_year).alias("returned"),
            F.sum(when(in_next_year, col("profit"))).alias("later"),
        )
        .join(customers.select("customer_key"), "customer_key")
        .withColumnRenamed("first_day", "order_date")
    )
    return (
        skew_safe_join(daily_profit, acquisitions, ["customer_key", "order_date"])
        .groupBy("category")
        .agg(
            count("*").alias("customers"),
            count_if("returned").alias("returned_customers"),
            money(coalesce_zero(F.sum("profit"))).alias("entry_profit"),
            money(coalesce_zero(F.sum("later"))).alias("later_profit"),
        )
        .withColumn(
            "profit_per_customer",
            ratio(col("entry_profit") + col("later_profit"), "customers"),
        )
    )


def entry_category_value(
    spark: SparkSession, data_dir: str, *, first_order_until: date = date(2024, 12, 31)
) -> DataFrame:
    """Report customer value by first-purchase category, to assess whether low-priced products drive later profit."""
    return compute_entry_category_value(*read_star(spark, data_dir), first_order_until)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue for each monthly cohort of new customers."""
    return build_cohort_retention(*read_tables(spark, data_dir, SALES, CUSTOMERS))


def repurchase_intervals(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Measure repurchase intervals and flag repeat customers inactive for longer than any previous interval."""
    return measure_order_gaps(*read_tables(spark, data_dir, SALES, CUSTOMERS), today)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, *, active_months: int = 12
) -> DataFrame:
    """Count active, new and lapsed customers per country and month."""
    return count_active_customers(
        *read_tables(spark, data_dir, SALES, CUSTOMERS), active_months
    )
