"""The customer wide table and the transformations that build it."""

from collections.abc import Sequence
from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    count_distinct,
    lit,
    when,
)

from starmart.concurrency import run_concurrently
from starmart.functions.dates import age_on, month_index, calendar_months_between
from starmart.functions.labels import age_group, persona
from starmart.functions.numbers import money_sum, percent, ratio
from starmart.operators.dealt import aggregate_per_key
from starmart.operators.joins import skew_safe_join, materialize_unless_small
from starmart.operators.tiles import with_tiles
from starmart.plans.lines import line_profit, with_profit
from starmart.settings import REPORT_DATE
from starmart.sources.schemas import CUSTOMERS
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Store
from starmart.sources.tables import read_star, read_table

QUINTILES = 5
SCORES = ("r_score", "f_score", "m_score")

METRIC_COLUMNS = (
    "customer_key",
    "customer_name",
    "country",
    "age",
    "total_orders",
    "total_items",
    "recency_months",
    "lifespan_months",
    "total_revenue",
    "total_profit",
    "avg_order_value",
    "avg_monthly_spend",
)
SHARE_COLUMNS = ("country_total_profit", "profit_contribution_pct")
COLUMNS = (
    *METRIC_COLUMNS,
    "age_group",
    *SCORES,
    "rfm_code",
    "customer_persona",
    *SHARE_COLUMNS,
)


def customer_name() -> Column:
    """Concatenate first and last name with a space. Nulls become empty strings and the space is kept."""
    return array_join(array("first_name", "last_name"), " ", null_replacement="")


def lifetime_measures() -> list[Column]:
    """Return the aggregate expressions for a customer's order lines, excluding the order count."""
    return [
        F.sum("quantity").alias("total_items"),
        money_sum("sales_amount").alias("total_revenue"),
        money_sum("line_profit").alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def aggregate_by_customer(
    sales: DataFrame, products: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Aggregate lifetime metrics per customer key over order lines with a matching product.

    Large inputs are shuffled once, by customer. Lines with hot customer keys are instead pre-aggregated per order
    before a first shuffle and per customer before a second, which spreads a heavily skewed key across all tasks.
    """

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        # Compute profit here so the shuffle carries the narrower unit cost column instead.
        by_customer = lines.withColumn("line_profit", line_profit()).groupBy(
            "customer_key"
        )
        return by_customer.agg(
            count_distinct("order_number").alias("total_orders"), *lifetime_measures()
        )

    probe = sales if probe is None else probe
    return aggregate_per_key(
        with_profit(sales, products, probe=probe),
        "customer_key",
        aggregate_lines,
        probe,
    )


def compute_customer_totals(
    sales: DataFrame, customers: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Return lifetime metrics and the given profile attributes for customers found in the dimension."""
    return aggregate_by_customer(sales, products).join(
        customers.select("customer_key", *attributes), "customer_key"
    )


def enrich_customer_totals(
    totals: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Join lifetime metrics to profiles and derive name, age, recency, lifespan and averages."""
    profiles = customers.select(
        "customer_key",
        customer_name().alias("customer_name"),
        "country",
        age_on(today, "birthdate").alias("age"),
    )
    lifespan = calendar_months_between("first_order_date", "last_order_date")
    return totals.join(profiles, "customer_key").withColumns(
        {
            "recency_months": calendar_months_between("last_order_date", lit(today)),
            "lifespan_months": lifespan,
            "avg_order_value": ratio("total_revenue", "total_orders"),
            "avg_monthly_spend": ratio(
                "total_revenue", when(lifespan == 0, 1).otherwise(lifespan)
            ),
        }
    )


def score_customers(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the totals to avoid recomputation, then apply `with_rfm_scores`."""
    return with_rfm_scores(materialize(totals), partition_by)


def with_rfm_scores(totals: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add recency, frequency and profit quintiles (5 is best), the RFM code and the persona to materialized totals.

    The quintiles are equal in size, so equal values can get different scores. Ties are broken by
    customer key to keep the scores deterministic. A null last order date ranks as the most recent and
    a null profit as the lowest.
    """
    last_order_month = coalesce(month_index("last_order_date"), lit(inf))
    measures = {
        "r_score": last_order_month,
        "f_score": "total_orders",
        "m_score": "total_profit",
    }
    scored = with_tiles(totals, measures, "customer_key", QUINTILES, partition_by)
    return scored.withColumns(
        {"rfm_code": concat_ws("", *SCORES), "customer_persona": persona(*SCORES)}
    )


def compute_country_profits(customers: DataFrame) -> DataFrame:
    """Sum profit per country, treating a null country as its own group."""
    return materialize_unless_small(
        customers.groupBy("country").agg(
            money_sum("total_profit").alias("country_total_profit")
        )
    )


def with_country_share(customers: DataFrame, country_profits: DataFrame) -> DataFrame:
    """Add the country total from `compute_country_profits` and each customer's percentage of it."""
    joined = skew_safe_join(customers, country_profits, "country", null_safe=True)
    return joined.withColumn(
        "profit_contribution_pct", percent("total_profit", "country_total_profit")
    )


def customer_360_from_totals(
    totals: DataFrame, customers: DataFrame, today: date = REPORT_DATE
) -> DataFrame:
    """Build the wide table from the result of `aggregate_by_customer`."""
    enriched = materialize(enrich_customer_totals(totals, customers, today))
    scored, country_profits = run_concurrently(
        totals.sparkSession,
        lambda: with_rfm_scores(enriched),
        lambda: compute_country_profits(enriched),
    )
    return (
        with_country_share(scored, country_profits)
        .withColumn("age_group", age_group("age"))
        .select(*COLUMNS)
    )


def build_customer_360(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Build one row per customer who bought a known product, with profile, metrics, RFM scores and persona."""
    return customer_360_from_totals(
        aggregate_by_customer(sales, products), customers, today
    )


@scratch_scope()
def customer_360(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE
) -> DataFrame:
    """Publish the customer wide table: demographics, lifetime metrics, RFM scores and persona."""
    return Store(spark, out_dir).publish(
        "customer_360", build_customer_360(*read_star(spark, data_dir), today)
    )


def customer_base_metrics(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's lifetime metrics without the overhead of RFM scoring."""
    sales, customers, products = read_star(spark, data_dir)
    return enrich_customer_totals(
        aggregate_by_customer(sales, products), customers, today
    ).select(*METRIC_COLUMNS)


def customer_age_band(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DATE
) -> DataFrame:
    """Return the age and age group of every customer, including those with no orders."""
    ages = read_table(spark, data_dir, CUSTOMERS).select(
        "customer_key", age_on(today, "birthdate").alias("age")
    )
    return ages.withColumn("age_group", age_group("age"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and profit quintiles."""
    return score_customers(compute_customer_totals(*read_star(spark, data_dir))).select(
        "customer_key", *SCORES
    )


def customer_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM code and persona for use in campaign tools."""
    scored = score_customers(compute_customer_totals(*read_star(spark, data_dir)))
    return scored.select("customer_key", "rfm_code", "customer_persona")


def country_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's share of their country's total profit."""
    totals = compute_customer_totals(*read_star(spark, data_dir), "country")
    profits = materialize(totals.select("customer_key", "country", "total_profit"))
    return with_country_share(profits, compute_country_profits(profits)).select(
        "customer_key", "country", *SHARE_COLUMNS
    )
