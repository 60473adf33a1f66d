"""Reallocate acquisition budget from low-price, high-volume products to rising stars.

The star schema has no marketing spend, so the current budget is inferred: every customer acquired in the
period has the same acquisition cost, split evenly across the products bought on their first order date.
A product's return is its profit on those purchases, modelled as proportional to `budget ** response`,
where `response` is below 1 to reflect diminishing returns. A rising star with no acquired customers has
no current budget; its first customer is assumed to yield the product's average profit per order.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from starmart.functions.columns import first_match
from starmart.functions.dates import month_end
from starmart.functions.numbers import money, money_sum, coalesce_zero, ratio
from starmart.operators.groups import with_grand_totals, with_group_totals
from starmart.operators.joins import skew_safe_join
from starmart.operators.ordered import running_sum, with_ordered_windows
from starmart.plans.lines import aggregate_by_product, with_profit
from starmart.plans.pareto import with_pareto
from starmart.plans.products.tiers import LABEL_COLUMNS, is_rising_star
from starmart.settings import REPORT_DATE
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_star

DONOR, RECEIVER = "cheap_volume", "rising_star"


def assign_budget_roles(tiered_products: DataFrame) -> DataFrame:
    """Return budget receivers (rising stars) and donors (above-average units, below-average unit price and profit)."""
    units = col("total_units")
    with_averages = with_grand_totals(
        materialize(tiered_products),
        usual_units=avg(units),
        usual_price=ratio(F.sum("total_revenue"), F.sum(units)),
        usual_profit=ratio(F.sum("total_profit"), F.sum(units)),
    )
    is_cheap_volume = (
        (units > col("usual_units"))
        & (ratio("total_revenue", units) < col("usual_price"))
        & (ratio("total_profit", units) < col("usual_profit"))
    )
    role = first_match([(is_rising_star(), RECEIVER), (is_cheap_volume, DONOR)])
    order_profit = ratio("total_profit", "order_count").alias("order_profit")
    return with_averages.select(
        "product_key", *LABEL_COLUMNS, role.alias("role"), order_profit
    ).dropna(subset="role")


def attribute_new_customers(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    after: date,
    until: date,
) -> DataFrame:
    """Attribute customers acquired in the period, and their first-day profit, to the products they bought that day."""
    in_period = (col("order_date") > after) & (col("order_date") <= until)
    first_order_dates = (
        sales.groupBy("customer_key")
        .agg(F.min("order_date").alias("order_date"))
        .filter(in_period)
    )
    first_order_dates = materialize(
        first_order_dates.join(customers.select("customer_key"), "customer_key")
    )
    first_day_lines = skew_safe_join(
        sales.filter(in_period), first_order_dates, ["customer_key", "order_date"]
    )
    first_purchases = materialize(
        with_profit(first_day_lines, products, probe=sales)
        .groupBy("customer_key", "product_key")
        .agg(money_sum("line_profit").alias("profit"))
    )
    return (
        with_group_totals(first_purchases, ["customer_key"], products_bought=count("*"))
        .groupBy("product_key")
        .agg(
            F.sum(1 / col("products_bought")).alias("new_customers"),
            money(coalesce_zero(F.sum("profit"))).alias("entry_profit"),
        )
    )


def reallocate_budget(
    candidates: DataFrame, cost_per_customer: float, response: float, max_cut: float
) -> DataFrame:
    """Reallocate budget across products to maximise expected profit, keeping the total budget fixed.

    Donors lose at most `max_cut` of their budget and receivers are never cut. Within these bounds, the optimum
    equalises marginal returns, so each budget is the product's weight (`pull`) times a shared multiplier (`level`).
    Total spend is piecewise linear in that multiplier, so running sums over the breakpoints solve for it exactly.
    """
    if not (0 < response < 1 and 0 <= max_cut <= 1 and cost_per_customer > 0):
        raise ValueError(
            "need 0 < response < 1, 0 <= max_cut <= 1 and a positive cost_per_customer"
        )
    is_donor = col("role") == DONOR
    budget = col("current_budget")
    weight = col("pull")
    level = col("level")
    cold_start_coef = coalesce_zero("order_profit") / cost_per_customer**response
    products = materialize(
        candidates.withColumn(
            "current_budget", col("new_customers") * cost_per_customer
        )
        .withColumn(
            "earning",
            when(budget > 0, col("entry_profit") / budget**response).otherwise(
                cold_start_coef
            ),
        )
        .withColumn("pull", greatest("earning", lit(0.0)) ** (1 / (1 - response)))
    )
    min_budget = when(is_donor, (1 - max_cut) * budget).otherwise(budget)
    max_budget = when(is_donor, budget)

    # Each budget starts growing at its lower breakpoint; only donors are capped at an upper breakpoint.
    breakpoints = (
        struct(bound.alias("bound"), lit(sign).alias("sign"))
        for bound, sign in ((min_budget, 1), (max_budget, -1))
    )
    breakpoints = (
        products.filter(weight > 0)
        .select("product_key", "pull", inline(array(*breakpoints)))
        .dropna(subset="bound")
    )
    spend_curve = with_ordered_windows(
        breakpoints.withColumn("level", col("bound") / weight),
        ["level", "product_key", desc("sign")],
        slope=running_sum(col("sign") * weight),
        offset=running_sum(col("sign") * col("bound")),
    )
    unspent = products.agg(F.sum(budget - min_budget)).scalar() - (
        col("slope") * level - col("offset")
    )
    candidate_level = level + coalesce_zero(
        when(col("slope") > 0, unspent / col("slope"))
    )
    last_feasible = F.max(
        when(
            unspent >= 0,
            struct(level, "product_key", -col("sign"), candidate_level.alias("to")),
        )
    )
    optimal_level = (
        spend_curve.agg(
            least(last_feasible["to"], F.min(when(unspent < 0, level)))
        ).first()[0]
        or 0.0
    )

    has_receiver = not products.filter(~is_donor & (weight > 0)).isEmpty()
    new_budget = (
        least(greatest(weight * optimal_level, min_budget), max_budget)
        if has_receiver
        else budget
    )
    return products.select(
        *candidates.columns,
        budget,
        (new_budget - budget).alias("budget_change"),
        (col("earning") * (new_budget**response - budget**response)).alias(
            "expected_profit_change"
        ),
    )


def marketing_reallocation(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = REPORT_DATE,
    months: int = 12,
    cost_per_customer: float = 25.0,
    response: float = 0.5,
    max_cut: float = 0.3,
) -> DataFrame:
    """Compute how much acquisition budget to reallocate to rising stars, and the expected change in profit."""
    sales, customers, products = read_star(spark, data_dir)
    totals = aggregate_by_product(
        sales, products, LABEL_COLUMNS, order_count=count_distinct("order_number")
    )
    acquisitions = attribute_new_customers(
        sales, customers, products, month_end(today, -months), today
    )
    candidates = (
        assign_budget_roles(with_pareto(totals))
        .join(acquisitions, "product_key", "left")
        .filter((col("role") == RECEIVER) | col("new_customers").isNotNull())
        .withColumns(
            {name: coalesce_zero(name) for name in ("new_customers", "entry_profit")}
        )
    )
    return reallocate_budget(candidates, cost_per_customer, response, max_cut)
