"""Persona segment analysis: size, purchase mix and customer migration between personas."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping,
    lead,
    lit,
    when,
)

from starmart.concurrency import run_concurrently
from starmart.functions.columns import alias_columns
from starmart.functions.dates import month_end
from starmart.functions.numbers import money_sum, percent, ratio
from starmart.plans.customers.value import aggregate_customers
from starmart.plans.customers.wide_table import (
    SCORES,
    compute_customer_totals,
    score_customers,
)
from starmart.plans.lines import join_lines, with_profit
from starmart.plans.products.wide_table import tier_products
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_star

SNAPSHOT_TABLE = "persona_snapshots"
PRE_ACQUISITION_PERSONA = "None"


def summarize_personas(scored_customers: DataFrame) -> DataFrame:
    """Aggregate scored customers into customer count, orders, revenue and profit share per persona."""
    personas = aggregate_customers(scored_customers, "customer_persona")
    global_window = Window.partitionBy()
    return personas.withColumn(
        "profit_share_pct", percent("profit", F.sum("profit").over(global_window))
    )


def compute_snapshot_totals(
    sales: DataFrame, customers: DataFrame, products: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return each known customer's order count, profit and last order date as of each `snapshot_date` in `dates`.

    All snapshots are computed in a single pass. Each line is assigned to the earliest snapshot that
    includes it, and each order to the snapshot of its earliest line. Running totals are then computed
    per customer, over at most one row per snapshot date.
    """
    dates = sorted(set(dates))
    period = coalesce(
        *(when(col("order_date") <= day, index) for index, day in enumerate(dates))
    )
    lines = with_profit(
        sales.filter(col("order_date") <= dates[-1]), products
    ).withColumn("period", period)
    is_order_grain = grouping("period") == 1
    subtotals = lines.groupingSets(
        [["customer_key", "order_number"], ["customer_key", "period"]],
        "customer_key",
        "order_number",
        "period",
    ).agg(
        F.min("period").alias("booked_to"),
        when(~is_order_grain, money_sum("line_profit")).alias("profit"),
        F.max("order_date").alias("latest"),
        is_order_grain.alias("of_order"),
    )
    period_totals = subtotals.groupBy("customer_key", "booked_to").agg(
        count("order_number").alias("orders"),
        money_sum("profit").alias("profit"),
        F.max(when(~col("of_order"), col("latest"))).alias("latest"),
    )

    customer_window = Window.partitionBy("customer_key").orderBy("booked_to")
    periods_covered = lead("booked_to", default=len(dates)).over(customer_window) - col(
        "booked_to"
    )
    running_totals = period_totals.select(
        "customer_key",
        F.sum("orders").over(customer_window).alias("total_orders"),
        F.sum("profit").over(customer_window).alias("total_profit"),
        F.max("latest").over(customer_window).alias("last_order_date"),
        F.slice(lit(dates), col("booked_to") + 1, periods_covered).alias(
            "snapshot_date"
        ),
    )
    known_customer_totals = running_totals.join(
        customers.select("customer_key"), "customer_key"
    )
    return known_customer_totals.withColumn("snapshot_date", explode("snapshot_date"))


def score_personas_as_of(
    sales: DataFrame, customers: DataFrame, products: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return each customer's scores and persona as of each date, scoring every snapshot independently."""
    scored = score_customers(
        compute_snapshot_totals(sales, customers, products, dates), ["snapshot_date"]
    )
    return scored.select(
        "snapshot_date", "customer_key", "total_profit", *SCORES, "customer_persona"
    )


def count_persona_transitions(
    snapshots: DataFrame, earlier: date, later: date
) -> DataFrame:
    """Count the customers in each persona-to-persona transition between two snapshots."""

    def persona_as_of(snapshot_date: date) -> Column:
        return F.max(
            when(col("snapshot_date") == snapshot_date, col("customer_persona"))
        )

    persona_cols = {
        "from_persona": persona_as_of(earlier),
        "to_persona": persona_as_of(later),
    }
    customers = snapshots.groupBy("customer_key").agg(*alias_columns(persona_cols))
    transitions = (
        customers.fillna(PRE_ACQUISITION_PERSONA)
        .groupBy(*persona_cols)
        .agg(count("*").alias("customers"))
    )
    from_persona_total = F.sum("customers").over(Window.partitionBy("from_persona"))
    return transitions.withColumn(
        "transition_rate", ratio("customers", from_persona_total)
    )


def aggregate_by_persona_and_tier(
    sales: DataFrame, personas: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Aggregate sales by customer persona and product Pareto tier.

    `personas` has one row per customer and `tiers` one per product with its `cost`; both should be materialized.
    """
    lines = with_profit(sales, tiers, "pareto_tier")
    lines = join_lines(
        lines,
        personas.select("customer_key", "customer_persona"),
        "customer_key",
        probe=sales,
    )
    tier_mix = lines.groupBy("customer_persona", "pareto_tier").agg(
        count_distinct("customer_key").alias("customers"),
        count_distinct("order_number").alias("orders"),
        money_sum("sales_amount").alias("revenue"),
        money_sum("line_profit").alias("profit"),
    )
    persona_revenue = F.sum("revenue").over(Window.partitionBy("customer_persona"))
    return tier_mix.withColumn(
        "persona_revenue_pct", percent("revenue", persona_revenue)
    )


def persona_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, orders, revenue and profit for each marketing persona."""
    return summarize_personas(
        score_customers(compute_customer_totals(*read_star(spark, data_dir)))
    )


def persona_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier: date = date(2024, 12, 31),
    later: date = date(2025, 12, 31),
) -> DataFrame:
    """Count customer transitions between personas from one date to another."""
    return count_persona_transitions(
        score_personas_as_of(*read_star(spark, data_dir), [earlier, later]),
        earlier,
        later,
    )


def persona_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each persona's purchases by Pareto tier."""
    sales, customers, products = read_star(spark, data_dir)
    totals = compute_customer_totals(sales, customers, products)
    personas, tiers = run_concurrently(
        spark,
        lambda: materialize(
            score_customers(totals).select("customer_key", "customer_persona")
        ),
        lambda: materialize(tier_products(sales, products, "cost")),
    )
    return aggregate_by_persona_and_tier(sales, personas, tiers)


@scratch_scope()
def backfill_persona_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 12, 1),
    months_per_commit: int = 6,
    rebuild: bool = False,
) -> DataFrame:
    """Backfill month-end snapshots of customer scores and personas, and return totals per snapshot and persona.

    Each snapshot is a partition of `persona_snapshots`. Existing partitions are skipped unless `rebuild`
    is set, so resuming an interrupted backfill recomputes at most `months_per_commit` snapshots.
    """
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    if num_months < 1:
        raise ValueError("last_month lies before first_month")
    dates = [month_end(first_month, offset) for offset in range(num_months)]
    store = Store(spark, out_dir)
    pending_dates = [
        day for day in dates if rebuild or not store.has_partition(SNAPSHOT_TABLE, day)
    ]
    if pending_dates:
        snapshots = score_personas_as_of(*read_star(spark, data_dir), pending_dates)
        for start in range(0, len(pending_dates), months_per_commit):
            batch_dates = pending_dates[start : start + months_per_commit]
            batch_df = snapshots.filter(col("snapshot_date").isin(batch_dates))
            store.commit(
                [Replace(SNAPSHOT_TABLE, batch_df, "snapshot_date", batch_dates)]
            )
    return (
        store.read(SNAPSHOT_TABLE)
        .filter(col("snapshot_date").isin(dates))
        .groupBy("snapshot_date", "customer_persona")
        .agg(count("*").alias("customers"), money_sum("total_profit").alias("profit"))
    )
