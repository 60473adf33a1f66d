"""The logistics wide table. Metrics are based on orders, not lines, so large and small orders have equal weight."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starmart.functions.columns import alias_columns
from starmart.functions.numbers import money_sum, ratio
from starmart.operators.dealt import aggregate_per_key
from starmart.operators.tallies import IncrementalAggregate
from starmart.plans.lines import days_to_ship, with_country
from starmart.settings import SLA_DAYS
from starmart.sources.schemas import CUSTOMERS, SALES
from starmart.sources.store import Store
from starmart.sources.tables import read_tables

ORDER_KEY = ("order_number", "country")


def aggregate_country_orders(
    sales: DataFrame,
    customers: DataFrame,
    probe: DataFrame | None = None,
    **measures: Column
) -> DataFrame:
    """Aggregate lines to one row per order number and customer country, taking the maximum `days_to_ship`.

    Lines with a null order number form one row per country. Unused measures add no cost because
    Spark prunes them. Tasks are sized from `probe`, which defaults to `sales`.
    """

    def aggregate_orders(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*ORDER_KEY).agg(
            F.min("order_date").alias("order_date"),
            F.max(days_to_ship()).alias("days_to_ship"),
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            money_sum("sales_amount").alias("revenue"),
            *alias_columns(measures),
        )

    probe = sales if probe is None else probe
    return aggregate_per_key(
        with_country(sales, customers, probe), "order_number", aggregate_orders, probe
    )


def is_late(sla_days: int) -> Column:
    """Return whether an order breached the SLA; null if its shipping time is unknown."""
    return col("days_to_ship") > sla_days


def country_tally(sla_days: int) -> IncrementalAggregate:
    """Define the wide table's per-country totals as an incremental aggregate that supports retracting orders."""
    return IncrementalAggregate(
        ["country"],
        sums={"total_days": col("days_to_ship"), "total_units": col("units")},
        counts={
            "timed_orders": col("days_to_ship").isNotNull(),
            "late_orders": is_late(sla_days),
            "total_orders": col("order_number").isNotNull(),
        },
    )


def country_logistics_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the wide table from the totals of `country_tally`."""
    return totals.select(
        "country",
        ratio("total_days", "timed_orders").alias("avg_days_to_ship"),
        "late_orders",
        ratio("late_orders", "total_orders").alias("late_shipment_rate"),
        "total_orders",
        "total_units",
        ratio("total_units", "total_orders").alias("avg_units_per_order"),
    )


def build_country_logistics(
    sales: DataFrame, customers: DataFrame, sla_days: int = SLA_DAYS
) -> DataFrame:
    """Compute shipping speed, late rate and volume per country.

    A country's lines with a null order number count as one order for speed and lateness, but not in `total_orders`.
    """
    return country_logistics_from_totals(
        country_tally(sla_days).of(aggregate_country_orders(sales, customers))
    )


def country_logistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sla_days: int = SLA_DAYS
) -> DataFrame:
    """Publish the logistics wide table: shipping speed, late rate and volume per country."""
    logistics = build_country_logistics(
        *read_tables(spark, data_dir, SALES, CUSTOMERS), sla_days
    )
    return Store(spark, out_dir).publish("country_logistics", logistics)


def order_fulfilment(
    spark: SparkSession, data_dir: str, *, sla_days: int = SLA_DAYS
) -> DataFrame:
    """List the orders underlying the logistics table, with their days to ship and a late flag."""
    orders = aggregate_country_orders(*read_tables(spark, data_dir, SALES, CUSTOMERS))
    late_flag = when(is_late(sla_days), 1).otherwise(0)
    return orders.select(
        *ORDER_KEY, "days_to_ship", late_flag.alias("is_late"), "units"
    )
