"""Streaming jobs that maintain the metrics of the four wide tables as order lines arrive.

The dimensions are static: each line is joined to the dimension rows that the job started with.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.functions.columns import alias_columns
from starmart.functions.dates import calendar_months_between
from starmart.functions.numbers import ratio
from starmart.operators.frames import (
    fits_hash_table,
    estimate_num_partitions,
    union_all,
)
from starmart.plans.customers.wide_table import lifetime_measures
from starmart.plans.lines import apply_cost, product_measures, with_profit
from starmart.plans.logistics.wide_table import (
    ORDER_KEY,
    country_logistics_from_totals,
    aggregate_country_orders,
    country_tally,
)
from starmart.plans.pareto import with_pareto
from starmart.plans.sales.trends import month_trends_from_totals, aggregate_by_month
from starmart.settings import SLA_DAYS
from starmart.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.store import Append, Replace, Store, Upsert, Write
from starmart.sources.tables import read_table, read_tables, stream_table
from starmart.streaming.runner import FILES_PER_BATCH, run_stream

TRENDS_TABLE = "live_month_trends"
TIERS_TABLE = "live_product_tiers"
LOGISTICS_TABLE = "live_country_logistics"
KPIS_TABLE = "live_customer_kpis"


def logistics_writes(
    store: Store, lines: DataFrame, customers: DataFrame, sla_days: int
) -> list[Write]:
    """Build writes that update country totals, retracting each affected order's old values and adding the new ones."""
    order_table = f"{LOGISTICS_TABLE}_orders"
    totals_table = f"{LOGISTICS_TABLE}_totals"
    aggregator = country_tally(sla_days)
    orders = materialize(
        aggregate_country_orders(lines, customers).select(
            *ORDER_KEY, "days_to_ship", "units"
        ),
        store.spark,
    )
    totals = aggregator.of(orders)
    if totals_table in store:
        existing_orders = materialize(
            store.matching(
                order_table, _repartition_orders(orders), ORDER_KEY, sized=True
            )
        )
        by_order = _repartition_orders(orders.unionByName(existing_orders)).groupBy(
            *ORDER_KEY
        )
        orders = materialize(
            by_order.agg(
                F.max("days_to_ship").alias("days_to_ship"),
                F.sum("units").alias("units"),
            )
        )
        totals = aggregator.update(store.read(totals_table), orders, existing_orders)
    return [
        Upsert(order_table, _repartition_orders(orders), ORDER_KEY),
        Replace(totals_table, totals),
        Replace(LOGISTICS_TABLE, country_logistics_from_totals(totals)),
    ]


def _repartition_orders(orders: DataFrame) -> DataFrame:
    """Repartition stored orders as needed to sort or group them, since a file split can be too large for one task."""
    return (
        orders
        if fits_hash_table(orders)
        else orders.repartition(estimate_num_partitions(orders), *ORDER_KEY)
    )


def build_customer_writes(
    store: Store, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> list[Write]:
    """Build writes that merge a batch of lines into the customer KPIs. Each order is counted when first seen."""
    order_table = f"{KPIS_TABLE}_orders"
    order_key = ["order_number", "customer_key"]
    orders = materialize(
        with_profit(lines, products).groupBy(*order_key).agg(*lifetime_measures()),
        store.spark,
    )
    new_orders = orders.select(*order_key).dropna()
    if order_table in store:
        new_orders = materialize(store.unseen(order_table, new_orders, order_key))

    partial_totals = [
        orders.withColumn("total_orders", lit(0)),
        new_orders.withColumn("total_orders", lit(1)),
        store.matching(KPIS_TABLE, orders, ["customer_key"]),
    ]
    by_customer = union_all(partial_totals, pad=True).groupBy("customer_key")
    totals = by_customer.agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_orders", "total_items", "total_revenue", "total_profit")
        ),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
    kpis = totals.join(customers.select("customer_key"), "customer_key").withColumns(
        {
            "lifespan_months": calendar_months_between(
                "first_order_date", "last_order_date"
            ),
            "avg_order_value": ratio("total_revenue", "total_orders"),
        }
    )
    return [
        Append(order_table, new_orders, order_key),
        Upsert(KPIS_TABLE, kpis, ["customer_key"]),
    ]


def stream_monthly_profit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain monthly profit and its growth from a stream of order lines, including late-arriving data."""
    store = Store(spark, out_dir)
    static_sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    monthly_totals = aggregate_by_month(
        stream_table(spark, data_dir, SALES, files_per_batch),
        products,
        probe=static_sales,
    )

    def build_writes(totals: DataFrame) -> list[Write]:
        return [Replace(TRENDS_TABLE, month_trends_from_totals(totals))]

    run_stream(
        monthly_totals,
        store,
        TRENDS_TABLE,
        build_writes,
        output_mode="complete",
        poll_seconds=poll_seconds,
    )
    return store.read(TRENDS_TABLE)


def stream_product_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain product profit and Pareto tiers from a stream of order lines.

    Any sale can shift the tier boundaries, so every batch recomputes all tiers from the product totals.
    """
    store = Store(spark, out_dir)
    products = read_table(spark, data_dir, PRODUCTS)
    product_totals = (
        stream_table(spark, data_dir, SALES, files_per_batch)
        .groupBy("product_key")
        .agg(*alias_columns(product_measures()))
    )

    def build_writes(totals: DataFrame) -> list[Write]:
        product_profit = apply_cost(materialize(totals, spark), products).drop("cost")
        return [
            Replace(
                TIERS_TABLE,
                with_pareto(product_profit).select(
                    *product_profit.columns, "pareto_tier"
                ),
            )
        ]

    run_stream(
        product_totals,
        store,
        TIERS_TABLE,
        build_writes,
        output_mode="complete",
        poll_seconds=poll_seconds,
    )
    return store.read(TIERS_TABLE)


def stream_country_logistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sla_days: int = SLA_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain late-shipment rates per country, counting each order once even if its lines span batches."""
    store = Store(spark, out_dir)
    customers = read_table(spark, data_dir, CUSTOMERS)
    store.pin(f"{LOGISTICS_TABLE}_sla_days", sla_days)
    lines = stream_table(spark, data_dir, SALES, files_per_batch)
    build_writes = partial(
        logistics_writes, store, customers=customers, sla_days=sla_days
    )
    run_stream(lines, store, LOGISTICS_TABLE, build_writes, poll_seconds=poll_seconds)
    return store.read(LOGISTICS_TABLE)


def stream_customer_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the lifetime KPIs used for customer scoring from a stream of order lines."""
    store = Store(spark, out_dir)
    dimensions = read_tables(spark, data_dir, CUSTOMERS, PRODUCTS)
    lines = stream_table(spark, data_dir, SALES, files_per_batch)
    run_stream(
        lines,
        store,
        KPIS_TABLE,
        lambda batch: build_customer_writes(store, batch, *dimensions),
        poll_seconds=poll_seconds,
    )
    return store.read(KPIS_TABLE)
