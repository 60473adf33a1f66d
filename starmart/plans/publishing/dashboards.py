"""Dashboard extracts for the product hub and the operations and customer hub.

Each chart gets its own small precomputed table with display names for columns, so dashboards need no
joins or aggregations. The extracts derive from the same stored wide tables, which keeps them consistent.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.concurrency import run_concurrently, map_concurrently
from starmart.operators.frames import union_all
from starmart.plans.customers.personas import summarize_personas
from starmart.plans.customers.value import rank_within_countries, aggregate_customers
from starmart.plans.lines import aggregate_by_product
from starmart.plans.logistics.service_level import find_sla_breaches
from starmart.plans.pareto import with_pareto
from starmart.plans.products.economics import (
    compare_categories,
    correlate_margin_and_roi,
)
from starmart.plans.products.tiers import (
    LABEL_COLUMNS,
    list_long_tail,
    list_rising_stars,
    list_top_tier,
    shipping_measures,
    summarize_tiers,
)
from starmart.plans.publishing.display import with_display_names
from starmart.plans.publishing.wide_tables import star_fingerprint, store_wide_tables
from starmart.settings import REPORT_DATE, SLA_DAYS
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_validated_star

Extracts = dict[str, Callable[[], DataFrame]]


def build_product_hub(store: Store, tiered_products: DataFrame) -> Extracts:
    """Return the product hub's extract builders.

    `tiered_products` must include `last_order_date` and the `shipping_measures` columns.
    """
    products = store.read("product_360")
    return {
        "products": lambda: products,
        "pareto_tiers": lambda: summarize_tiers(products),
        "categories": lambda: compare_categories(products),
        "efficiency_fit": lambda: correlate_margin_and_roi(products),
        "rising_stars": lambda: list_rising_stars(products),
        "top_tier_watchlist": lambda: list_top_tier(tiered_products),
        "long_tail": lambda: list_long_tail(tiered_products),
    }


def build_operations_hub(store: Store, sla_days: int) -> Extracts:
    customers = store.read("customer_360")
    logistics = store.read("country_logistics")
    return {
        "customers": lambda: customers,
        "personas": lambda: summarize_personas(customers),
        "score_grid": lambda: aggregate_customers(
            customers, "r_score", "f_score", "m_score"
        ),
        "demographics": lambda: aggregate_customers(
            customers, "country", "age_group", "customer_persona"
        ),
        "leaderboard": lambda: rank_within_countries(customers),
        "trends": lambda: store.read("month_trends"),
        "logistics": lambda: logistics,
        "sla_breaches": lambda: find_sla_breaches(logistics, sla_days),
    }


@scratch_scope()
def dashboard_hub_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Publish the extracts for both dashboards in one commit and return their row counts and columns."""
    sales, customers, products = read_validated_star(spark, data_dir)
    store = Store(spark, out_dir)
    fingerprint = star_fingerprint(spark, data_dir)
    measures = {"last_order_date": F.max("order_date"), **shipping_measures(sla_days)}
    _, tiered_products = run_concurrently(
        spark,
        lambda: store_wide_tables(
            store, sales, customers, products, fingerprint, today, sla_days
        ),
        lambda: with_pareto(
            aggregate_by_product(sales, products, LABEL_COLUMNS, **measures)
        ),
    )

    hubs = {
        "product_hub": build_product_hub(store, tiered_products),
        "operations_hub": build_operations_hub(store, sla_days),
    }
    extracts = {
        f"{hub}_{name}": (hub, builder)
        for hub, builders in hubs.items()
        for name, builder in builders.items()
    }
    store.commit(
        map_concurrently(
            spark,
            lambda table: Replace(table, with_display_names(extracts[table][1]())),
            extracts,
        )
    )
    return union_all(
        _describe_extract(store, hub, table) for table, (hub, _) in extracts.items()
    )


def _describe_extract(store: Store, hub: str, table: str) -> DataFrame:
    df = store.read(table)
    return df.agg(
        lit(hub).alias("hub"),
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        lit(", ".join(df.columns)).alias("captions"),
    )
