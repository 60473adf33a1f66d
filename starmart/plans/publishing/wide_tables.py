"""Main pipeline: build all four wide tables from a star schema or from raw CSV extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.concurrency import map_concurrently
from starmart.functions.numbers import money_sum
from starmart.operators.frames import union_all
from starmart.plans.customers.wide_table import build_customer_360
from starmart.plans.ingest.loads import ingest
from starmart.plans.logistics.wide_table import build_country_logistics
from starmart.plans.products.wide_table import build_product_360
from starmart.plans.publishing.display import display_name
from starmart.plans.sales.trends import build_month_trends
from starmart.settings import REPORT_DATE, SLA_DAYS
from starmart.sources.schemas import EXTRACTS, STAR
from starmart.sources.store import Store, quoted
from starmart.sources.tables import read_validated_star, tables_fingerprint

# Maps each wide table to the column summed for its control total.
CONTROL_COLUMNS = {
    "customer_360": "total_profit",
    "product_360": "total_profit",
    "month_trends": "monthly_profit",
    "country_logistics": "total_units",
}


def store_wide_tables(
    store: Store,
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    fingerprint: str,
    today: date = REPORT_DATE,
    sla_days: int = SLA_DAYS,
) -> None:
    """Build and store the wide tables that are missing or stale for these inputs and settings.

    `fingerprint` is any string that changes whenever the source tables do. Each table is committed as
    soon as it is built, so an interrupted run resumes with only the remaining tables.
    """
    build_specs = {
        "customer_360": (
            f"{fingerprint} on {today}",
            lambda: build_customer_360(sales, customers, products, today),
        ),
        "product_360": (fingerprint, lambda: build_product_360(sales, products)),
        "month_trends": (fingerprint, lambda: build_month_trends(sales, products)),
        "country_logistics": (
            f"{fingerprint} in {sla_days}",
            lambda: build_country_logistics(sales, customers, sla_days),
        ),
    }
    map_concurrently(
        store.spark, lambda table: store.ensure(table, *build_specs[table]), build_specs
    )


def register_wide_tables(store: Store, database: str | None = None) -> None:
    """Register a view for each wide table, plus a `<name>_display` view with display names for columns.

    Views are registered in the current session and, if `database` is given, in the catalog for other
    sessions and BI tools. The store tracks the views and repoints them to each new table version.
    """
    prefixes, views = [""], {}
    if database:
        schema = ".".join(map(quoted, database.split(".")))
        store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        prefixes.append(f"{schema}.")
    for name in CONTROL_COLUMNS:
        display_columns = [
            f"{column} AS {quoted(display_name(column))}"
            for column in store.read(name).columns
        ]
        projections = {name: ["*"], f"{name}_display": display_columns}
        views[name] = {
            prefix + view: columns
            for prefix in prefixes
            for view, columns in projections.items()
        }
    store.name_views(views)


def compute_control_totals(store: Store) -> DataFrame:
    """Compute the row count and control total of each wide table from the stored data."""
    return union_all(
        store.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(column).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def star_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return tables_fingerprint(spark, data_dir, *STAR)


def publish_wide_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
    sla_days: int = SLA_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Build and publish all four wide tables in one idempotent run, and return their control totals."""
    star_tables = read_validated_star(spark, data_dir)
    store = Store(spark, out_dir)
    store_wide_tables(
        store, *star_tables, star_fingerprint(spark, data_dir), today, sla_days
    )
    register_wide_tables(store, database)
    return compute_control_totals(store)


def csv_to_wide_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
    sla_days: int = SLA_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Ingest the raw CSV extracts into a typed star schema and publish the four wide tables."""
    store = Store(spark, out_dir)
    star_tables = map_concurrently(
        spark, lambda extract: ingest(store, data_dir, extract, alone=False), EXTRACTS
    )
    store_wide_tables(
        store,
        *star_tables,
        store.fingerprint(table.name for table in STAR),
        today,
        sla_days,
    )
    register_wide_tables(store, database)
    return compute_control_totals(store)
