"""Merge change feeds into the star schema tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.functions.columns import any_of
from starmart.plans.incremental.ledger import ChangeLoad
from starmart.sources.schemas import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    SourceTable,
)
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Append, Replace, Store, Upsert
from starmart.sources.tables import read_tables, tables_fingerprint


@scratch_scope()
def merge_feed(store: Store, data_dir: str, delivery: SourceTable) -> DataFrame:
    """Merge a change feed into its target table and return the result, with each row's `change_id`.

    The table is fully overwritten on the first load and whenever the source table's files have changed.
    Other loads write only the changed keys. Changes with a null key column are quarantined in
    `<table>_change_quarantine` without duplicates.
    """
    table = delivery.target
    store.pin(f"{table.name}_source", "change feed")
    snapshot, feed = read_tables(store.spark, data_dir, table, delivery)
    ledger = f"{table.name}_changes"
    quarantine = f"{table.name}_change_quarantine"
    fingerprint_key = f"{table.name}_snapshot"
    load = ChangeLoad(
        store,
        ledger,
        table,
        snapshot.withColumn("change_id", lit(None).cast("long")),
        feed,
    )
    fingerprint = tables_fingerprint(store.spark, data_dir, table)
    if store.marks.get(fingerprint_key) == fingerprint:
        table_write = Upsert(table.name, load.added, table.key, cleared=load.fresh)
    else:
        table_write = Replace(table.name, load.after)
    null_key_changes = feed.filter(
        any_of(col(name).isNull() for name in table.key)
    ).distinct()
    quarantine_write = Append(
        quarantine,
        store.unseen(quarantine, null_key_changes, ["change_id"]),
        ["change_id"],
    )
    store.commit(
        [table_write, load.record(), quarantine_write], {fingerprint_key: fingerprint}
    )
    return store.read(table.name)


def upsert_fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, shipped, corrected and cancelled order lines into the stored fact table."""
    return merge_feed(Store(spark, out_dir), data_dir, SALES_FEED)


def upsert_dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the customer change feed into the stored customer dimension."""
    return merge_feed(Store(spark, out_dir), data_dir, CUSTOMER_FEED)


def upsert_dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the product change feed into the stored product dimension."""
    return merge_feed(Store(spark, out_dir), data_dir, PRODUCT_FEED)
