"""Streaming jobs over the sales change feed: hourly order intake and SLA alerts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    unix_micros,
    when,
)

from starmart.functions.dates import MICROS_PER_HOUR, utc_hour_start
from starmart.functions.numbers import money
from starmart.operators.changes import is_delete, is_insert, get_latest_changes
from starmart.operators.frames import union_all
from starmart.operators.joins import skew_safe_join
from starmart.plans.lines import days_to_ship
from starmart.settings import REPORT_DATE, SLA_DAYS
from starmart.sources.schemas import CUSTOMERS, SALES, SALES_FEED
from starmart.sources.scratch import materialize
from starmart.sources.store import Append, Replace, Store, Upsert, Write
from starmart.sources.tables import read_table, stream_table
from starmart.streaming.runner import FILES_PER_BATCH, run_stream

HOURLY_SALES_TABLE = "live_hourly_sales"
ALERTS_TABLE = "live_sla_alerts"
# State table for the alerts: lines that shipped late and all unshipped lines.
MONITORED_LINES_TABLE = f"{ALERTS_TABLE}_lines"


def hourly_writes(
    store: Store, changes: DataFrame, late_after_hours: int
) -> list[Write]:
    """Build writes that add a batch's inserts to the hourly totals, deduplicating changes and orders across batches.

    Lateness is measured from `changed_at` to `published_at`, independent of processing time.
    """
    change_table = f"{HOURLY_SALES_TABLE}_changes"
    order_table = f"{HOURLY_SALES_TABLE}_orders"
    order_key = ["hour_start", "order_number"]
    is_on_time = (
        unix_micros("published_at") - unix_micros("changed_at")
        <= late_after_hours * MICROS_PER_HOUR
    )
    inserts = changes.filter(is_insert()).select(
        "change_id",
        utc_hour_start("changed_at").alias("hour_start"),
        when(is_on_time, col("order_number")).alias("order_number"),
        is_on_time.cast("int").alias("line_count"),
        (~is_on_time).cast("int").alias("late_lines"),
        when(is_on_time, col("quantity")).alias("units"),
        when(is_on_time, money("sales_amount")).alias("revenue"),
    )
    inserts = materialize(inserts.distinct(), store.spark)
    orders = inserts.select(*order_key).dropna().distinct()
    if HOURLY_SALES_TABLE in store:
        inserts = materialize(store.unseen(change_table, inserts, ["change_id"]))
        orders = materialize(store.unseen(order_table, orders, order_key))

    partial_totals = [
        inserts.withColumn("orders", lit(0)),
        orders.withColumn("orders", lit(1)),
        store.matching(HOURLY_SALES_TABLE, inserts, ["hour_start"]),
    ]
    sums = (
        F.sum(name).alias(name)
        for name in ("line_count", "late_lines", "orders", "units", "revenue")
    )
    return [
        Append(change_table, inserts.select("change_id"), ["change_id"]),
        Append(order_table, orders, order_key),
        Upsert(
            HOURLY_SALES_TABLE,
            union_all(partial_totals, pad=True).groupBy("hour_start").agg(*sums),
            ["hour_start"],
        ),
    ]


def build_sla_alerts(
    monitored_lines: DataFrame, today: date, sla_days: int
) -> DataFrame:
    """Return one alert per order and country with a line that shipped, or is still unshipped, after `sla_days`."""
    days = datediff(coalesce("shipping_date", lit(today)), "order_date")
    status = when(bool_or(col("shipping_date").isNull()), "overdue").otherwise(
        "shipped_late"
    )
    return (
        monitored_lines.filter(days > sla_days)
        .groupBy("order_number", "country")
        .agg(
            count("*").alias("breaching_lines"),
            F.max(days).alias("max_days"),
            status.alias("status"),
        )
    )


def alert_writes(
    store: Store, lines: DataFrame, customers: DataFrame, today: date, sla_days: int
) -> list[Write]:
    """Build writes that create, update or clear order alerts. `lines` holds the latest change per updated line."""
    lines = materialize(lines, store.spark)
    monitored_lines = lines.filter(
        ~is_delete() & (col("shipping_date").isNull() | (days_to_ship() > sla_days))
    )
    monitored_lines = skew_safe_join(
        monitored_lines,
        customers.select("customer_key", "country"),
        "customer_key",
        "left",
    )
    monitored_lines = monitored_lines.select(
        *SALES.key, "country", "order_date", "shipping_date"
    )
    cleared_keys = None
    if MONITORED_LINES_TABLE in store:
        existing_lines = materialize(
            store.matching(MONITORED_LINES_TABLE, lines, ["order_number"])
        )
        monitored_lines = monitored_lines.unionByName(
            existing_lines.join(lines, list(SALES.key), "left_anti")
        )
        cleared_keys = existing_lines.select("order_number").distinct()
    return [
        Upsert(MONITORED_LINES_TABLE, monitored_lines, ["order_number"], cleared_keys),
        Upsert(
            ALERTS_TABLE,
            build_sla_alerts(monitored_lines, today, sla_days),
            ["order_number"],
            cleared_keys,
        ),
    ]


def recompute_alerts_as_of(store: Store, today: date, sla_days: int) -> None:
    """Recompute stored alerts when `today` changes, since unshipped lines become overdue without a change event."""
    mark = f"{ALERTS_TABLE}_today"
    if store.marks.setdefault(mark, str(today)) != str(today):
        store.commit(
            [
                Replace(
                    ALERTS_TABLE,
                    build_sla_alerts(
                        store.read(MONITORED_LINES_TABLE), today, sla_days
                    ),
                )
            ],
            {mark: str(today)},
        )


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate order intake per UTC hour, dropping duplicate events and counting late ones separately."""
    store = Store(spark, out_dir)
    store.pin(f"{HOURLY_SALES_TABLE}_late_after_hours", late_after_hours)
    feed = stream_table(spark, data_dir, SALES_FEED, files_per_batch)
    build_writes = partial(hourly_writes, store, late_after_hours=late_after_hours)
    run_stream(feed, store, HOURLY_SALES_TABLE, build_writes, poll_seconds=poll_seconds)
    return store.read(HOURLY_SALES_TABLE)


def stream_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
    sla_days: int = SLA_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain alerts for orders that shipped late or are overdue, clearing them when an order is corrected."""
    store = Store(spark, out_dir)
    customers = read_table(spark, data_dir, CUSTOMERS)
    store.pin(f"{ALERTS_TABLE}_sla_days", sla_days)
    recompute_alerts_as_of(store, today, sla_days)
    feed = stream_table(spark, data_dir, SALES_FEED, files_per_batch)
    feed = feed.select(
        *SALES.key,
        "changed_at",
        "change_id",
        "op",
        "customer_key",
        "order_date",
        "shipping_date",
    )
    lines = get_latest_changes(feed, SALES.key)
    build_writes = partial(
        alert_writes, store, customers=customers, today=today, sla_days=sla_days
    )
    run_stream(
        lines,
        store,
        ALERTS_TABLE,
        build_writes,
        output_mode="update",
        poll_seconds=poll_seconds,
    )
    return store.read(ALERTS_TABLE)
