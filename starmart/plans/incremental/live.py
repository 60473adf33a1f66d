"""Refresh and register all four wide tables as changes arrive and the as-of date advances."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.concurrency import map_concurrently
from starmart.functions.dates import month_end, utc_day_end
from starmart.functions.numbers import money_sum
from starmart.operators.frames import union_all
from starmart.plans.incremental.ledger import read_change_loads, build_ledger_upserts
from starmart.plans.incremental.refresh import (
    CustomerRefresh,
    LogisticsRefresh,
    ProductRefresh,
    RecostedMonthRefresh,
    IncrementalRefresh,
)
from starmart.plans.publishing.wide_tables import (
    CONTROL_COLUMNS,
    register_wide_tables,
    star_fingerprint,
)
from starmart.settings import REPORT_DATE, SLA_DAYS
from starmart.sources.schemas import FEEDS
from starmart.sources.scratch import scratch_scope
from starmart.sources.store import Store, Upsert, Write

STATE_LOG = "live_wide_tables"
_AS_OF = f"{STATE_LOG}_as_of"


@scratch_scope()
def advance_wide_tables(
    store: Store,
    data_dir: str,
    today: date,
    sla_days: int = SLA_DAYS,
    database: str | None = None,
) -> None:
    """Apply all changes published by the end of `today`, in UTC, to the four tables in one commit.

    Age and recency are updated even if there are no new changes. Applied changes cannot be rolled back,
    so `today` must not precede the previous run's as-of date.
    """
    if str(today) < store.marks.get(_AS_OF, ""):
        raise ValueError(
            f"{store.root} already stands at {store.marks[_AS_OF]}, after {today}"
        )
    fingerprint = star_fingerprint(store.spark, data_dir)
    loads = read_change_loads(
        store, STATE_LOG, data_dir, FEEDS, col("published_at") < utc_day_end(today)
    )

    def build_writes(refresh: IncrementalRefresh) -> list[Write]:
        refresh.pin_settings(store)
        input_loads = [loads[FEEDS.index(feed)] for feed in refresh.feeds]
        return refresh.writes(
            store, f"{STATE_LOG}_{refresh.table}_totals", fingerprint, input_loads
        )

    refreshes = [
        CustomerRefresh(today),
        ProductRefresh(),
        RecostedMonthRefresh(),
        LogisticsRefresh(sla_days),
    ]
    writes = [
        write
        for table_writes in map_concurrently(store.spark, build_writes, refreshes)
        for write in table_writes
    ]
    if writes:
        store.commit([*writes, *build_ledger_upserts(loads)], {_AS_OF: str(today)})
    register_wide_tables(store, database)


def compute_control_snapshot(store: Store, as_of: date) -> DataFrame:
    """Compute row counts and control totals for the current state of the four tables."""

    def compute_control_totals(table: str, control_column: str) -> DataFrame:
        df = store.read(table)
        age, recency = (
            name if name in df.columns else lit(None).cast("int")
            for name in ("age", "recency_months")
        )
        return df.agg(
            lit(as_of).alias("as_of"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(control_column).alias("control_total"),
            F.sum(age).alias("age_total"),
            F.sum(recency).alias("recency_total"),
        )

    return union_all(
        compute_control_totals(*item)
        for item in {**CONTROL_COLUMNS, "country_logistics": "late_orders"}.items()
    )


def live_wide_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
    since: date = date(2025, 12, 31),
    sla_days: int = SLA_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Refresh and register all four wide tables, and return the control totals for each as-of date.

    A run backfills every month end from the last as-of date (`since` on the first run), then processes `today`.
    """
    store = Store(spark, out_dir)
    start_date = (
        date.fromisoformat(store.marks[_AS_OF]) if _AS_OF in store.marks else since
    )
    month_ends = [month_end(start_date)]
    while month_ends[-1] < today:
        month_ends.append(month_end(month_ends[-1], 1))
    for as_of in [*month_ends[:-1], today]:
        advance_wide_tables(store, data_dir, as_of, sla_days, database)
        store.commit(
            [Upsert(STATE_LOG, compute_control_snapshot(store, as_of), ["as_of"])]
        )
    return store.read(STATE_LOG)
