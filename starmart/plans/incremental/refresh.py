"""Incrementally refresh the stored wide tables from change feeds, with the same result as a full rebuild.

Each wide table is derived from a stored table of intermediate totals. A load updates only the affected
totals; the fact table is scanned for the relevant lines but is not fully re-aggregated. Ranks and shares
depend on all rows, so they are recomputed from the totals. A load with no new changes does not read the
fact table. If the star schema's files have changed, the totals are rebuilt from the merged tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.concurrency import run_concurrently
from starmart.functions.columns import alias_columns
from starmart.functions.dates import month_start
from starmart.functions.numbers import money, money_sum, coalesce_zero
from starmart.operators.frames import union_all
from starmart.operators.joins import skew_safe_join
from starmart.operators.keysets import KeySet
from starmart.operators.tallies import IncrementalAggregate
from starmart.plans.customers.wide_table import (
    customer_360_from_totals,
    aggregate_by_customer,
)
from starmart.plans.incremental.ledger import (
    ChangeLoad,
    read_change_loads,
    build_ledger_upserts,
)
from starmart.plans.lines import (
    apply_cost,
    filter_dated_lines,
    line_cost,
    product_measures,
    with_profit,
)
from starmart.plans.logistics.wide_table import (
    country_logistics_from_totals,
    aggregate_country_orders,
    country_tally,
)
from starmart.plans.products.wide_table import ATTRIBUTES, product_360_from_totals
from starmart.plans.sales.trends import (
    compute_monthly_profit_at_cost,
    month_trends_from_totals,
    priced_measures,
)
from starmart.settings import REPORT_DATE, SLA_DAYS
from starmart.sources.schemas import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    PRODUCTS,
    SALES_FEED,
    SourceTable,
    Table,
)
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Replace, Store, Write
from starmart.sources.tables import read_table, read_tables, tables_fingerprint


class IncrementalRefresh(ABC):
    """Base class for refreshing a wide table from its `feeds`. Variadic methods take one argument per feed, in order."""

    table: ClassVar[str]
    feeds: ClassVar[Sequence[SourceTable]]
    # Star schema tables that are read without applying their change feeds.
    static_tables: ClassVar[Sequence[Table]] = ()
    # Columns of the initial version that are stored in `<table>_baseline` for comparison.
    baseline_columns: ClassVar[Sequence[str]]

    @abstractmethod
    def totals(self, *tables: DataFrame) -> DataFrame:
        """Compute the totals from a full snapshot."""

    @abstractmethod
    def adjust(self, totals: DataFrame, *loads: ChangeLoad) -> DataFrame:
        """Update the totals incrementally with the changes in `loads`."""

    @abstractmethod
    def finish(self, totals: DataFrame, *tables: DataFrame) -> DataFrame:
        """Build the wide table from the totals."""

    def further_writes(self, *loads: ChangeLoad) -> list[Write]:
        return []

    def pin_settings(self, store: Store) -> None:
        """Fail if the stored totals were computed with different settings."""

    def finished_as(self) -> str:
        """Return a string identifying the settings that affect only the `finish` step."""
        return ""

    def writes(
        self,
        store: Store,
        totals_table: str,
        fingerprint: str,
        loads: Sequence[ChangeLoad],
    ) -> list[Write]:
        """Return the writes needed to apply the loads, if any. `fingerprint` identifies their source snapshots."""
        build_signature = f"{totals_table} {self.finished_as()}"
        if store.built_from(totals_table) != fingerprint:
            totals = materialize(self.totals(*(load.after for load in loads)))
        elif any(load.has_news for load in loads):
            totals = materialize(self.adjust(store.read(totals_table), *loads))
        elif store.built_from(self.table) != build_signature:
            totals = store.read(totals_table)
        else:
            return []
        return [
            Replace(totals_table, totals, built_from=fingerprint),
            Replace(
                self.table,
                self.finish(totals, *(load.after for load in loads)),
                built_from=build_signature,
            ),
        ]

    def run(self, store: Store, data_dir: str) -> tuple[DataFrame, DataFrame]:
        """Apply the feeds in `data_dir` in a single commit, and return the baseline and the refreshed table."""
        self.pin_settings(store)
        fingerprint = tables_fingerprint(
            store.spark,
            data_dir,
            *(feed.target for feed in self.feeds),
            *self.static_tables,
        )
        with scratch_scope():
            baseline_writes, loads = run_concurrently(
                store.spark,
                lambda: self._start(store, data_dir, fingerprint),
                lambda: read_change_loads(store, self.table, data_dir, self.feeds),
            )
            if writes := self.writes(store, f"{self.table}_totals", fingerprint, loads):
                store.commit(
                    [
                        *baseline_writes,
                        *writes,
                        *self.further_writes(*loads),
                        *build_ledger_upserts(loads),
                    ]
                )
        store.bind_views([self.table])
        return store.read(f"{self.table}_baseline"), store.read(self.table)

    def _start(self, store: Store, data_dir: str, fingerprint: str) -> list[Write]:
        """Bootstrap from the snapshot on the first run. If the snapshot has since changed, return a baseline write."""
        if store.built_from(f"{self.table}_baseline") == fingerprint:
            return []
        snapshots = read_tables(
            store.spark, data_dir, *(feed.target for feed in self.feeds)
        )
        totals = materialize(self.totals(*snapshots))
        table = self.finish(totals, *snapshots)
        baseline = Replace(
            f"{self.table}_baseline",
            table.select(*self.baseline_columns),
            built_from=fingerprint,
        )
        if f"{self.table}_totals" in store:
            return [baseline]
        store.commit(
            [
                baseline,
                Replace(f"{self.table}_totals", totals, built_from=fingerprint),
                Replace(self.table, table),
            ]
        )
        return []


@dataclass
class CustomerRefresh(IncrementalRefresh):
    """Refresh `customer_360` by re-aggregating affected customers, since min and max dates cannot be retracted.

    Customers affected only by a cost change just have the profit delta applied.
    The totals include unmatched customer keys in case their dimension rows arrive late.
    """

    today: date = REPORT_DATE

    table = "customer_360"
    feeds = (SALES_FEED, CUSTOMER_FEED, PRODUCT_FEED)
    baseline_columns = ("customer_key", "customer_persona", "rfm_code", "total_profit")

    def totals(
        self, sales: DataFrame, customers: DataFrame, products: DataFrame
    ) -> DataFrame:
        return aggregate_by_customer(sales.dropna(subset="customer_key"), products)

    def adjust(
        self,
        totals: DataFrame,
        sales: ChangeLoad,
        customers: ChangeLoad,
        products: ChangeLoad,
    ) -> DataFrame:
        cost_deltas = self._cost_rises(products)
        lines_to_recompute = sales.earlier_rows_of(
            cost_deltas.filter(col("rise").isNull()).select("product_key")
        )
        customer_keys = union_all(
            lines.select("customer_key")
            for lines in (sales.added, sales.removed, lines_to_recompute)
        )
        customer_keys = materialize(customer_keys.dropna().distinct())
        if customer_keys.isEmpty():
            return self._recost(totals, sales, cost_deltas.dropna())
        affected_keys = KeySet(customer_keys)
        affected_lines, _ = affected_keys.split(
            sales.after.dropna(subset="customer_key")
        )
        _, unaffected_totals = affected_keys.split(totals)
        recomputed_totals = aggregate_by_customer(
            affected_lines, products.after, probe=sales.versions
        )
        return self._recost(unaffected_totals, sales, cost_deltas.dropna()).unionByName(
            recomputed_totals
        )

    def finish(
        self,
        totals: DataFrame,
        sales: DataFrame,
        customers: DataFrame,
        products: DataFrame,
    ) -> DataFrame:
        return customer_360_from_totals(totals, customers, self.today)

    def finished_as(self) -> str:
        return f"on {self.today}"

    @staticmethod
    def _cost_rises(products: ChangeLoad) -> DataFrame:
        """Return the delta of each changed cost as `rise`; null if the product or its cost is added or removed."""
        old = products.removed.groupBy("product_key").agg(
            count("*").alias("rows"), F.max("cost").alias("old")
        )
        new = products.added.select("product_key", "cost", lit(True).alias("stays"))
        difference = when(col("cost").eqNullSafe(col("old")), 0).otherwise(
            col("cost") - col("old")
        )
        delta = when((col("rows") == 1) & col("stays"), difference).alias("rise")
        cost_deltas = old.join(new, "product_key", "full").select("product_key", delta)
        return materialize(cost_deltas.filter(~col("rise").eqNullSafe(0)))

    @staticmethod
    def _recost(
        totals: DataFrame, sales: ChangeLoad, cost_deltas: DataFrame
    ) -> DataFrame:
        """Apply cost deltas to the total profit of customers whose order lines are unchanged."""
        if cost_deltas.isEmpty():
            return totals
        lines, _ = KeySet(cost_deltas.select("product_key")).split(
            sales.before.dropna(subset=["sales_amount", "quantity"])
        )
        by_customer = skew_safe_join(
            lines, cost_deltas, "product_key", probe=sales.snapshot
        ).groupBy("customer_key")
        extra_costs = by_customer.agg(money_sum(line_cost("rise")).alias("extra_cost"))
        profit = money(col("total_profit") - coalesce_zero("extra_cost"))
        return (
            totals.join(extra_costs, "customer_key", "left")
            .withColumn("total_profit", profit)
            .drop("extra_cost")
        )


class ProductRefresh(IncrementalRefresh):
    """Refresh `product_360`. The totals store units, not cost, so a cost change needs no rescan of order lines."""

    table = "product_360"
    feeds = (SALES_FEED, PRODUCT_FEED)
    baseline_columns = ("product_key", "total_profit", "pareto_tier")

    def totals(self, sales: DataFrame, products: DataFrame) -> DataFrame:
        return self._tally().of(self._per_line_key(sales))

    def adjust(
        self, totals: DataFrame, sales: ChangeLoad, products: ChangeLoad
    ) -> DataFrame:
        return self._tally().update(
            totals, self._per_line_key(sales.added), self._per_line_key(sales.removed)
        )

    def finish(
        self, totals: DataFrame, sales: DataFrame, products: DataFrame
    ) -> DataFrame:
        totals = totals.select(
            "product_key", "order_count", "total_units", "total_revenue"
        )
        return product_360_from_totals(apply_cost(totals, products, ATTRIBUTES))

    def further_writes(self, sales: ChangeLoad, products: ChangeLoad) -> list[Write]:
        return [Replace(f"{self.table}_{PRODUCTS.name}", products.after)]

    @staticmethod
    def _per_line_key(lines: DataFrame) -> DataFrame:
        """Aggregate by product and order, the grain at which changes replace lines, so row counts give order counts."""
        # Repartition first: few lines share a key, so map-side aggregation would only widen the shuffled rows.
        key = ("product_key", "order_number")
        return (
            lines.repartition(*key)
            .groupBy(*key)
            .agg(*alias_columns(product_measures()))
        )

    @staticmethod
    def _tally() -> IncrementalAggregate:
        sums = {name: col(name) for name in ("total_units", "total_revenue")}
        return IncrementalAggregate(
            ["product_key"], sums, {"order_count": col("order_number").isNotNull()}
        )


@dataclass
class MonthRefresh(IncrementalRefresh):
    """Refresh `month_trends`, updating profit only for months with added or removed order lines."""

    products: DataFrame

    table = "month_trends"
    feeds = (SALES_FEED,)
    static_tables = (PRODUCTS,)
    baseline_columns = ("month_start", "monthly_profit")

    def totals(self, sales: DataFrame) -> DataFrame:
        return self._tally().of(self._booked(sales))

    def adjust(self, totals: DataFrame, sales: ChangeLoad) -> DataFrame:
        return self._tally().update(
            totals,
            self._booked(sales.added),
            self._booked(sales.removed, sales.snapshot),
        )

    def finish(self, totals: DataFrame, sales: DataFrame) -> DataFrame:
        return month_trends_from_totals(totals)

    def _booked(self, lines: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        lines_with_profit = with_profit(
            filter_dated_lines(lines), self.products, probe=probe
        )
        return lines_with_profit.withColumn("month_start", month_start("order_date"))

    @staticmethod
    def _tally() -> IncrementalAggregate:
        return IncrementalAggregate(
            ["month_start"], {"monthly_profit": money("line_profit")}
        )


class RecostedMonthRefresh(IncrementalRefresh):
    """Refresh `month_trends` from sales and product changes. The totals store units, not cost, per product and month."""

    table = "month_trends"
    feeds = (SALES_FEED, PRODUCT_FEED)
    baseline_columns = MonthRefresh.baseline_columns

    def totals(self, sales: DataFrame, products: DataFrame) -> DataFrame:
        return self._tally().of(self._by_month(sales))

    def adjust(
        self, totals: DataFrame, sales: ChangeLoad, products: ChangeLoad
    ) -> DataFrame:
        aggregate = self._tally()
        added = self._by_month(sales.added)
        removed = self._by_month(sales.removed)
        affected, unaffected = KeySet(
            union_all([added, removed]).select(*aggregate.group_by)
        ).split(totals)
        return unaffected.unionByName(aggregate.update(affected, added, removed))

    def finish(
        self, totals: DataFrame, sales: DataFrame, products: DataFrame
    ) -> DataFrame:
        return month_trends_from_totals(
            compute_monthly_profit_at_cost(totals, products)
        )

    @staticmethod
    def _by_month(lines: DataFrame) -> DataFrame:
        return filter_dated_lines(lines).withColumn(
            "month_start", month_start("order_date")
        )

    @staticmethod
    def _tally() -> IncrementalAggregate:
        return IncrementalAggregate(["product_key", "month_start"], priced_measures())


@dataclass
class LogisticsRefresh(IncrementalRefresh):
    """Refresh `country_logistics` by retracting and re-adding orders whose lines or customer country changed."""

    sla_days: int = SLA_DAYS

    table = "country_logistics"
    feeds = (SALES_FEED, CUSTOMER_FEED)
    baseline_columns = ("country", "late_shipment_rate")

    def pin_settings(self, store: Store) -> None:
        store.pin(f"{self.table}_sla_days", self.sla_days)

    def totals(self, sales: DataFrame, customers: DataFrame) -> DataFrame:
        return country_tally(self.sla_days).of(
            aggregate_country_orders(sales, customers)
        )

    def adjust(
        self, totals: DataFrame, sales: ChangeLoad, customers: ChangeLoad
    ) -> DataFrame:
        reassigned_lines = sales.earlier_rows_of(customers.keys_changed_in("country"))
        affected_orders = materialize(
            union_all(
                lines.select("order_number")
                for lines in (sales.fresh, reassigned_lines)
            ).distinct()
        )
        lines = materialize(sales.earlier_rows_of(affected_orders, null_safe=True))
        updated_orders = aggregate_country_orders(
            sales.apply_to(lines), customers.after, probe=lines.unionByName(sales.added)
        )
        return country_tally(self.sla_days).update(
            totals, updated_orders, aggregate_country_orders(lines, customers.before)
        )

    def finish(
        self, totals: DataFrame, sales: DataFrame, customers: DataFrame
    ) -> DataFrame:
        return country_logistics_from_totals(totals)


def _compare_versions(
    old: DataFrame, new: DataFrame, key: str, **columns: str
) -> DataFrame:
    """Full outer join two versions on `key`, returning the `old_` and `new_` values of the given columns."""
    old, new = (
        df.select(
            key,
            *alias_columns(
                {f"{prefix}_{name}": column for name, column in columns.items()}
            ),
        )
        for prefix, df in (("old", old), ("new", new))
    )
    return old.join(new, key, "full").select(
        key, *(f"{prefix}_{name}" for name in columns for prefix in ("old", "new"))
    )


def refresh_customer_360(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Refresh the stored customer table and return the customers whose persona differs from the baseline."""
    versions = CustomerRefresh(today).run(Store(spark, out_dir), data_dir)
    comparison = _compare_versions(
        *versions,
        "customer_key",
        persona="customer_persona",
        rfm_code="rfm_code",
        profit="total_profit",
    )
    return comparison.filter(~col("old_persona").eqNullSafe(col("new_persona")))


def refresh_product_360(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored product table and compare each product's profit and tier with the baseline."""
    versions = ProductRefresh().run(Store(spark, out_dir), data_dir)
    comparison = _compare_versions(
        *versions, "product_key", profit="total_profit", tier="pareto_tier"
    )
    return comparison.withColumn(
        "tier_changed", ~col("old_tier").eqNullSafe(col("new_tier"))
    )


def refresh_month_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly trends and flag the months that are new or restated."""
    old, new = MonthRefresh(read_table(spark, data_dir, PRODUCTS)).run(
        Store(spark, out_dir), data_dir
    )
    old = old.select(
        "month_start",
        col("monthly_profit").alias("old_profit"),
        lit(True).alias("existed"),
    )
    is_restated = col("existed").isNull() | ~col("old_profit").eqNullSafe(
        col("monthly_profit")
    )
    return (
        new.join(old, "month_start", "left")
        .withColumn("restated", is_restated)
        .drop("existed")
    )


def refresh_country_logistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Refresh the stored logistics table and return it with each country's baseline late shipment rate."""
    old, new = LogisticsRefresh(sla_days).run(Store(spark, out_dir), data_dir)
    return new.join(
        old.withColumnRenamed("late_shipment_rate", "old_late_rate"), "country", "left"
    )
