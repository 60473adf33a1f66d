"""Dimension history and point-in-time lookups.

A feed may be heavily skewed towards one key, so windows are computed per timeline slice rather than per key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from starmart.functions.numbers import money
from starmart.operators.changes import is_delete, is_insert
from starmart.operators.frames import union_all
from starmart.operators.groups import latest_per_key
from starmart.operators.ordered import (
    last_group_value,
    lead_value,
    last_preceding_value,
    running_sum,
    with_ordered_windows,
)
from starmart.plans.lines import line_profit
from starmart.sources.schemas import (
    CUSTOMER_FEED,
    CUSTOMERS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES_FEED,
)
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Append, Store, Upsert
from starmart.sources.tables import read_tables

HISTORY_TABLE = "customer_country_history"
CHANGE_LOG = "customer_country_changes"


def build_country_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer's country, with versions numbered chronologically.

    `valid_from` is null for the initial state in `customers`. `valid_to` is exclusive and is null for the
    current version. When a customer's changes share a timestamp, only the highest `change_id` is kept.
    """
    changes = changes.select(
        "customer_key",
        col("changed_at").alias("valid_from"),
        "change_id",
        "op",
        "country",
    )
    deduplicated = latest_per_key(
        changes, ["customer_key", "valid_from"], ["change_id"]
    )
    initial = customers.select("customer_key", lit("insert").alias("op"), "country")
    state = struct(
        (~is_delete()).alias("present"),
        when(~is_delete(), col("country")).alias("country"),
    )
    states = union_all([deduplicated, initial], pad=True).select(
        "customer_key", "valid_from", state.alias("state")
    )

    window_args = {"order_by": ["valid_from"], "partition_by": ["customer_key"]}
    with_previous = with_ordered_windows(
        states, **window_args, previous=last_preceding_value("state")
    )
    transitions = with_previous.filter(~col("state").eqNullSafe(col("previous")))
    periods = with_ordered_windows(
        transitions.select("customer_key", "valid_from", "state.*"),
        **window_args,
        valid_to=lead_value("valid_from"),
        version=running_sum(col("present").cast("int")),
    )
    return _select_history_columns(periods.filter("present"))


@scratch_scope()
def update_country_history(
    store: Store, customers: DataFrame, feed: DataFrame
) -> DataFrame:
    """Apply a batch of changes to the stored history and return the updated table.

    A late-arriving change can turn an adjacent no-op into a country change, or vice versa. All changes
    are therefore logged, and the full history is recomputed for any customer with a new change.
    """
    changes = feed.select("change_id", "customer_key", "changed_at", "op", "country")
    new_changes = materialize(
        store.unseen(CHANGE_LOG, changes.distinct(), ["change_id"])
    )
    affected_keys = new_changes.select("customer_key").distinct()
    customer_changes = new_changes.unionByName(
        store.matching(CHANGE_LOG, new_changes, ["customer_key"])
    )
    periods = build_country_history(
        customers.join(affected_keys, "customer_key", "left_semi"), customer_changes
    )
    if HISTORY_TABLE not in store:
        null_timestamp = lit(None).cast("timestamp")
        unchanged = customers.join(affected_keys, "customer_key", "left_anti")
        unchanged = unchanged.withColumns(
            {
                "version": lit(1),
                "valid_from": null_timestamp,
                "valid_to": null_timestamp,
            }
        )
        periods = periods.unionByName(_select_history_columns(unchanged))
    key = ["customer_key"]
    store.commit(
        [
            Upsert(HISTORY_TABLE, periods, key, cleared=affected_keys),
            Append(CHANGE_LOG, new_changes, key),
        ]
    )
    return store.read(HISTORY_TABLE)


def _select_history_columns(periods: DataFrame) -> DataFrame:
    is_current = col("valid_to").isNull().alias("is_current")
    return periods.select(
        "customer_key",
        col("version").cast("int"),
        "country",
        "valid_from",
        "valid_to",
        is_current,
    )


def compute_profit_as_of_order(
    sales_feed: DataFrame, products: DataFrame, product_feed: DataFrame
) -> DataFrame:
    """Compute each inserted line's cost and profit, both as of order time and at the product's latest cost.

    The as-of join uses a union and a window instead of joining lines to changes. Each line takes the last
    preceding cost in its product's timeline. Cost changes sort before lines with the same timestamp.
    """
    inserts = sales_feed.filter(is_insert())
    lines = inserts.select(
        "change_id", "product_key", "changed_at", "sales_amount", "quantity"
    ).distinct()
    # The struct distinguishes a cost explicitly set to null from a row that sets no cost.
    initial_costs = products.select("product_key", struct("cost").alias("sets"))
    new_cost = struct(when(~is_delete(), col("cost")).alias("cost"))
    cost_changes = product_feed.select(
        "change_id", "product_key", "changed_at", new_cost.alias("sets")
    ).distinct()
    costs = cost_changes.unionByName(initial_costs, allowMissingColumns=True).dropna(
        subset="product_key"
    )

    timeline = with_ordered_windows(
        lines.unionByName(costs, allowMissingColumns=True),
        ["changed_at", col("sets").isNull(), "change_id"],
        ["product_key"],
        then=last_preceding_value("sets"),
        now=last_group_value("sets"),
    )
    with_costs = timeline.withColumns(
        {"cost_then": col("then.cost"), "cost_now": col("now.cost")}
    )
    return with_costs.filter(col("sets").isNull()).select(
        "change_id",
        "product_key",
        "changed_at",
        "cost_then",
        "cost_now",
        money(line_profit("cost_then")).alias("profit_then"),
        money(line_profit("cost_now")).alias("profit_now"),
    )


def customer_country_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each customer's country over time, since a change reattributes their orders to another country."""
    return update_country_history(
        Store(spark, out_dir), *read_tables(spark, data_dir, CUSTOMERS, CUSTOMER_FEED)
    )


def profit_at_order_time_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit of new order lines at both the order-time cost and the latest cost."""
    return compute_profit_as_of_order(
        *read_tables(spark, data_dir, SALES_FEED, PRODUCTS, PRODUCT_FEED)
    )
