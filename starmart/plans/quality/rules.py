"""Row-level data dictionary rules: violation reports and a validation job that quarantines invalid rows."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    col,
    count,
    count_if,
    lit,
    when,
)

from starmart.concurrency import map_concurrently
from starmart.functions.columns import any_of, alias_columns
from starmart.functions.numbers import money
from starmart.operators.frames import union_all
from starmart.operators.joins import skew_safe_join, materialize_unless_small
from starmart.plans.lines import days_to_ship, join_lines
from starmart.sources.schemas import CUSTOMERS, PRODUCTS, SALES, Table
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.store import Replace, Staged, Store
from starmart.sources.tables import (
    read_validated_table,
    read_validated_star,
    read_star,
    read_table,
)

REPORT_TABLE = "validation_report"
MAINTENANCE_VALUES = ("Yes", "No")
LINE_COLUMNS = ("order_number", "product_key", "customer_key", "order_date")


def ships_before_order() -> Column:
    return col("shipping_date") < col("order_date")


def has_nonpositive_quantity() -> Column:
    return col("quantity") <= 0


def flag_unknown_keys(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add `unknown_customer` and `unknown_product` flags for keys that are null or not in their dimension.

    Unknown keys are computed first from the key columns alone. As long as there are few of them, the
    order lines are flagged without being shuffled, regardless of dimension size.
    """
    dimensions = {
        "unknown_customer": (customers, "customer_key"),
        "unknown_product": (products, "product_key"),
    }

    def find_unknown_keys(flag: str) -> DataFrame:
        dimension, key = dimensions[flag]
        tagged_keys = [
            sales.select(key, lit(True).alias(flag)),
            dimension.select(key, lit(False).alias(flag)),
        ]
        return materialize(
            union_all(tagged_keys)
            .groupBy(key)
            .agg(bool_and(flag).alias(flag))
            .filter(flag)
        )

    lines, flags = sales, {}
    for unknown_keys in map_concurrently(
        sales.sparkSession, find_unknown_keys, dimensions
    ):
        key, flag = unknown_keys.columns
        lines = join_lines(lines, unknown_keys, key, "left", probe=sales)
        flags[flag] = col(key).isNull() | col(flag).isNotNull()
    return lines.select(*sales.columns, *alias_columns(flags))


@dataclass(frozen=True)
class RuleSet:
    """A table's rows, including any helper columns its rules need, and each rule's failure condition.

    A null only violates rules that explicitly check for nulls.
    """

    table: Table
    rows: DataFrame
    rules: Mapping[str, Column]

    def split(self, store: Store) -> tuple[Staged, Staged]:
        """Stage valid and quarantined rows in one pass, keeping `broken_rules` on the quarantined rows."""
        failed_rules = array_compact(
            array(*(when(condition, rule) for rule, condition in self.rules.items()))
        )
        violations = when(any_of(self.rules.values()), failed_rules).alias(
            "broken_rules"
        )
        flagged_rows = self.rows.select(*self.table.columns, violations)
        table_names = f"{self.table.name}_valid", f"{self.table.name}_quarantine"
        valid, quarantined = store.stage_split(
            flagged_rows, col("broken_rules").isNull(), table_names
        )
        return replace(valid, rows=valid.rows.drop("broken_rules")), quarantined

    def report(self, valid: Staged, quarantined: Staged) -> DataFrame:
        """Count the failed rows per rule. Only the row count is read from the valid rows."""
        failure_counts = {
            rule: count_if(array_contains("broken_rules", rule)) for rule in self.rules
        }
        failure_counts["any"] = count("broken_rules")
        checked_rows = union_all([valid.rows, quarantined.rows], pad=True)
        counts = checked_rows.agg(
            count("*").alias("checked_rows"), *alias_columns(failure_counts)
        )
        by_rule = counts.unpivot(
            "checked_rows", list(failure_counts), "rule", "failed_rows"
        )
        return by_rule.select(
            lit(self.table.name).alias("table_name"),
            "rule",
            "checked_rows",
            "failed_rows",
        )


def build_star_rule_sets(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> list[RuleSet]:
    sales_rules = {
        "missing_order_number": col("order_number").isNull(),
        "unknown_customer": col("unknown_customer"),
        "unknown_product": col("unknown_product"),
        "ship_before_order": ships_before_order(),
        "nonpositive_quantity": has_nonpositive_quantity(),
        "too_long": SALES.has_long_text(),
    }
    return [
        RuleSet(SALES, flag_unknown_keys(sales, customers, products), sales_rules),
        _build_dimension_rule_set(CUSTOMERS, customers),
        _build_dimension_rule_set(
            PRODUCTS,
            products,
            bad_maintenance=~col("maintenance").isin(*MAINTENANCE_VALUES),
        ),
    ]


def _build_dimension_rule_set(
    table: Table, df: DataFrame, **extra_rules: Column
) -> RuleSet:
    (key,) = table.key
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("holders")).filter(col("holders") > 1)
    )
    rules = {
        "bad_key": col(key).isNull() | (col("holders") > 1),
        **extra_rules,
        "too_long": table.has_long_text(),
    }
    return RuleSet(
        table,
        skew_safe_join(df, materialize_unless_small(duplicate_keys), key, "left"),
        rules,
    )


@scratch_scope()
def validate_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the star schema against the data dictionary, quarantine invalid rows and report failures per rule.

    Writes `<table>_valid`, `<table>_quarantine` and `validation_report` in one commit.
    """
    rule_sets = build_star_rule_sets(*read_validated_star(spark, data_dir))
    store = Store(spark, out_dir)
    valid, quarantined = zip(
        *map_concurrently(spark, lambda rule_set: rule_set.split(store), rule_sets)
    )
    report = union_all(map(RuleSet.report, rule_sets, valid, quarantined))
    store.commit([*valid, *quarantined, Replace(REPORT_TABLE, report)])
    return store.read(REPORT_TABLE)


def dq_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose customer or product is unknown, which the wide tables drop silently."""
    flags = ("unknown_customer", "unknown_product")
    orphans = flag_unknown_keys(*read_star(spark, data_dir)).filter(
        any_of(map(col, flags))
    )
    return orphans.select(*LINE_COLUMNS, "sales_amount", "quantity", *flags)


def dq_ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines that shipped before they were ordered, and by how many days."""
    early_shipments = read_table(spark, data_dir, SALES).filter(ships_before_order())
    return early_shipments.select(
        *LINE_COLUMNS, "shipping_date", (-days_to_ship()).alias("days_early")
    )


def dq_nonpositive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose quantity is zero or negative."""
    return read_table(spark, data_dir, SALES).filter(has_nonpositive_quantity())


def dq_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose amount does not equal quantity times price, with the difference."""
    difference = money(col("sales_amount") - col("price") * col("quantity"))
    mismatched_lines = read_table(spark, data_dir, SALES).filter(difference != 0)
    return mismatched_lines.select(
        *LINE_COLUMNS,
        "quantity",
        "price",
        "sales_amount",
        difference.alias("difference"),
    )


def star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales fact table, failing if its schema does not match the data dictionary."""
    return read_validated_table(spark, data_dir, SALES)


def star_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer dimension, failing if its schema does not match the data dictionary."""
    return read_validated_table(spark, data_dir, CUSTOMERS)


def star_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension, failing if its schema does not match the data dictionary."""
    return read_validated_table(spark, data_dir, PRODUCTS)
