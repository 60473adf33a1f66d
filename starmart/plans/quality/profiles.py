"""Cross-row data quality checks: duplicate keys, column profiles and inconsistent orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    get,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from starmart.functions.columns import any_of
from starmart.functions.numbers import coalesce_zero
from starmart.operators.frames import create_single_row_df, union_all
from starmart.plans.lines import join_lines, filter_numbered_lines
from starmart.sources.schemas import CUSTOMERS, PRODUCTS, SALES, STAR
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_table, read_tables

# The declared key of each table, and the natural keys from its source system.
KEY_COLUMNS = {
    SALES.name: ("order_number",),
    CUSTOMERS.name: ("customer_key", "customer_id", "customer_number"),
    PRODUCTS.name: ("product_key", "product_id", "product_number"),
}


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicated values in each key column, with their total and distinct row counts."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    string_keys = distinct_rows.select(
        "copies", *(col(name).cast("string") for name in key_columns)
    )
    return (
        string_keys.unpivot("copies", list(key_columns), "key_column", "key_value")
        .dropna(subset="key_value")
        .groupBy("key_column", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(col("row_count") > 1)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum string length for each column.

    Columns of the same type are unpivoted together and counted by value. Each column is scanned once
    in its native type, and all statistics are derived from the value counts.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    profiles = union_all(
        _profile_same_type_columns(df, columns, dtype == "string")
        for dtype, columns in columns_by_type.items()
    )
    # An empty table has no values to count, but its columns must still appear in the profile.
    column_names = create_single_row_df(df.sparkSession, names=df.columns).select(
        explode("names").alias("column_name")
    )
    count_columns = ["row_count", "null_count", "blank_count", "distinct_count"]
    return column_names.join(profiles, "column_name", "left").fillna(0, count_columns)


def _profile_same_type_columns(
    df: DataFrame, columns: list[str], is_string: bool
) -> DataFrame:
    value, count = col("value"), col("count")
    string_value = value if is_string else lit(None).cast("string")
    value_counts = (
        df.select(posexplode(array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    profiles = value_counts.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        coalesce_zero(F.sum(when(value.isNull(), count))).alias("null_count"),
        coalesce_zero(F.sum(when(trim(string_value) == "", count))).alias(
            "blank_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(length(string_value)).alias("max_length"),
    )
    return profiles.withColumn("column_name", get(lit(columns), "position")).drop(
        "position"
    )


def find_order_conflicts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Find orders whose lines have conflicting customers, order dates or shipping dates.

    A cheap min/max comparison identifies these orders first, so distinct counts run only on their lines.
    """
    has_conflict = any_of(
        F.min(name) < F.max(name)
        for name in ("customer_key", "order_date", "shipping_date")
    )
    conflicts = (
        filter_numbered_lines(sales)
        .groupBy("order_number")
        .agg(has_conflict.alias("disagree"))
        .filter("disagree")
    )
    lines = join_lines(
        filter_numbered_lines(sales),
        materialize(conflicts.select("order_number")),
        "order_number",
    )
    return (
        join_lines(
            lines,
            customers.select("customer_key", "country"),
            "customer_key",
            "left",
            probe=sales,
        )
        .groupBy("order_number")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("customer_key").alias("customers"),
            count_distinct("country").alias("countries"),
            count_distinct("order_date").alias("order_dates"),
            count_distinct("shipping_date").alias("shipping_dates"),
        )
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate values of declared and natural keys, and whether their rows differ."""
    return union_all(
        find_duplicate_keys(
            read_table(spark, data_dir, table), KEY_COLUMNS[table.name]
        ).select(lit(table.name).alias("table_name"), "*")
        for table in STAR
    )


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every column in the star schema."""
    return union_all(
        profile_columns(read_table(spark, data_dir, table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STAR
    )


def dq_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines differ on attributes that order-level metrics assume are constant."""
    return find_order_conflicts(*read_tables(spark, data_dir, SALES, CUSTOMERS))
