"""Order lines joined to their dimensions: the first step of most jobs.

Both dimensions grow with the business, so neither is assumed to be small enough to broadcast. For jobs
that only need per-product totals, `aggregate_by_product` aggregates the lines before joining.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from starmart.functions.columns import ColumnLike, alias_columns
from starmart.functions.numbers import money, money_sum
from starmart.operators.joins import skew_safe_join


def filter_dated_lines(sales: DataFrame) -> DataFrame:
    return sales.filter(col("order_date").isNotNull())


def filter_numbered_lines(sales: DataFrame) -> DataFrame:
    return sales.filter(col("order_number").isNotNull())


def days_to_ship() -> Column:
    """Return a line's days from order to shipment; negative if the shipping date precedes the order date."""
    return datediff("shipping_date", "order_date")


def line_cost(unit_cost_col: str = "cost") -> Column:
    return col(unit_cost_col) * col("quantity")


def line_profit(unit_cost_col: str = "cost") -> Column:
    """Return a line's sales amount minus its cost; null if amount, quantity or unit cost is null."""
    return col("sales_amount") - line_cost(unit_cost_col)


def join_lines(
    lines: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join order lines with `skew_safe_join`, salting hot keys by order date to spread them evenly in any layout."""
    return skew_safe_join(
        lines, lookup_df, on, how, probe=probe, spread_by=["order_date"], sized=True
    )


def with_profit(
    sales: DataFrame,
    products: DataFrame,
    *attributes: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Inner-join lines to products, adding `line_cost`, `line_profit` and the given product attributes."""
    lines = join_lines(
        sales,
        products.select("product_key", "cost", *attributes),
        "product_key",
        probe=probe,
    )
    return lines.withColumns({"line_cost": line_cost(), "line_profit": line_profit()})


def get_customer_countries(customers: DataFrame) -> DataFrame:
    """Return the key and country of customers with a non-null country."""
    return customers.filter(col("country").isNotNull()).select(
        "customer_key", "country"
    )


def with_country(
    sales: DataFrame, customers: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Add the customer's country to each line, dropping lines with an unmatched customer or null country."""
    return join_lines(
        sales, get_customer_countries(customers), "customer_key", probe=probe
    )


def aggregate_by_product(
    sales: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = (),
    per: Mapping[str, ColumnLike] | None = None,
    **measures: Column,
) -> DataFrame:
    """Aggregate units, revenue, cost, profit and any extra measures by sold product and the period in `per`."""
    totals = sales.groupBy("product_key", *alias_columns(per or {})).agg(
        *alias_columns({**product_measures(), **measures})
    )
    return apply_cost(totals, products, attributes)


def product_measures() -> dict[str, Column]:
    return {
        "total_units": F.sum("quantity"),
        "total_revenue": money_sum("sales_amount"),
    }


def apply_cost(
    totals: DataFrame, products: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Inner-join totals to products, adding the given attributes, `total_cost` and `total_profit`.

    A product's profit is its revenue minus its cost. A line missing only its amount or its quantity
    therefore still contributes to cost or revenue, whereas a sum of `line_profit` excludes it entirely.
    """
    total_cost = money(col("cost") * col("total_units"))
    joined_df = totals.join(
        products.select("product_key", "cost", *attributes), "product_key"
    )
    return joined_df.withColumns(
        {
            "total_cost": total_cost,
            "total_profit": money(col("total_revenue") - total_cost),
        }
    )
