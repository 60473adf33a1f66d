"""Late shipment risk model, using only features available when an order is placed.

Country, calendar month, weekday and product category are target-encoded as the log odds of their
historical late rate. A logistic regression combines these with order size. Orders with several
categories use the highest category risk.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dayofweek,
    ln,
    lower,
    month,
)

from starmart.operators.dealt import Dealt
from starmart.operators.frames import create_single_row_df, estimate_num_partitions
from starmart.operators.groups import with_grand_totals
from starmart.operators.joins import skew_safe_join
from starmart.plans.lines import (
    days_to_ship,
    join_lines,
    filter_numbered_lines,
    with_country,
)
from starmart.plans.logistics.wide_table import ORDER_KEY
from starmart.plans.models.logistic import fit_logistic, predict_probability
from starmart.plans.models.quality import evaluate_classifier
from starmart.settings import SLA_DAYS
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store, Write
from starmart.sources.tables import read_star

NAME = "late_order_risk"
FACTORS = ("category", "country", "month", "weekday")
# Smooth each value's late rate with a prior of this many average orders, so rare values stay near the average.
PRIOR_ORDERS = 20


def aggregate_order_categories(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Return one row per order and product category, with its date, line count and whether any line shipped late."""

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*ORDER_KEY, lower("category").alias("category")).agg(
            F.min("order_date").alias("order_date"),
            count("*").alias("line_count"),
            bool_or(days_to_ship() > sla_days).alias("is_late"),
        )

    sales = filter_numbered_lines(sales)
    categories = products.select("product_key", "category")
    lines = join_lines(
        with_country(sales, customers), categories, "product_key", "left", probe=sales
    )
    return Dealt.by(lines, "order_number", sales).map(aggregate_lines).rows


def fit_factor_risks(order_categories: DataFrame) -> DataFrame:
    """Compute the smoothed log odds of late shipment for each `factor` and `value`, relative to the base rate."""
    values = order_categories.select(
        "is_late", *(_factor_value(factor).alias(factor) for factor in FACTORS)
    )
    counts = values.unpivot("is_late", list(FACTORS), "factor", "value").groupBy(
        "factor", "value"
    )
    counts = materialize(
        counts.agg(count("*").alias("cases"), count_if("is_late").alias("late"))
    )
    counts = with_grand_totals(counts, usual=(F.sum("late") + 1) / (F.sum("cases") + 2))
    base_rate = col("usual")
    rate = (col("late") + PRIOR_ORDERS * base_rate) / (col("cases") + PRIOR_ORDERS)
    return counts.select(
        "factor",
        "value",
        ln(rate / (1 - rate) * (1 - base_rate) / base_rate).alias("risk"),
    )


def build_order_features(order_categories: DataFrame, risks: DataFrame) -> DataFrame:
    """Return one row per dated order with each factor's risk, defaulting to 0 for unseen values.

    `order_categories` is a materialized result of `aggregate_order_categories`.
    """

    def with_risk(df: DataFrame, factor: str) -> DataFrame:
        value = _factor_value(factor).alias("value")
        lookup_df = risks.filter(col("factor") == factor).select(
            "value", col("risk").alias(f"{factor}_risk")
        )
        joined_df = skew_safe_join(
            df.select("*", value),
            lookup_df,
            "value",
            "left",
            null_safe=True,
            probe=order_categories.select(value),
        )
        return joined_df.drop("value").fillna(0.0, f"{factor}_risk")

    by_order = (
        with_risk(order_categories, "category")
        .repartition(estimate_num_partitions(order_categories), *ORDER_KEY)
        .groupBy(*ORDER_KEY)
    )
    orders = by_order.agg(
        F.min("order_date").alias("order_date"),
        bool_or("is_late").alias("is_late"),
        F.sum("line_count").alias("line_count"),
        F.max("category_risk").alias("category_risk"),
    )
    orders = orders.dropna(subset="order_date")
    for factor in FACTORS[1:]:
        orders = with_risk(orders, factor)
    return orders


@dataclass(frozen=True)
class LateOrderModel:
    risks: DataFrame
    weights: dict[str, float]

    @classmethod
    def load(cls, store: Store) -> "LateOrderModel":
        return cls(
            store.read(f"{NAME}_factors"), store.read(f"{NAME}_model").first().asDict()
        )

    def writes(self) -> list[Write]:
        weights = create_single_row_df(self.risks.sparkSession, **self.weights)
        return [
            Replace(f"{NAME}_factors", self.risks),
            Replace(f"{NAME}_model", weights),
        ]

    def score(self, orders: DataFrame) -> DataFrame:
        """Score orders produced by `build_order_features` using this model's `risks`."""
        probability = predict_probability(self.weights, _features()).alias(
            "late_probability"
        )
        return orders.select(*ORDER_KEY, "order_date", "is_late", probability)


def _factor_value(factor: str) -> Column:
    date_part_fns = {"month": month, "weekday": dayofweek}
    return (
        date_part_fns[factor]("order_date").cast("string")
        if factor in date_part_fns
        else col(factor)
    )


def _features() -> dict[str, Column]:
    return {
        **{factor: col(f"{factor}_risk") for factor in FACTORS},
        "size": ln("line_count"),
    }


def late_order_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2024, 12, 31),
    sla_days: int = SLA_DAYS,
) -> DataFrame:
    """Train on orders up to the cutoff and predict the probability that each later order breaches the SLA."""
    order_categories = materialize(
        aggregate_order_categories(*read_star(spark, data_dir), sla_days)
    )
    is_train = (col("order_date") <= cutoff) & col("is_late").isNotNull()
    risks = materialize(fit_factor_risks(order_categories.filter(is_train)))
    orders = materialize(build_order_features(order_categories, risks))
    model = LateOrderModel(
        risks, fit_logistic(orders.filter(is_train), _features(), col("is_late"))
    )
    predictions = model.score(orders.filter(col("order_date") > cutoff))
    quality = evaluate_classifier(predictions, "is_late", "late_probability")
    Store(spark, out_dir).commit([*model.writes(), Replace(f"{NAME}_quality", quality)])
    return predictions
