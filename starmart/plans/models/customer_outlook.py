"""Repurchase propensity and profit forecast per customer.

Both models train on a customer snapshot taken a whole number of years before the cutoff. Labels come
from the months following that snapshot, none of which extend past the cutoff.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    try_divide,
    when,
)

from starmart.functions.dates import add_months
from starmart.functions.numbers import money, money_sum, coalesce_zero, ratio
from starmart.operators.frames import create_single_row_df
from starmart.plans.lines import filter_dated_lines, with_profit
from starmart.plans.models.logistic import (
    WEIGHT_DIGITS,
    fit_logistic,
    predict_probability,
)
from starmart.plans.models.quality import evaluate_classifier, evaluate_forecast
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_star

PROPENSITY = "repurchase_propensity"
FORECAST = "customer_profit_forecast"

# Smoothing term added to customer tenure, so that one recent order does not imply a daily order rate.
PRIOR_DAYS = 180
# A customer's profit per line is smoothed with a prior of this many lines at the average profit.
PRIOR_LINES = 25
# Order days per year at which a customer's prior-year profit and the model estimate have equal weight.
REGULAR_ORDER_DAYS = 100


def build_customer_histories(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoffs: Sequence[date],
    horizon_months: int,
) -> DataFrame:
    """Aggregate order history and `future_` lines and profit per `cutoff` and customer who had ordered by then."""
    daily_totals = (
        with_profit(filter_dated_lines(sales), products)
        .groupBy("customer_key", "order_date")
        .agg(count("*").alias("lines"), money_sum("line_profit").alias("profit"))
    )
    order_date = col("order_date")
    cutoff = col("cutoff")
    in_history = order_date <= cutoff
    in_last_year = in_history & (order_date > F.add_months(cutoff + 1, -12) - 1)
    in_horizon = ~in_history & (order_date < F.add_months(cutoff + 1, horizon_months))
    days_since_order = when(in_history, datediff(cutoff, order_date))

    def sum_if(condition: Column, measure: str) -> Column:
        return coalesce_zero(F.sum(when(condition, col(measure))))

    return (
        daily_totals.withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("customer_key", "cutoff")
        .agg(
            count_if(in_history).alias("order_days"),
            count_if(in_last_year).alias("last_year_order_days"),
            F.min(days_since_order).alias("silent_days"),
            F.max(days_since_order).alias("known_days"),
            sum_if(in_history, "lines").alias("lines"),
            money(sum_if(in_history, "profit")).alias("profit"),
            money(sum_if(in_last_year, "profit")).alias("last_year_profit"),
            sum_if(in_horizon, "lines").alias("future_lines"),
            money(sum_if(in_horizon, "profit")).alias("future_profit"),
        )
        .filter(col("order_days") > 0)
        .join(customers.select("customer_key"), "customer_key")
    )


def fit_propensity(histories: DataFrame) -> dict[str, float]:
    return fit_logistic(histories, _features(), col("future_lines") > 0)


def repurchase_probability(model: Mapping[str, float]) -> Column:
    """Return the repurchase probability within the model's horizon, for `build_customer_histories` rows."""
    return predict_probability(model, _features())


def fit_profit_forecast(histories: DataFrame) -> dict[str, float]:
    """Fit the propensity weights, average profit per line and a factor calibrating expected lines to actuals."""
    model = fit_propensity(histories)
    model_weight = 1 - _regularity()
    actual, expected = (
        F.sum(model_weight * lines)
        for lines in (col("future_lines"), _expected_lines(model))
    )
    params = histories.agg(
        ratio(F.sum("profit"), F.sum("lines")).alias("usual_line_profit"),
        try_divide(actual, expected).alias("line_factor"),
    ).first()
    return {
        **model,
        **{
            name: round(value or 0.0, WEIGHT_DIGITS)
            for name, value in params.asDict().items()
        },
    }


def expected_profit(model: Mapping[str, float]) -> Column:
    """Predict next year's profit for `build_customer_histories` rows.

    The estimate is repurchase probability times line count times profit per line. It is blended with
    last year's profit, which is the better predictor for frequent buyers and dominates for them.
    """
    prior_profit = PRIOR_LINES * model["usual_line_profit"]
    line_profit = (col("profit").cast("double") + prior_profit) / (
        col("lines") + PRIOR_LINES
    )
    model_estimate = model["line_factor"] * _expected_lines(model) * line_profit
    return (
        _regularity() * col("last_year_profit").cast("double")
        + (1 - _regularity()) * model_estimate
    )


def save_model(
    store: Store, job: str, model: Mapping[str, float], quality: DataFrame
) -> None:
    store.commit(
        [
            Replace(f"{job}_model", create_single_row_df(store.spark, **model)),
            Replace(f"{job}_quality", quality),
        ]
    )


def load_model(store: Store, job: str) -> dict[str, float]:
    """Load the stored model parameters for the propensity or profit forecast job."""
    return store.read(f"{job}_model").first().asDict()


def _features() -> dict[str, Column]:
    recency_days = col("silent_days")
    orders_missed = (
        recency_days
        * col("order_days")
        / (col("known_days") - recency_days + PRIOR_DAYS)
    )
    counts = {
        name: col(name)
        for name in ("order_days", "last_year_order_days", "silent_days", "known_days")
    }
    return {
        f"log_{name}": log1p(value)
        for name, value in {**counts, "orders_missed": orders_missed}.items()
    }


def _expected_lines(model: Mapping[str, float]) -> Column:
    return (
        repurchase_probability(model)
        * 365
        * col("lines")
        / (col("known_days") + PRIOR_DAYS)
    )


def _regularity() -> Column:
    squared = col("last_year_order_days") ** 2
    return squared / (squared + REGULAR_ORDER_DAYS**2)


def _build_train_and_score_histories(
    spark: SparkSession, data_dir: str, cutoff: date, horizon_months: int
) -> list[DataFrame]:
    """Return the training histories, from the same season of an earlier year, and the histories to score."""
    cutoffs = [add_months(cutoff, -12 * ceil(horizon_months / 12)), cutoff]
    histories = materialize(
        build_customer_histories(*read_star(spark, data_dir), cutoffs, horizon_months)
    )
    return [
        histories.filter(col("cutoff") == snapshot_date) for snapshot_date in cutoffs
    ]


def repurchase_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 6, 30),
    horizon_months: int = 6,
) -> DataFrame:
    """Predict which customers will order again, to flag churn risk before their persona is downgraded."""
    train_df, scoring_df = _build_train_and_score_histories(
        spark, data_dir, cutoff, horizon_months
    )
    model = fit_propensity(train_df)
    predictions = scoring_df.select(
        "customer_key",
        (col("future_lines") > 0).alias("ordered_again"),
        repurchase_probability(model).alias("probability"),
    )
    quality = evaluate_classifier(predictions, "ordered_again", "probability")
    save_model(Store(spark, out_dir), PROPENSITY, model, quality)
    return predictions


def customer_profit_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2024, 12, 31),
) -> DataFrame:
    """Predict each customer's profit for the coming year, to rank them by future instead of past value."""
    train_df, scoring_df = _build_train_and_score_histories(spark, data_dir, cutoff, 12)
    model = fit_profit_forecast(train_df)
    predictions = scoring_df.select(
        "customer_key",
        "last_year_profit",
        col("future_profit").alias("actual_profit"),
        expected_profit(model).alias("predicted_profit"),
    )
    quality = evaluate_forecast(predictions, "predicted_profit")
    save_model(Store(spark, out_dir), FORECAST, model, quality)
    return predictions
