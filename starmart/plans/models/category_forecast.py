"""Monthly profit forecast per category: a per-category trend multiplied by shared seasonal factors.

Seasonality is estimated from line counts across all categories, which are far less noisy than any
single category's profit.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from starmart.functions.dates import month_end, month_start, calendar_months_between
from starmart.functions.numbers import money, money_sum, coalesce_zero
from starmart.operators.frames import union_all
from starmart.plans.lines import filter_dated_lines, with_profit
from starmart.plans.models.quality import evaluate_forecast
from starmart.sources.schemas import PRODUCTS, SALES
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_tables

NAME = "category_profit_forecast"
# All months are used, with weights that decay exponentially at this half-life.
HALF_LIFE_MONTHS = 18
# Ridge penalty on the slope, in months squared. It roughly equals the sum of squared month deviations
# for one year, so a year of history keeps half its raw slope, a longer history more and a single month none.
SLOPE_DAMPING = 120.0
# Seasonal factors are similarly shrunk toward 1; the more years observed, the less shrinkage.
SEASON_DAMPING = 0.1


def aggregate_category_months(sales: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_profit(filter_dated_lines(sales), products, "category")
        .groupBy("category", month_start("order_date").alias("month_start"))
        .agg(count("*").alias("lines"), money_sum("line_profit").alias("profit"))
    )


def fit_forecast(monthly_df: DataFrame, last_month: date) -> DataFrame:
    """Fit each category's `level` at `last_month`, monthly `slope` and `season` factors by calendar month.

    `monthly_df` is a materialized result of `aggregate_category_months`. A month with no sales in any
    category is treated as missing data; otherwise a category with no sales that month counts as zero.
    """
    history = monthly_df.withColumn(
        "step", calendar_months_between(lit(last_month), "month_start")
    ).filter(col("step") <= 0)
    seasonality = _estimate_seasonality(history).select(struct("*")).scalar()
    categories = history.groupBy("category").agg(
        F.min("step").alias("first_step"),
        map_from_entries(collect_list(struct("step", "profit"))).alias("profits"),
    )
    series = categories.withColumn("calendar", seasonality).select(
        "category",
        "profits",
        "calendar.season",
        array_max("calendar.steps").alias("last_step"),
        explode(
            F.filter("calendar.steps", lambda step: step >= col("first_step"))
        ).alias("step"),
    )
    profit = coalesce_zero(try_element_at("profits", "step")).cast("double")
    level, slope = _fit_trend(
        profit / _seasonal_factor(add_months(lit(last_month), "step")), F.sum
    )
    return series.groupBy("category", "season").agg(
        lit(last_month).alias("last_month"), level.alias("level"), slope.alias("slope")
    )


def forecast_months(model: DataFrame, horizon_months: int) -> DataFrame:
    """Forecast profit from a fitted model for each category and month in the horizon."""
    month = add_months("last_month", "step")
    forecast = F.round(
        (col("level") + col("slope") * col("step")) * _seasonal_factor(month), 2
    )
    horizon_df = model.withColumn(
        "step", explode(sequence(lit(1), lit(horizon_months)))
    )
    return horizon_df.select(
        "category", month.alias("month_start"), forecast.alias("forecast_profit")
    )


def _fit_trend(
    value: Column, sum_fn: Callable[[Column], Column]
) -> tuple[Column, Column]:
    """Return the intercept at step 0 and damped slope of a weighted least-squares fit. `sum_fn` sums over months."""
    step = col("step")
    weight = F.pow(0.5, (col("last_step") - step) / HALF_LIFE_MONTHS)
    mean_step = sum_fn(weight * step) / sum_fn(weight)
    mean_value = sum_fn(weight * value) / sum_fn(weight)
    sum_squares = sum_fn(weight * step * step) - mean_step * sum_fn(weight * step)
    slope = (sum_fn(weight * step * value) - mean_step * sum_fn(weight * value)) / (
        sum_squares + SLOPE_DAMPING
    )
    return mean_value - slope * mean_step, slope


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Return one row with the `steps` that had sales and twelve seasonal factors (line count relative to trend).

    The window is unpartitioned, but its input has only one row per month.
    """
    totals = history.groupBy("step", F.month("month_start").alias("month")).agg(
        F.sum("lines").alias("lines")
    )
    global_window = Window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level, slope = _fit_trend(
        log("lines"), lambda term: F.sum(term).over(global_window)
    )

    def factor(month: int) -> Column:
        in_month = col("month") == month
        raw_factor = F.sum(when(in_month, col("lines"))) / F.sum(
            when(in_month, col("trend"))
        )
        # A single year is not enough to separate seasonality from trend.
        extra_years = count_if(in_month) - 1
        return 1 + coalesce_zero(
            (raw_factor - 1) * extra_years / (extra_years + SEASON_DAMPING)
        )

    return (
        totals.withColumn("last_step", F.max("step").over(global_window))
        .withColumn("trend", greatest(exp(level + slope * col("step")), lit(1.0)))
        .agg(
            sort_array(collect_list("step")).alias("steps"),
            array(*map(factor, range(1, 13))).alias("season"),
        )
    )


def _seasonal_factor(month: Column) -> Column:
    return element_at("season", F.month(month))


def category_profit_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2025, 6, 30),
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast each category's profit for the months after the cutoff, which must be a month-end date."""
    if cutoff != month_end(cutoff) or horizon_months < 1:
        raise ValueError(
            "cutoff must be the last day of a month and horizon_months positive"
        )
    monthly_df = materialize(
        aggregate_category_months(*read_tables(spark, data_dir, SALES, PRODUCTS))
    )
    model = materialize(fit_forecast(monthly_df, cutoff.replace(day=1)))
    last_year_df = monthly_df.withColumn("month_start", add_months("month_start", 12))
    profit_dfs = [
        last_year_df.withColumnRenamed("profit", "last_year_profit"),
        monthly_df.withColumnRenamed("profit", "actual_profit"),
        forecast_months(model, horizon_months).withColumn("is_coming", lit(True)),
    ]
    profit_aggs = [
        money(coalesce_zero(F.sum(name))).alias(name)
        for name in ("last_year_profit", "actual_profit")
    ]
    forecast_aggs = [
        F.max(name).alias(name) for name in ("forecast_profit", "is_coming")
    ]
    comparison_df = (
        union_all(profit_dfs, pad=True)
        .groupBy("category", "month_start")
        .agg(*profit_aggs, *forecast_aggs)
    )
    scored_df = comparison_df.filter("is_coming").drop("is_coming")
    quality = evaluate_forecast(scored_df, "forecast_profit")
    Store(spark, out_dir).commit(
        [Replace(f"{NAME}_model", model), Replace(f"{NAME}_quality", quality)]
    )
    return scored_df
