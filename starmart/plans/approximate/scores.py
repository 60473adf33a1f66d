"""Customer RFM scoring based on persisted cut points.

Unlike exact quintiles, cut points assign equal scores to equal values and can score a new customer
without re-ranking existing ones. The trade-off is that the five buckets differ in size.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from starmart.functions.columns import alias_columns
from starmart.functions.dates import calendar_months_between
from starmart.plans.approximate.sketches import QUANTILE_ACCURACY
from starmart.plans.customers.wide_table import QUINTILES, compute_customer_totals
from starmart.settings import REPORT_DATE
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_star

CUT_POINT_TABLE = "rfm_cut_points"


def rfm_measures(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Return recency in months, order count and profit for each known customer."""
    recency = calendar_months_between("last_order_date", lit(today)).alias(
        "recency_months"
    )
    return compute_customer_totals(sales, customers, products).select(
        "customer_key", recency, "total_orders", "total_profit"
    )


def find_cut_points(measures: DataFrame) -> DataFrame:
    """Return one row with four approximate quintile thresholds per score. Each threshold exceeded adds a point."""
    quantiles = [i / QUINTILES for i in range(1, QUINTILES)]
    aggs = {
        score: percentile_approx(value, quantiles, QUANTILE_ACCURACY)
        for score, value in _ranking_measures().items()
    }
    return measures.agg(*alias_columns(aggs))


def load_cut_points(store: Store) -> dict[str, Sequence[float]]:
    return {
        score: cut_points or []
        for score, cut_points in store.read(CUT_POINT_TABLE).first().asDict().items()
    }


def score_by_cut_points(
    measures: DataFrame, cut_points: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add R, F and M scores to the output of `rfm_measures`, scoring each row independently."""
    exceeded = {
        score: [(value > cut).cast("int") for cut in cut_points[score]]
        for score, value in _ranking_measures().items()
    }
    return measures.withColumns(
        {score: sum(flags, lit(1)) for score, flags in exceeded.items()}
    )


def _ranking_measures() -> dict[str, Column]:
    """Return each measure as a double where higher is better. Null recency ranks highest, null profit lowest."""
    return {
        "r_score": coalesce(-col("recency_months").cast("double"), lit(inf)),
        "f_score": col("total_orders").cast("double"),
        "m_score": coalesce(col("total_profit").cast("double"), lit(-inf)),
    }


def approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE
) -> DataFrame:
    """Score all customers by approximate quintile cut points, and persist the cut points for future scoring."""
    measures = materialize(rfm_measures(*read_star(spark, data_dir), today))
    store = Store(spark, out_dir)
    store.commit([Replace(CUT_POINT_TABLE, find_cut_points(measures))])
    return score_by_cut_points(measures, load_cut_points(store))
