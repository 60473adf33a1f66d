"""Check that estimates and samples match exact results within each job's documented error bounds."""

from bisect import bisect_left, bisect_right
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from starmart.plans.approximate.samples import SAMPLE_TABLE, sampled_dashboard_extract
from starmart.plans.approximate.scores import (
    approx_rfm_scores,
    load_cut_points,
    score_by_cut_points,
)
from starmart.plans.approximate.sketches import (
    approx_best_sellers,
    approx_distinct_customers,
    approx_order_value_quantiles,
    estimate_best_sellers,
)
from starmart.sources.store import Store
from tests.compare import assert_tables_equal, run_reference_sql, query, values
from tests.odd_shop import make_edge_case_tables

ORDERS_SQL = """
    SELECT order_number, country, count(*) AS line_count, sum(quantity) AS units, sum(sales_amount) AS revenue
    FROM fact_sales JOIN dim_customers USING (customer_key)
    WHERE order_number IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture(params=["supplied", "odd"])
def data_dir(request, supplied, odd_dir):
    return odd_dir if request.param == "odd" else str(supplied / "sf0.01")


def query_exact_results(data_dir, sql, num_key_columns):
    rows = [tuple(row.values()) for row in query(data_dir, sql).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT category, grain,
            CAST(CASE grain WHEN 'month' THEN date_trunc('month', order_date)
                WHEN 'year' THEN date_trunc('year', order_date) END AS DATE),
            count(*), count(DISTINCT customer_key), count(DISTINCT order_number)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM fact_sales JOIN dim_products USING (product_key))
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    """
    assert {
        row[:3]: row[3:] for row in approx_distinct_customers(spark, data_dir).collect()
    } == {
        key: (
            line_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for key, (line_count, *distinct_counts) in query_exact_results(
            data_dir, sql, 3
        ).items()
    }


def test_quantiles_are_actual_order_values_within_rank_error(spark, data_dir):
    sql = f"SELECT country, list(revenue ORDER BY revenue) FROM ({ORDERS_SQL}) WHERE revenue IS NOT NULL GROUP BY ALL"
    amounts_by_country = query_exact_results(data_dir, sql, 1)
    actual = approx_order_value_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts_by_country)
    for row in actual:
        (amounts,) = amounts_by_country[row[:1]]
        assert row.orders == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * row.orders + 1
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.002) * row.orders - 1
            )


def test_best_sellers_are_complete_and_within_error_bounds(spark, data_dir):
    sql = """
        SELECT year(order_date) AS y, product_key, count(*), CAST(sum(count(*)) OVER (PARTITION BY y) AS BIGINT)
        FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY y, product_key
    """
    exact_counts = query_exact_results(data_dir, sql, 2)
    actual = {row[:2]: row for row in approx_best_sellers(spark, data_dir).collect()}
    assert {
        key
        for key, (line_count, total) in exact_counts.items()
        if line_count >= 0.005 * total
    } <= actual.keys()
    for key, row in actual.items():
        line_count, total = exact_counts[key]
        assert row.year_lines == total
        assert line_count >= 0.004 * total
        assert abs(row.lines_estimate - line_count) <= 0.001 * total


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = when(bucket < 5, -1).when(bucket < 8, -2).otherwise(col("id"))
    sales_df = spark.range(400_000).select(
        key.alias("product_key"), lit("2025-01-01").cast("date").alias("order_date")
    )
    assert values(estimate_best_sellers(sales_df), "product_key", "lines_estimate") == {
        -1: pytest.approx(2000, abs=400)
    }


def test_rfm_scores_are_within_tolerance_and_cut_points_are_reusable(
    spark, data_dir, out_dir
):
    scored_df = approx_rfm_scores(spark, data_dir, out_dir)
    metrics_df = scored_df.drop("r_score", "f_score", "m_score")
    assert_tables_equal(
        metrics_df,
        run_reference_sql(data_dir, "customer_base_metrics").select(metrics_df.columns),
    )
    assert_tables_equal(
        score_by_cut_points(metrics_df, load_cut_points(Store(spark, out_dir))),
        scored_df,
    )

    rows = scored_df.collect()
    sort_keys = {
        "r_score": lambda row: (
            inf if row.recency_months is None else -row.recency_months
        ),
        "f_score": lambda row: row.total_orders,
        "m_score": lambda row: -inf if row.total_profit is None else row.total_profit,
    }
    tolerance = 0.01 * len(rows) + 1
    for score_column, sort_key in sort_keys.items():
        sorted_values = sorted(map(sort_key, rows))
        value_scores = sorted({(sort_key(row), row[score_column]) for row in rows})
        assert len(value_scores) == len(set(sorted_values))
        assert [score for _, score in value_scores] == sorted(
            score for _, score in value_scores
        )
        for value, score in value_scores:
            rank = bisect_left(sorted_values, value)
            assert (
                1 + 5 * (rank - tolerance) // len(rows)
                <= score
                <= 1 + 5 * (rank + tolerance) // len(rows)
            )


def test_sample_contains_complete_orders_and_is_representative_per_country(
    spark, data_dir, out_dir
):
    orders = query_exact_results(data_dir, ORDERS_SQL, 2)
    sample = sampled_dashboard_extract(spark, data_dir, out_dir).collect()
    assert all(row[2:5] == orders[row[:2]] for row in sample)
    assert Store(spark, out_dir).read(SAMPLE_TABLE).count() == sum(
        row.line_count for row in sample
    )
    for country in {country for _, country in orders}:
        population = np.sort(
            [
                float(metrics[2] or 0)
                for key, metrics in orders.items()
                if key[1] == country
            ]
        )
        country_sample = [row for row in sample if row.country == country]
        assert len(country_sample) == min(len(population), 500)
        assert {row.weight for row in country_sample} == {
            len(population) / len(country_sample)
        }
        sample_revenues = np.sort([float(row.revenue or 0) for row in country_sample])
        cdfs = [
            np.searchsorted(amounts, population) / len(amounts)
            for amounts in (sample_revenues, population)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.12


def test_sample_depends_on_seed_but_not_row_order(spark, crowded, odd_dir, shop):
    def collect_sample(session, data_dir, seed):
        return set(
            sampled_dashboard_extract(
                session, data_dir, orders_per_country=5, seed=seed
            ).collect()
        )

    reversed_dir = shop.add(
        **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    assert (
        collect_sample(crowded, reversed_dir, seed=1)
        == collect_sample(spark, odd_dir, seed=1)
        != collect_sample(spark, odd_dir, seed=2)
    )
