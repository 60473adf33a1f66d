"""Tests for model accuracy on held-out data, data leakage and model persistence."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from starmart.jobs import JOBS
from starmart.plans.models import customer_outlook as outlook
from starmart.plans.models.category_forecast import (
    category_profit_forecast,
    forecast_months,
)
from starmart.plans.models.late_orders import (
    LateOrderModel,
    build_order_features,
    late_order_risk,
    aggregate_order_categories,
)
from starmart.plans.models.recommendations import (
    PRIOR_PURCHASES,
    product_recommendations,
)
from starmart.plans.models.segments import SegmentModel, rfm_clusters
from starmart.sources.store import Store
from starmart.sources.tables import read_star
from tests.compare import assert_tables_equal, run_reference_sql, query, values
from tests.odd_shop import make_edge_case_tables
from tests.shop import Shop, customer, product, make_sale

STAR_JOIN_SQL = "fact_sales JOIN dim_customers USING (customer_key) JOIN dim_products USING (product_key)"


def assert_classifier_quality(scored, label_col, score_col, min_auc, metrics):
    labeled = scored.dropna(subset=label_col).toPandas()
    labels = labeled[label_col]
    positives = labeled[label_col].sum()
    auc = (
        (labeled[score_col].rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labeled) - positives)
    )
    assert labeled[score_col].between(0, 1).all()
    assert auc >= min_auc
    assert labeled[score_col].mean() == pytest.approx(labels.mean(), abs=0.06)
    assert metrics.first().roc_auc == pytest.approx(auc, abs=1e-12)


def test_late_order_risk(spark, supplied, out_dir):
    data_dir = supplied / "sf0.01"
    scored = late_order_risk(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert_classifier_quality(
        scored,
        "is_late",
        "late_probability",
        0.70,
        store.read("late_order_risk_quality"),
    )
    sql = """
        SELECT order_number, country, min(order_date) AS order_date, bool_or(shipping_date - order_date > 7) AS is_late
        FROM fact_sales JOIN dim_customers USING (customer_key)
        WHERE order_number IS NOT NULL AND country IS NOT NULL
        GROUP BY ALL HAVING min(fact_sales.order_date) > DATE '2024-12-31'
    """
    assert_tables_equal(scored.drop("late_probability"), query(data_dir, sql))
    model = LateOrderModel.load(store)
    rescored = model.score(
        build_order_features(
            aggregate_order_categories(*read_star(spark, data_dir)), model.risks
        )
    )
    assert_tables_equal(rescored.where("order_date > '2024-12-31'"), scored)


def test_repurchase_propensity(spark, supplied, out_dir):
    data_dir = supplied / "sf0.01"
    scored = outlook.repurchase_propensity(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert_classifier_quality(
        scored,
        "ordered_again",
        "probability",
        0.80,
        store.read("repurchase_propensity_quality"),
    )
    sql = f"""
        SELECT customer_key, bool_or(order_date BETWEEN '2025-07-01' AND '2025-12-31') AS ordered_again
        FROM {STAR_JOIN_SQL} GROUP BY ALL HAVING min(order_date) <= '2025-06-30'
    """
    assert_tables_equal(scored.drop("probability"), query(data_dir, sql))
    histories = outlook.build_customer_histories(
        *read_star(spark, data_dir), [date(2025, 6, 30)], 6
    )
    probability = outlook.repurchase_probability(
        outlook.load_model(store, outlook.PROPENSITY)
    )
    assert_tables_equal(
        histories.select("customer_key", probability.alias("probability")),
        scored.drop("ordered_again"),
    )


def test_customer_profit_forecast_beats_prior_year_baseline(spark, supplied, out_dir):
    scored = outlook.customer_profit_forecast(spark, supplied / "sf0.01", out_dir)
    sql = f"""
        SELECT customer_key,
            coalesce(sum(sales_amount - cost * quantity) FILTER (year(order_date) = 2024), 0) AS last_year_profit,
            coalesce(sum(sales_amount - cost * quantity) FILTER (year(order_date) = 2025), 0) AS actual_profit
        FROM {STAR_JOIN_SQL} GROUP BY ALL HAVING min(order_date) <= '2024-12-31'
    """
    assert_tables_equal(
        scored.drop("predicted_profit"), query(supplied / "sf0.01", sql)
    )
    last_year, actual, predicted = np.array(
        scored.drop("customer_key").collect(), float
    ).T
    mae = np.abs(predicted - actual).mean()
    assert mae < np.abs(last_year - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    metrics = Store(spark, out_dir).read("customer_profit_forecast_quality").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_category_forecast_beats_prior_year_baseline(spark, supplied, out_dir):
    scored = category_profit_forecast(spark, supplied / "sf0.1", out_dir)
    sql = """
        SELECT category, month_start,
            coalesce(sum(profit) FILTER (month = month_start - INTERVAL 1 YEAR), 0) AS last_year_profit,
            coalesce(sum(profit) FILTER (month = month_start), 0) AS actual_profit
        FROM (
            SELECT category, date_trunc('month', order_date) AS month, sales_amount - cost * quantity AS profit,
                make_date(2025, unnest(range(7, 13)), 1) AS month_start
            FROM fact_sales JOIN dim_products USING (product_key)
        )
        GROUP BY ALL HAVING min(month) <= '2025-06-30'
    """
    assert_tables_equal(scored.drop("forecast_profit"), query(supplied / "sf0.1", sql))
    last_year, actual, forecast = np.array(
        scored.drop("category", "month_start").collect(), float
    ).T
    assert np.abs(forecast - actual).sum() < np.abs(last_year - actual).sum()
    model = Store(spark, out_dir).read("category_profit_forecast_model")
    assert_tables_equal(
        forecast_months(model, 6),
        scored.select("category", "month_start", "forecast_profit"),
    )


def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, crowded, odd_dir, tmp_path, check_each
):
    def check(job, cutoff, label_cols):
        shop = Shop(tmp_path / job)
        tables = make_edge_case_tables()
        train_sales = [
            row
            for row in tables["fact_sales"]
            if row["order_date"] and row["order_date"] <= cutoff
        ]
        predicted = JOBS[job](crowded, odd_dir).drop(*label_cols).toArrow()
        assert np.isfinite(predicted.columns[-1].to_numpy()).all()
        assert_tables_equal(
            JOBS[job](spark, shop.add(**{**tables, "fact_sales": train_sales})).drop(
                *label_cols
            ),
            predicted,
        )

    cases = [
        ("repurchase_propensity", date(2025, 6, 30), ["ordered_again"]),
        ("customer_profit_forecast", date(2024, 12, 31), ["actual_profit"]),
        ("category_profit_forecast", date(2025, 6, 30), ["actual_profit"]),
        ("product_recommendations", date(2024, 12, 31), []),
    ]
    check_each(check, cases)


def test_holdout_shipping_dates_do_not_leak_into_late_order_risk(
    spark, crowded, odd_dir, shop
):
    predicted = late_order_risk(crowded, odd_dir).drop("is_late").toArrow()
    assert np.isfinite(predicted["late_probability"].to_numpy()).all()
    holdout_keys = {
        (row["order_number"], row["country"]) for row in predicted.to_pylist()
    }
    tables = make_edge_case_tables()
    countries = {row["customer_key"]: row["country"] for row in tables["dim_customers"]}
    for row in tables["fact_sales"]:
        if (row["order_number"], countries.get(row["customer_key"])) in holdout_keys:
            row["shipping_date"] = None
    assert_tables_equal(
        late_order_risk(spark, shop.add(**tables)).drop("is_late"), predicted
    )


def split_purchases_at_cutoff(data_dir):
    """Return each customer's products first bought up to and after the cutoff, and the pre-cutoff popularity ranking."""
    sql = f"""
        SELECT customer_key, product_key, min(order_date) > '2024-12-31' AS later
        FROM {STAR_JOIN_SQL} WHERE order_date IS NOT NULL GROUP BY ALL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in query(data_dir, sql).to_pylist():
        (holdout if row["later"] else train)[row["customer_key"]].add(
            row["product_key"]
        )
    buyer_counts = Counter(key for keys in train.values() for key in keys)
    return (
        train,
        holdout,
        sorted(buyer_counts, key=lambda key: (-buyer_counts[key], key)),
    )


def collect_recommendations(df):
    recommendations = defaultdict(list)
    for row in df.toArrow().sort_by("position").to_pylist():
        recommendations[row["customer_key"]].append(row["product_key"])
        assert row["position"] == len(recommendations[row["customer_key"]])
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, supplied, out_dir):
    recommendations = collect_recommendations(
        product_recommendations(spark, supplied / "sf0.1", out_dir)
    )
    train, holdout, popular = split_purchases_at_cutoff(supplied / "sf0.1")
    assert {
        key: len(set(recommendations[key]) - train[key]) for key in recommendations
    } == dict.fromkeys(train, 10)

    def recommend_popular(buyer):
        return [
            key for key in popular[: len(train[buyer]) + 10] if key not in train[buyer]
        ][:10]

    hit_rates = [
        np.mean(
            [
                bool(holdout[buyer].intersection(recommend(buyer)))
                for buyer in holdout.keys() & train.keys()
            ]
        )
        for recommend in (recommendations.get, recommend_popular)
    ]
    assert hit_rates[0] > hit_rates[1]
    metrics = Store(spark, out_dir).read("product_recommendations_quality").first()
    assert [metrics.hit_rate, metrics.popular_hit_rate] == pytest.approx(hit_rates)


def test_recommendations_match_brute_force_ranking(
    spark, odd_dir, tmp_path, check_each
):
    def check(count):
        out_dir = str(tmp_path / str(count))
        recommendations = collect_recommendations(
            product_recommendations(spark, odd_dir, out_dir, count=count, passes=1)
        )
        groups = values(
            Store(spark, out_dir).read("product_recommendations_groups"),
            "customer_key",
            "taste",
        )
        train, _, popular = split_purchases_at_cutoff(odd_dir)
        buyer_counts = Counter(key for keys in train.values() for key in keys)
        group_counts = Counter(
            (groups[buyer], key) for buyer, keys in train.items() for key in keys
        )
        prior = PRIOR_PURCHASES / buyer_counts.total()
        for buyer, purchased in train.items():
            ranking = sorted(
                popular,
                key=lambda key: -group_counts[groups[buyer], key]
                - buyer_counts[key] * prior,
            )
            assert (
                recommendations[buyer]
                == [key for key in ranking if key not in purchased][:count]
            )

    check_each(check, [(3,), (40,)])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, supplied, out_dir, scale
):
    segmented = rfm_clusters(spark, supplied / scale, out_dir)
    features = segmented.drop("segment")
    assert_tables_equal(
        features,
        run_reference_sql(supplied / scale, "customer_base_metrics")
        .select(features.columns)
        .drop_null(),
    )
    assert_tables_equal(
        SegmentModel.load(Store(spark, out_dir)).assign(features), segmented
    )

    recency, orders, profit, segments = np.array(
        segmented.drop("customer_key").collect(), float
    ).T
    points = np.stack(
        [recency, np.log1p(orders), np.sign(profit) * np.log1p(np.abs(profit))], axis=1
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments.astype(int)]) ** 2).sum() <= 0.32 * (
        points**2
    ).sum()


def test_segments_do_not_depend_on_row_order(spark, crowded, odd_dir, shop):
    reversed_dir = shop.add(
        **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    assert_tables_equal(
        rfm_clusters(crowded, reversed_dir), rfm_clusters(spark, odd_dir)
    )


def test_identical_customers_share_a_segment(spark, shop):
    sales = [make_sale(customer=key) for key in range(3)]
    data_dir = shop.add(
        dim_customers=map(customer, range(3)),
        dim_products=[product()],
        fact_sales=sales,
    )
    assert values(rfm_clusters(spark, data_dir), "customer_key", "segment") == {
        0: 0,
        1: 0,
        2: 0,
    }


def test_category_forecast_is_flat_with_one_month_of_history(spark, shop):
    data_dir = shop.add(
        dim_products=[product(category=None)],
        fact_sales=[make_sale(order_date="2025-06-30")],
    )
    assert (
        category_profit_forecast(spark, data_dir)
        .agg(collect_list("forecast_profit"))
        .first()[0]
        == [6] * 6
    )


def test_stale_history_produces_six_finite_forecasts(spark, shop):
    sales = [make_sale(order_date=f"2022-0{month}-10") for month in range(1, 7)]
    forecast = category_profit_forecast(
        spark, shop.add(dim_products=[product()], fact_sales=sales)
    )
    assert values(forecast, "month_start", "forecast_profit") == {
        date(2025, month, 1): 6 for month in range(7, 13)
    }
