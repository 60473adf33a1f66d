from datetime import date

import numpy as np
import pytest

from starmart.plans.products.marketing import (
    DONOR,
    RECEIVER,
    attribute_new_customers,
    marketing_reallocation,
    reallocate_budget,
)
from starmart.sources.tables import read_star
from tests.compare import run_reference_sql, values
from tests.shop import customer, product, make_sale

CANDIDATE_SCHEMA = "product_key long, role string, new_customers double, entry_profit double, order_profit double"


@pytest.mark.parametrize("star_profit", [-50.0, 100.0, 330.0, 5000.0])
def test_reallocation_maximizes_profit_within_budget_cut_limit(spark, star_profit):
    rows = [(1, DONOR, 40.0, 1000.0, None), (2, RECEIVER, 10.0, star_profit, None)]
    candidates = spark.createDataFrame(rows, CANDIDATE_SCHEMA)
    plan = values(
        reallocate_budget(candidates, 25.0, 0.5, 0.3),
        "role",
        "budget_change",
        "expected_profit_change",
    )
    transfers = np.linspace(0, 300, 30_001)
    gain = 1000 * (np.sqrt(1 - transfers / 1000) - 1) + star_profit * (
        np.sqrt(1 + transfers / 250) - 1
    )
    assert [plan[RECEIVER][0], -plan[DONOR][0]] == pytest.approx(
        [transfers[gain.argmax()]] * 2, abs=0.01
    )
    assert plan[RECEIVER][1] + plan[DONOR][1] == pytest.approx(gain.max(), abs=1e-6)


def test_receivers_are_funded_by_marginal_return_even_with_zero_initial_budget(spark):
    # Profit is a * sqrt(budget), with a = 10, 20, 10 and 1. The first three share 1,200 in proportion to a squared.
    rows = [
        (1, DONOR, 36.0, 300.0, None),
        (2, RECEIVER, 12.0, 20 * 300**0.5, None),
        (3, RECEIVER, 0.0, 0.0, 50.0),
        (4, RECEIVER, 4.0, 10.0, None),
    ]
    plan = reallocate_budget(
        spark.createDataFrame(rows, CANDIDATE_SCHEMA), 25.0, 0.5, 0.9
    )
    assert values(plan, "product_key", "budget_change") == pytest.approx(
        {1: -700, 2: 500, 3: 200, 4: 0}
    )


@pytest.mark.parametrize("role", [DONOR, RECEIVER])
def test_budget_is_unchanged_without_both_donor_and_receiver(spark, role):
    plan = reallocate_budget(
        spark.createDataFrame([(1, role, 40.0, 1000.0, None)], CANDIDATE_SCHEMA),
        25.0,
        0.5,
        0.3,
    )
    assert values(plan, "role", "budget_change") == {role: 0}


def test_new_customer_attribution_is_split_across_first_day_products(spark, shop):
    data_dir = shop.add(
        dim_customers=[customer(1), customer(2)],
        dim_products=[product(1), product(2)],
        fact_sales=[
            make_sale(product=1),
            make_sale(product=2, sales_amount=20),
            make_sale(product=2, order_date="2025-02-01"),
            make_sale(customer=2),
            make_sale(customer=2, order_date="2023-01-01"),
        ],
    )
    attribution = attribute_new_customers(
        *read_star(spark, data_dir), date(2024, 12, 31), date(2025, 12, 31)
    )
    assert values(attribution, "product_key", "new_customers", "entry_profit") == {
        1: (0.5, 6),
        2: (0.5, 16),
    }


def test_reallocation_preserves_total_budget_and_funds_only_rising_stars(
    spark, supplied
):
    plan = marketing_reallocation(spark, supplied / "sf0.01").toPandas()
    rising_stars = run_reference_sql(supplied / "sf0.01", "rising_stars")[
        "product_key"
    ].to_pylist()
    assert plan.budget_change.sum() == pytest.approx(0, abs=1e-6)
    assert plan.expected_profit_change.sum() > 0
    assert (
        set(plan.product_key[plan.budget_change > 0])
        <= set(rising_stars)
        == set(plan.product_key[plan.role == RECEIVER])
    )
