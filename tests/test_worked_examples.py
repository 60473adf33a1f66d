"""Test jobs against hand-calculated results. Order lines default to a sales amount of 10 and a cost of 4."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from starmart.jobs import JOBS
from tests.compare import values
from tests.shop import make_change, customer, product, make_reading, make_sale


@pytest.fixture
def run(spark, shop):
    def run_job(job, *sales, **tables):
        tables = {
            "dim_customers": [customer(1), customer(2)],
            "dim_products": [product(1), product(2)],
            **tables,
        }
        return JOBS[job](spark, shop.add(fact_sales=sales, **tables))

    return run_job


def make_shipped_sale(order_number, order_date, ship_days):
    return make_sale(
        order_number,
        order_date=order_date,
        shipping_date=date.fromisoformat(order_date) + timedelta(ship_days),
    )


def test_profit_bridge_splits_change_into_volume_price_and_range_effects(run):
    bridge_df = run(
        "profit_bridge",
        make_sale(order_date="2024-05-01", quantity=3, sales_amount=22),
        make_sale(order_date="2024-05-01", product=2),
        make_sale(order_date="2025-05-01", quantity=5, sales_amount=45),
        make_sale(order_date="2025-05-01", product=2, quantity=0),
    )
    # Product 1 gains 15, of which 6.67 is volume effect (two more units at the prior year's unit profit of 10/3).
    # Product 2 sells no units in 2025, so its lost profit is the range effect.
    assert values(
        bridge_df,
        "sales_year",
        "prev_profit",
        "profit",
        "volume_effect",
        "price_effect",
        "range_effect",
    ) == {
        2024: (0, 16, 0, 0, 16),
        2025: (16, 25, Decimal("6.67"), Decimal("8.33"), -6),
    }


def test_order_is_open_until_fully_shipped_and_overdue_after_seven_days(run):
    backlog_df = run(
        "open_order_backlog",
        make_shipped_sale("slow", "2025-01-01", 1),
        make_shipped_sale("slow", "2025-01-02", 8),
        make_shipped_sale("same day", "2025-01-05", 0),
        make_sale("lost", order_date="2020-12-30", shipping_date=None),
    )
    daily_counts = {
        str(day): row
        for day, row in values(
            backlog_df, "backlog_date", "open_orders", "overdue_orders"
        ).items()
    }
    assert len(daily_counts) == 5 * 365 + 1
    assert [
        daily_counts[day] for day in ("2021-01-01", "2021-01-06", "2021-01-07")
    ] == [(1, 0), (1, 0), (1, 1)]
    assert [daily_counts[f"2025-01-{day:02}"] for day in (1, 5, 8, 9, 10)] == [
        (2, 1),
        (2, 1),
        (2, 1),
        (2, 2),
        (1, 1),
    ]


def test_customer_lapses_after_twelve_months_and_is_not_new_on_reactivation(run):
    sales = [make_sale(order_date=day) for day in ("2023-01-31", "2024-03-01")] + [
        make_sale(customer=2, order_date="2023-02-01")
    ]
    counts_df = run("rolling_active_customers", *sales)
    monthly_counts = values(
        counts_df,
        "month_start",
        "active_customers",
        "new_customers",
        "lapsed_customers",
    )
    expected_2023 = [(1, 1, 0), (2, 1, 0), *[(2, 0, 0)] * 10]
    expected_2024 = [(1, 0, 1), (0, 0, 1), (1, 0, 0)]
    assert [
        monthly_counts[month] for month in sorted(monthly_counts)
    ] == expected_2023 + expected_2024


def test_rollup_counts_distinct_orders_at_each_level(run):
    sales = [
        make_sale("A"),
        make_sale("A", product=2),
        make_sale("B", customer=9, order_date="2025-02-01"),
        make_sale(order_date=None),
    ]
    rollup_df = run(
        "sales_rollup", *sales, dim_products=[product(1), product(2, subcategory=None)]
    )
    totals = {row[:6]: row[6:] for row in rollup_df.collect()}
    assert len(totals) == 4 + 4 + 7
    assert (
        totals[0, 0, None, None, None, None]
        == totals[1, 1, "Gear", None, 2025, None]
        == (2, 2, 3, 30, 18)
    )
    assert totals[1, 2, "Gear", None, 2025, 1] == (1, 1, 2, 20, 12)
    assert totals[2, 0, "Gear", None, None, None] == (1, 1, 1, 10, 6)


def test_sla_anomaly_baseline_excludes_scored_month(run):
    january_sales = [
        make_shipped_sale(f"J{i}", "2025-01-10", 8 if i < 18 else 7) for i in range(36)
    ]
    february_sales = [
        make_shipped_sale(f"F{i}", "2025-02-10", 8 if i < 1 else 7) for i in range(5)
    ]
    actual = values(
        run("sla_anomalies", *january_sales, *february_sales),
        "orders",
        "baseline_rate",
        "z_score",
        "is_anomaly",
    )
    # Expected z-scores: (18 - 7.2) / sqrt(36 * 0.2 * 0.8) and (1 - 2.5) / sqrt(5 * 0.5 * 0.5)
    assert actual == {36: (0.2, 4.5, True), 5: (0.5, -1.3416, False)}


def test_ship_days_percentiles_are_not_interpolated(run):
    sales = [
        make_shipped_sale(f"O{days}", "2025-01-10", days)
        for days in (-1, 2, 3, 4, 5, 6, 7, 8, 20, 90)
    ]
    percentiles_df = run(
        "ship_days_percentiles",
        *sales,
        make_shipped_sale("O90", "2025-01-10", 0),
        make_sale("open", shipping_date=None),
    )
    assert percentiles_df.collect() == [("Northland", 2025, 10, 5, 20, 90, 90)]


def test_order_line_uses_cost_as_of_order_time(run):
    sales_changes = [
        make_change(hour, "insert", make_sale(quantity=2), hour)
        for hour in (1, 2, 2, 4)
    ]
    product_changes = [
        make_change(1, "update", product(cost=3), 2, 99),
        make_change(2, "delete", product(), 3),
    ]
    product_changes.append(make_change(3, "insert", product(cost=1), 5))
    profit_df = run(
        "profit_at_order_time_cost",
        sales_feed=sales_changes,
        product_feed=product_changes,
    )
    actual = values(profit_df, "change_id", "cost_then", "profit_then", "profit_now")
    assert actual == {1: (4, 2, 8), 2: (3, 4, 8), 4: (None, None, 8)}


PROFILES = [
    customer(5, customer_id=1),
    customer(3, customer_id=1, customer_number="C1"),
    customer(4, customer_number="C1", first_name=" ÉVA", last_name="Oar"),
    customer(6, customer_number="", first_name="éva", last_name="OAR "),
    customer(7, customer_number="", first_name="Eva", last_name="Oar"),
]


def test_profiles_are_clustered_transitively_by_id_number_and_name(run):
    clusters_df = run("customer_identity_clusters", dim_customers=PROFILES)
    expected = dict.fromkeys([3, 4, 5, 6], (3, 4)) | {7: (7, 1)}
    assert (
        values(clusters_df, "customer_key", "cluster_key", "cluster_size") == expected
    )


def test_personas_aggregate_orders_across_linked_profiles(run):
    sales = [
        make_sale("A", customer=5),
        make_sale("A", customer=4),
        make_sale("B", customer=6, order_date="2025-03-01"),
    ]
    personas_df = run(
        "person_personas", *sales, make_sale("C", customer=7), dim_customers=PROFILES
    )
    actual = values(
        personas_df, "cluster_key", "total_orders", "total_profit", "rfm_code"
    )
    assert actual == {3: (2, 18, "222"), 7: (1, 6, "111")}


def test_frequent_itemsets_require_min_support_of_five_orders(run):
    subcategories = {1: "Paddles", 2: "Vests", 3: "Ropes", 4: None}
    baskets = [(1, 2)] * 4 + [(1, 1, 2, 3)] + [(1, 3)] * 3 + [(4,)]
    sales = [
        make_sale(f"O{i}", key) for i, basket in enumerate(baskets) for key in basket
    ]
    itemsets_df = run(
        "frequent_baskets",
        *sales,
        dim_products=[
            product(key, subcategory=name) for key, name in subcategories.items()
        ],
    )
    expected = [
        (["Paddles"], 1, 8, 1),
        (["Paddles", "Vests"], 2, 5, 0.625),
        (["Vests"], 1, 5, 0.625),
    ]
    assert sorted(itemsets_df.collect()) == expected


def test_elasticity_is_measured_within_products(run):
    # Doubling the price cuts product 1's quantity to a quarter and leaves product 2's unchanged.
    observations = [
        (1, 10, 4),
        (1, 20, 1),
        (2, 500, 3),
        (2, 1000, 3),
        (3, 7, 1),
        (3, 7, 9),
    ]
    sales = [
        make_sale(product=key, price=price, quantity=units)
        for key, price, units in observations
    ]
    assert run(
        "price_elasticity", *sales, dim_products=map(product, (1, 2, 3))
    ).collect() == [("Paddles", 2, 4, -1)]


def test_first_year_profit_is_attributed_to_each_entry_category(run):
    entry_sales = [make_sale(product=key, order_date="2023-01-01") for key in (1, 2)]
    repeat_sales = [
        make_sale(order_date="2024-01-01", sales_amount=104),
        make_sale(order_date="2024-01-02"),
    ]
    products = [product(1), product(2, category="Boats")]
    one_time_sale = make_sale(customer=2, order_date="2023-05-05")
    category_value_df = run(
        "entry_category_value",
        *entry_sales,
        *repeat_sales,
        one_time_sale,
        dim_products=products,
    )
    actual = values(
        category_value_df,
        "category",
        "customers",
        "returned_customers",
        "entry_profit",
        "later_profit",
    )
    assert actual == {"Gear": (2, 1, 12, 100), "Boats": (1, 1, 6, 100)}


def test_discounts_are_measured_against_most_frequent_price(run):
    leakage_df = run(
        "discount_leakage",
        make_sale(),
        make_sale(),
        make_sale(price=7, quantity=5),
        make_sale(price=12),
        make_sale(price=0),
    )
    assert leakage_df.collect() == [("Gear", 2025, 8, 5, 80, 15, 18.75)]


def test_loss_leader_pays_off_when_companion_profit_exceeds_loss(run):
    sales = [
        make_sale("A", 1),
        make_sale("A", 2),
        make_sale("A", 3),
        make_sale("B", 3),
        make_sale("C", 1),
    ]
    payoff_df = run(
        "loss_leader_payoff",
        *sales,
        dim_products=[product(1), product(2, cost=15), product(3, cost=13)],
    )
    actual = values(
        payoff_df,
        "product_key",
        "total_profit",
        "orders",
        "companion_profit",
        "pays_off",
    )
    assert actual == {2: (-5, 1, 6, True), 3: (-6, 2, 6, False)}


def test_ongoing_stockout_is_reported(run):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(200)]
    pre_stockout_sales = [
        make_sale(order_date=day, sales_amount=24) for day in days[:100]
    ]
    stockouts_df = run(
        "top_tier_stockouts",
        *pre_stockout_sales,
        *(make_sale(product=2, order_date=day) for day in days),
    )
    assert stockouts_df.collect() == [(1, days[99], None, 100, 50)]


def test_approx_quantiles_preserve_decimal_precision(run):
    amount = Decimal("1234567890123456.78")
    assert run(
        "approx_order_value_quantiles", make_sale(sales_amount=amount)
    ).collect() == [("Northland", 1, *[amount] * 3)]


def test_stock_levels_are_forward_filled_between_readings(run):
    readings = [
        make_reading(f"2025-11-{day}", units)
        for day, units in [(11, 9), (11, 6), (21, -2), (25, None)]
    ]
    sales = [
        make_sale(order_date="2025-11-10"),
        make_sale(order_date="2025-11-22", quantity=3),
    ]
    inventory_df = run(
        "inventory_working_capital",
        *sales,
        stock_levels=[*readings, make_reading("2025-12-31", 31, product=2)],
    )
    assert sorted(inventory_df.collect()) == [
        ("Long Tail", date(2025, 11, 1), 1, 0.5, 2, 8, 12, 1.5),
        ("Long Tail", date(2025, 12, 1), 1, 0, 0, 0, 0, None),
        ("Unsold", date(2025, 12, 1), 1, 1, 1, 4, 0, 0),
    ]
