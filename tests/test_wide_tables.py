"""Test the four wide tables against hand-calculated results on small inputs."""

from datetime import date

import pytest

from starmart.plans.customers.wide_table import customer_360
from starmart.plans.logistics.wide_table import country_logistics
from starmart.plans.products.wide_table import product_360
from starmart.plans.sales.trends import month_trends, month_trends_calendar
from tests.compare import values
from tests.shop import customer, product, make_sale


def test_customer_360_metrics(spark, shop):
    data_dir = shop.add(
        dim_customers=[
            customer(1, last_name=None),
            customer(2),
            customer(3, country=None),
            customer(4),
        ],
        dim_products=[product(1, cost=4), product(2, cost=None)],
        fact_sales=[
            make_sale("A", order_date="2024-11-30", sales_amount=30, quantity=2),
            make_sale("B", order_date="2025-01-31"),
            make_sale("B", product=2, order_date="2025-01-31", sales_amount=20),
            make_sale("C", product=99, sales_amount=1000),
            make_sale("D", customer=2, sales_amount=16),
            make_sale(None, customer=3, order_date=None),
            make_sale("E", customer=99),
        ],
    )
    customers_df = customer_360(spark, data_dir, today=date(2025, 2, 1))

    def collect_by_customer(*columns):
        return values(customers_df, "customer_key", *columns)

    assert collect_by_customer("customer_name", "age", "age_group")[1] == (
        "Ann ",
        34,
        "30-39",
    )
    assert collect_by_customer("total_orders", "total_items") == {
        1: (2, 4),
        2: (1, 1),
        3: (0, 1),
    }
    assert collect_by_customer("total_revenue", "total_profit") == {
        1: (60, 28),
        2: (16, 12),
        3: (10, 6),
    }
    assert collect_by_customer("recency_months", "lifespan_months") == {
        1: (1, 2),
        2: (1, 0),
        3: (None, None),
    }
    assert collect_by_customer("avg_order_value", "avg_monthly_spend") == {
        1: (30, 30),
        2: (16, 16),
        3: (None, None),
    }
    assert collect_by_customer("country_total_profit", "profit_contribution_pct") == {
        1: (40, 70),
        2: (40, 30),
        3: (6, 100),
    }
    # Recency ties are broken by customer key, and a null last order date ranks as the most recent.
    assert collect_by_customer("rfm_code") == {1: "133", 2: "222", 3: "311"}


def test_tied_customers_fill_lowest_quintiles_first(crowded, shop):
    keys = range(1, 8)
    sales = [make_sale(customer=key) for key in keys]
    data_dir = shop.add(
        dim_customers=map(customer, keys), dim_products=[product()], fact_sales=sales
    )
    rfm_codes = values(customer_360(crowded, data_dir), "customer_key", "rfm_code")
    assert [rfm_codes[key] for key in keys] == [
        "111",
        "111",
        "222",
        "222",
        "333",
        "444",
        "555",
    ]


def test_cumulative_profit_exceeds_100_percent_before_loss_making_products(spark, shop):
    cost_and_revenue = {
        1: (100, 180),
        2: (0, 15),
        3: (30, 45),
        4: (30, 20),
        5: (None, 70),
    }
    data_dir = shop.add(
        dim_products=[
            product(6),
            *(product(key, cost=cost) for key, (cost, _) in cost_and_revenue.items()),
        ],
        fact_sales=[
            make_sale(product=key, customer=None, sales_amount=revenue)
            for key, (_, revenue) in cost_and_revenue.items()
        ],
    )
    columns = (
        "total_profit",
        "roi_pct",
        "cumulative_profit_pct",
        "product_status",
        "pareto_tier",
    )
    assert values(product_360(spark, data_dir), "product_key", *columns) == {
        1: (80, 80, 80, "Excellent Efficiency", "Top Tier"),
        2: (15, None, 95, "Low Efficiency", "Mid Tier"),
        3: (15, 50, 110, "High Efficiency", "Long Tail"),
        4: (-10, -33.33, 100, "LOSS LEADER", "Loss Leader"),
        5: (None, None, 100, "Low Efficiency", "Long Tail"),
    }


def test_product_profit_includes_cost_of_lines_with_null_amount(spark, shop):
    data_dir = shop.add(
        dim_products=[product(cost=4)],
        fact_sales=[make_sale(), make_sale(sales_amount=None)],
    )
    assert values(
        product_360(spark, data_dir), "product_key", "order_count", "total_profit"
    ) == {1: (1, 2)}


def test_only_calendar_trends_fill_missing_months(spark, shop):
    profits = {"2025-01-05": -50, "2025-03-05": 100, "2025-04-05": 125, None: 999}
    sales = [
        make_sale(order_date=day, sales_amount=profit)
        for day, profit in profits.items()
    ]
    data_dir = shop.add(dim_products=[product(cost=0)], fact_sales=sales)
    columns = ("sales_month", "monthly_profit", "mom_growth_pct")
    assert values(month_trends(spark, data_dir), *columns) == {
        1: (-50, None),
        3: (100, -300),
        4: (125, 25),
    }
    calendar_trends = values(month_trends_calendar(spark, data_dir), *columns)
    assert calendar_trends == {
        1: (-50, None),
        2: (0, -100),
        3: (100, None),
        4: (125, 25),
    }


@pytest.mark.parametrize(("sla_days", "late_orders"), [(7, 2), (6, 3)])
def test_country_logistics_uses_max_shipping_days_per_order(
    spark, shop, sla_days, late_orders
):
    data_dir = shop.add(
        dim_customers=[
            customer(1),
            customer(2, country="Eastmark"),
            customer(3, country=None),
        ],
        fact_sales=[
            make_sale("split", shipping_date="2025-01-13"),
            make_sale("split", shipping_date="2025-01-19"),
            make_sale("split", customer=2),
            make_sale("seventh day", shipping_date="2025-01-17"),
            make_sale("unshipped", shipping_date=None, quantity=2),
            make_sale(None, shipping_date="2025-01-18"),
            make_sale("nowhere", customer=3),
        ],
    )
    logistics_df = country_logistics(spark, data_dir, sla_days=sla_days)
    assert values(logistics_df, *logistics_df.columns) == {
        "Northland": (8, late_orders, late_orders / 3, 3, 6, 2),
        "Eastmark": (2, 0, 0, 1, 1, 1),
    }
