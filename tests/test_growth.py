"""Total and per-task shuffle volume of the jobs when no table is small enough to broadcast."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from starmart.jobs import JOBS
from starmart.operators.pagerank import cooccurrence_pagerank
from starmart.plans.customers.wide_table import aggregate_by_customer
from starmart.plans.logistics.wide_table import build_country_logistics
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_star
from tests.compare import assert_matches_reference
from tests.shop import make_change, customer, product, make_reading, make_sale
from tests.work import shuffled_rows

LINES = 20_000
CUSTOMERS = 200
PRODUCTS = 300
ROWS_PER_TASK = 2048


@pytest.fixture
def tight(spark):
    """A session with few shuffle partitions, targeting about `ROWS_PER_TASK` rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    return session


@pytest.fixture
def busy_dir(shop):
    """A synthetic dataset of ten-line orders, where the first line is always for product 0."""
    rng, sales = Random(0), []
    for order in range(LINES // 10):
        order_date = date(2024, 3, 1) + timedelta(rng.randrange(400))
        dates = {
            "order_date": order_date,
            "shipping_date": order_date + timedelta(rng.randrange(12)),
        }
        sales += [
            make_sale(f"O{order}", key, order % CUSTOMERS, **dates)
            for key in [0, *rng.sample(range(PRODUCTS), 9)]
        ]
    return shop.add(
        fact_sales=sales,
        dim_customers=[
            customer(key, country=f"Land {key % 3}") for key in range(CUSTOMERS)
        ],
        dim_products=[
            product(key, subcategory=f"Kind {key % 20}") for key in range(PRODUCTS)
        ],
        stock_levels=[
            make_reading("2021-12-31", key % 7, key) for key in range(PRODUCTS)
        ],
    )


def test_small_change_batch_updates_live_tables_without_shuffling_facts(
    tight, shop, busy_dir, out_dir, tmp_path
):
    JOBS["live_wide_tables"](tight, busy_dir, out_dir, today=date(2026, 1, 31))
    changes = [
        make_change(1, "delete", make_sale("O1", 0), 800),
        make_change(2, "update", make_sale("O2", 0, quantity=3), 800),
    ]
    shop.add(
        sales_feed=changes,
        customer_feed=[make_change(1, "update", customer(5, country="Land 0"), 800)],
    )
    with shuffled_rows(tight, tmp_path) as rows_by_task:
        states = JOBS["live_wide_tables"](tight, busy_dir, out_dir)
    assert_matches_reference(states, busy_dir, "live_wide_tables")
    assert 0 < sum(rows_by_task) < LINES


def test_recommendations_do_not_expand_each_purchase_to_ten_ranks(
    tight, shop, tmp_path
):
    rng, num_purchases = Random(0), 2000
    data_dir = shop.add(
        fact_sales=[
            make_sale("A", key, key % 20, order_date="2024-05-01")
            for key in rng.sample(range(5000), num_purchases)
        ],
        dim_customers=map(customer, range(20)),
        dim_products=map(product, range(5000)),
    )
    with shuffled_rows(tight, tmp_path) as rows_by_task:
        recommendations = JOBS["product_recommendations"](tight, data_dir, passes=0)
    assert (
        recommendations.select("customer_key", "product_key").distinct().count()
        == 10 * 20
    )
    assert 0 < sum(rows_by_task) < 30 * num_purchases


def assert_tasks_stay_small(job, session, data_dir, scratch_dir):
    with shuffled_rows(session, scratch_dir) as rows_by_task:
        result = JOBS[job](session, data_dir).toArrow()
    assert 0 < max(rows_by_task) < 3 * ROWS_PER_TASK
    return result


def test_stock_timelines_keep_task_size_bounded(tight, busy_dir, tmp_path):
    result = assert_tasks_stay_small(
        "inventory_working_capital", tight, busy_dir, tmp_path
    )
    assert_matches_reference(result, busy_dir, "inventory_working_capital")


def test_rollup_distinct_counts_keep_task_size_bounded(tight, busy_dir, tmp_path):
    assert_matches_reference(
        assert_tasks_stay_small("sales_rollup", tight, busy_dir, tmp_path),
        busy_dir,
        "sales_rollup",
    )


def test_pagerank_iterations_do_not_reshuffle_memberships(tight, tmp_path):
    pairs = tight.range(LINES).selectExpr(
        "id div 2 AS group", "int(sqrt(pmod(hash(id), 400))) * 2 + id % 2 AS item"
    )
    memberships = materialize(pairs.selectExpr("*", "2 AS group_size"))
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    with shuffled_rows(tight, tmp_path) as rows_by_task:
        scores = cooccurrence_pagerank(memberships).collect()
    assert sum(row.score for row in scores) == pytest.approx(1, rel=0.001)
    assert 0 < sum(rows_by_task) < 2 * LINES


def test_best_seller_cost_update_does_not_reaggregate_all_buyers(
    tight, shop, busy_dir, out_dir, tmp_path
):
    shop.add(
        fact_sales=[
            make_sale("X", 0, 1, sales_amount=None),
            make_sale("Y", 0, 2, quantity=None),
        ]
    )
    JOBS["refresh_customer_360"](tight, busy_dir, out_dir)
    shop.add(product_feed=[make_change(1, "update", product(0, cost=400.25))])
    with shuffled_rows(tight, tmp_path) as rows_by_task:
        result = JOBS["refresh_customer_360"](tight, busy_dir, out_dir)
    assert not result.isEmpty()
    assert_matches_reference(result, busy_dir, "refresh_customer_360")
    assert 0 < sum(rows_by_task) < LINES


def test_joining_sales_to_both_dimensions_keeps_task_size_bounded(
    tight, busy_dir, tmp_path
):
    assert (
        assert_tasks_stay_small("late_order_risk", tight, busy_dir, tmp_path).num_rows
        > 0
    )


def test_country_logistics_keeps_task_size_bounded(tight, busy_dir, tmp_path):
    result = assert_tasks_stay_small("country_logistics", tight, busy_dir, tmp_path)
    assert_matches_reference(result, busy_dir, "country_logistics")


def test_joining_few_orders_to_many_customers_keeps_task_size_bounded(
    tight, shop, tmp_path
):
    data_dir = shop.add(
        fact_sales=[make_sale("A"), make_sale("B", customer=7)],
        dim_customers=map(customer, range(LINES)),
    )
    result = assert_tasks_stay_small("order_fulfilment", tight, data_dir, tmp_path)
    assert_matches_reference(result, data_dir, "order_fulfilment")


def test_large_streaming_batch_keeps_task_size_bounded(tight, busy_dir, tmp_path):
    result = assert_tasks_stay_small(
        "stream_country_logistics", tight, busy_dir, tmp_path
    )
    assert_matches_reference(result, busy_dir, "stream_country_logistics")


def test_customer_totals_shuffle_each_row_once_and_handle_skew(tight, shop, tmp_path):
    buyers = [0 if i < LINES // 2 else 1 + i % 4000 for i in range(LINES)]
    sales_rows = [make_sale(f"O{i}", customer=buyer) for i, buyer in enumerate(buyers)]
    sales, _, products = read_star(
        tight, shop.add(fact_sales=sales_rows, dim_products=[product()])
    )
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    tight.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with shuffled_rows(tight, tmp_path) as rows_by_task:
        totals = aggregate_by_customer(sales, products).collect()
    expected = sorted(
        (buyer, order_count, 6 * order_count)
        for buyer, order_count in Counter(buyers).items()
    )
    assert (
        sorted((row.customer_key, row.total_orders, row.total_profit) for row in totals)
        == expected
    )
    assert 0 < sum(rows_by_task) < 1.1 * LINES
    assert max(rows_by_task) < 3 * ROWS_PER_TASK


@pytest.mark.parametrize("buyers", [1, 500])
def test_customers_are_not_broadcast_when_uncompressed_size_exceeds_threshold(
    tight, shop, buyers, capsys
):
    sales = [make_sale(f"O{i}", customer=i % buyers) for i in range(500)]
    data_dir = shop.add(fact_sales=sales, dim_customers=map(customer, range(LINES)))
    tight.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    logistics = build_country_logistics(*read_star(tight, data_dir)[:2])
    assert_matches_reference(logistics.toArrow(), data_dir, "country_logistics")
    logistics.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_grouping_skewed_orders_keeps_task_size_bounded(tight, shop, tmp_path):
    order_numbers = [*(f"O{i}" for i in range(LINES)), *["Huge", None] * (LINES // 2)]
    data_dir = shop.add(
        fact_sales=[
            make_sale(order_number, customer=i % CUSTOMERS)
            for i, order_number in enumerate(order_numbers)
        ],
        dim_customers=[
            customer(key, country=f"Land {key % 3}") for key in range(CUSTOMERS)
        ],
    )
    result = assert_tasks_stay_small("order_fulfilment", tight, data_dir, tmp_path)
    assert_matches_reference(result, data_dir, "order_fulfilment")


def test_merging_batch_into_many_existing_orders_keeps_task_size_bounded(
    tight, shop, out_dir, tmp_path
):
    def append_batch(shipping_date):
        sales = (
            make_sale(f"O{i}", customer=i % CUSTOMERS, shipping_date=shipping_date)
            for i in range(LINES)
        )
        return shop.add(fact_sales=sales)

    shop.add(dim_customers=map(customer, range(CUSTOMERS)))
    JOBS["stream_country_logistics"](tight, append_batch("2025-01-12"), out_dir)
    data_dir = append_batch("2025-01-20")
    with shuffled_rows(tight, tmp_path) as rows_by_task:
        result = JOBS["stream_country_logistics"](tight, data_dir, out_dir)
    assert_matches_reference(result, data_dir, "stream_country_logistics")
    assert 0 < max(rows_by_task) < 3 * ROWS_PER_TASK
