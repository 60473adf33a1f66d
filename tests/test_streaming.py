from datetime import date

import pytest

from starmart.jobs import JOBS
from starmart.streaming.feeds import stream_hourly_sales, stream_sla_alerts
from starmart.streaming.stock import stream_reorder_alerts
from tests.compare import assert_matches_reference, values
from tests.odd_shop import make_edge_case_tables
from tests.shop import Shop, make_change, customer, product, make_reading, make_sale

SOURCES = {
    "stream_monthly_profit": "fact_sales",
    "stream_product_tiers": "fact_sales",
    "stream_country_logistics": "fact_sales",
    "stream_customer_kpis": "fact_sales",
    "stream_hourly_sales": "sales_feed",
    "stream_sla_alerts": "sales_feed",
    "stream_csv_ingest": "sales_csv",
    "stream_reorder_alerts": "stock_levels",
}


def test_results_match_reference_across_batches_and_restarts(
    spark, tmp_path, faults, check_each
):
    def check_job(job, source):
        shop = Shop(tmp_path / job / "data")
        out_dir = str(tmp_path / job / "out")
        tables = make_edge_case_tables()
        first_batch, second_batch, third_batch = (
            tables[source][start::3] for start in (2, 0, 1)
        )
        data_dir = shop.add(**{**tables, source: first_batch})
        assert_matches_reference(JOBS[job](spark, data_dir, out_dir), data_dir, job)

        shop.add(**{source: second_batch})
        for takes_effect in (False, True):
            with faults.stop(out_dir, at_commit=1, takes_effect=takes_effect):
                JOBS[job](spark, data_dir, out_dir)
        shop.add(**{source: third_batch})
        assert_matches_reference(JOBS[job](spark, data_dir, out_dir), data_dir, job)

    check_each(check_job, SOURCES.items())


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sales_feed"):
        stream_hourly_sales(spark, str(tmp_path))


def test_cdc_updates_and_deletes_retract_sla_alerts(spark, shop, out_dir):
    def run_batch(*changes):
        alerts_df = stream_sla_alerts(
            spark, shop.add(sales_feed=changes), out_dir, sla_days=3
        )
        return values(alerts_df, "order_number", "max_days", "status")

    def make_line(order_number, shipping_date):
        return make_sale(
            order_number, order_date="2026-02-20", shipping_date=shipping_date
        )

    shop.add(dim_customers=[customer()])
    open_alerts = run_batch(
        make_change(1, "insert", make_line("A", None)),
        make_change(2, "insert", make_line("B", None)),
    )
    assert open_alerts == {"A": (8, "overdue"), "B": (8, "overdue")}
    shipped_alerts = run_batch(
        make_change(3, "update", make_line("A", "2026-02-24"), 1),
        make_change(4, "update", make_line("B", "2026-02-23"), 1),
    )
    assert shipped_alerts == {"A": (4, "shipped_late")}
    assert (
        run_batch(
            make_change(5, "delete", make_line("A", None), 2),
            make_change(6, "update", make_line("B", None), 0.5),
        )
        == {}
    )


def test_unshipped_order_becomes_overdue_without_new_events(spark, shop, out_dir):
    data_dir = shop.add(
        sales_feed=[
            make_change(
                1, "insert", make_sale(order_date="2026-03-01", shipping_date=None)
            )
        ]
    )

    def get_alerts_as_of(day):
        return values(
            stream_sla_alerts(spark, data_dir, out_dir, today=date(2026, 3, day)),
            "order_number",
            "max_days",
        )

    assert [get_alerts_as_of(day) for day in (8, 9, 12)] == [{}, {"A": 8}, {"A": 11}]


def test_reorder_alerts_use_latest_reading_and_lead_time(spark, shop, out_dir):
    def run_batch(*readings, lead_days=7):
        alerts_df = stream_reorder_alerts(
            spark, shop.add(stock_levels=readings), out_dir, lead_days=lead_days
        )
        return values(alerts_df, "product_key", "status", "days_of_cover")

    # Product 1 is Top Tier and sells one unit a day on average. Its safety stock is 83.2 and its reorder point is 90.2.
    sales = [make_sale(quantity=365, sales_amount=1467), make_sale(product=2)]
    shop.add(dim_products=[product(1), product(2)], fact_sales=sales)
    assert run_batch(
        make_reading("2025-12-01", 90), make_reading("2025-12-01", 0, product=2)
    ) == {1: ("reorder", 90)}
    assert run_batch(
        make_reading("2025-12-01", -2), make_reading("2025-12-09", None)
    ) == {1: ("out", 0)}
    assert (
        run_batch(make_reading("2025-12-03", 91), make_reading("2025-12-02", 0)) == {}
    )
    assert run_batch(lead_days=14) == {1: ("below_buffer", 91)}
