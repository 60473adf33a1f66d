"""Tests for batch job outputs and recovery from interrupted runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.plans.customers.personas import SNAPSHOT_TABLE, backfill_persona_snapshots
from starmart.plans.publishing.dashboards import dashboard_hub_extracts
from starmart.plans.publishing.wide_tables import CONTROL_COLUMNS, publish_wide_tables
from starmart.plans.quality.rules import validate_star
from starmart.plans.sales.drilldown import sales_detail
from starmart.sources.schemas import SALES
from starmart.sources.store import Store
from starmart.sources.tables import SchemaMismatchError, validate_schema, read_table
from tests.compare import assert_matches_reference, run_reference_sql, values
from tests.shop import customer, product, make_sale


def test_restart_publishes_only_missing_tables(spark, odd_dir, out_dir, faults):
    with faults.stop(out_dir, at_commit=3):
        publish_wide_tables(spark, odd_dir, out_dir)
    partial_store = Store(spark, out_dir)
    assert len(partial_store.tables) == 2

    assert_matches_reference(
        publish_wide_tables(spark, odd_dir, out_dir), odd_dir, "publish_wide_tables"
    )
    assert Store(spark, out_dir).fingerprint(
        partial_store.tables
    ) == partial_store.fingerprint(partial_store.tables)
    for name in CONTROL_COLUMNS:
        assert_matches_reference(spark.table(name), odd_dir, name)
    assert {"Recency (Months)", "RFM Code", "Profit Contribution %"} < set(
        spark.table("customer_360_display").columns
    )


def test_new_input_or_as_of_date_republishes_tables(spark, shop, out_dir):
    data_dir = shop.add(
        dim_customers=[customer()], dim_products=[product()], fact_sales=[make_sale()]
    )
    publish_wide_tables(spark, data_dir, out_dir, database="reporting")
    shop.add(fact_sales=[make_sale("B")])
    totals = values(
        publish_wide_tables(spark, data_dir, out_dir), "table_name", "control_total"
    )
    assert totals == {
        "customer_360": 12,
        "product_360": 12,
        "month_trends": 12,
        "country_logistics": 2,
    }
    publish_wide_tables(
        spark, data_dir, out_dir, today=date(2025, 4, 1), database="reporting"
    )
    assert spark.table("customer_360").first().recency_months == 3
    assert (
        spark.newSession()
        .table("reporting.customer_360_display")
        .first()["Recency (Months)"]
        == 3
    )


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, odd_dir):
    sales = (
        read_table(spark, odd_dir, SALES).drop("price").withColumn("quantity", lit("1"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="quantity should be int but is string; price .* missing",
    ):
        validate_schema(sales, SALES)


def test_validation_quarantines_each_invalid_row_once_with_all_violations(
    spark, shop, out_dir
):
    data_dir = shop.add(
        dim_customers=[customer(1), customer(2), customer(2), customer(None)],
        dim_products=[product(1, maintenance="Y"), product(2, maintenance=None)],
        fact_sales=[
            make_sale("fine", customer=2, quantity=None),
            make_sale("twice", customer=9, quantity=0),
            make_sale(None, customer=None, shipping_date="2024-01-01"),
        ],
    )
    report = validate_star(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert values(store.read("fact_sales_valid"), "order_number", "customer_key") == {
        "fine": 2
    }
    assert values(
        store.read("fact_sales_quarantine"), "order_number", "broken_rules"
    ) == {
        "twice": ["unknown_customer", "nonpositive_quantity"],
        None: ["missing_order_number", "unknown_customer", "ship_before_order"],
    }
    assert values(
        store.read("dim_products_quarantine"), "product_key", "broken_rules"
    ) == {1: ["bad_maintenance"]}
    overall = values(
        report.filter("rule = 'any'"), "table_name", "checked_rows", "failed_rows"
    )
    assert overall == {
        "fact_sales": (3, 2),
        "dim_customers": (4, 3),
        "dim_products": (2, 1),
    }


def test_sales_detail_overwrites_only_requested_month_partition(spark, shop, out_dir):
    order_dates = ["2025-01-10", "2025-02-10", None]
    sales = [make_sale(order_date=day) for day in order_dates]
    data_dir = shop.add(
        dim_customers=[customer()], dim_products=[product()], fact_sales=sales
    )
    sales_detail(spark, data_dir, out_dir)
    shop.add(fact_sales=sales)
    monthly_counts = (
        sales_detail(spark, data_dir, out_dir, month=date(2025, 2, 20))
        .groupBy("month_start")
        .count()
    )
    assert values(monthly_counts, "month_start", "count") == {
        date(2025, 1, 1): 1,
        date(2025, 2, 1): 2,
        None: 1,
    }


def test_backfill_resumes_after_committed_snapshots(spark, odd_dir, out_dir, faults):
    def get_snapshot_dirs():
        return set(Store(spark, out_dir).folders(SNAPSHOT_TABLE))

    with faults.stop(out_dir, at_commit=2):
        backfill_persona_snapshots(spark, odd_dir, out_dir, months_per_commit=5)
    committed_dirs = get_snapshot_dirs()
    assert len(committed_dirs) == 5
    assert_matches_reference(
        backfill_persona_snapshots(spark, odd_dir, out_dir),
        odd_dir,
        "backfill_persona_snapshots",
    )
    all_dirs = get_snapshot_dirs()
    assert committed_dirs < all_dirs

    may = date(2025, 5, 1)
    backfill_persona_snapshots(
        spark, odd_dir, out_dir, first_month=may, last_month=may, rebuild=True
    )
    assert [path[-10:] for path in all_dirs - get_snapshot_dirs()] == ["2025-05-31"]


def test_dashboard_extracts_match_standalone_reports(spark, odd_dir, out_dir):
    row_counts = values(
        dashboard_hub_extracts(spark, odd_dir, out_dir), "table_name", "row_count"
    )
    reports = {
        "product_hub_products": "product_360",
        "product_hub_pareto_tiers": "pareto_tier_summary",
        "product_hub_categories": "category_performance",
        "product_hub_efficiency_fit": "margin_roi_correlation",
        "product_hub_rising_stars": "rising_stars",
        "product_hub_top_tier_watchlist": "top_tier_watchlist",
        "product_hub_long_tail": "long_tail_candidates",
        "operations_hub_customers": "customer_360",
        "operations_hub_personas": "persona_summary",
        "operations_hub_leaderboard": "country_leaderboard",
        "operations_hub_trends": "month_trends",
        "operations_hub_logistics": "country_logistics",
        "operations_hub_sla_breaches": "country_sla_breach",
    }
    store = Store(spark, out_dir)
    for table, report in reports.items():
        expected = run_reference_sql(odd_dir, report)
        assert row_counts[table] == expected.num_rows
        assert_matches_reference(
            store.read(table).toDF(*expected.column_names), odd_dir, report
        )
    for table in ("operations_hub_score_grid", "operations_hub_demographics"):
        assert (
            store.read(table).agg(F.sum("Customers")).first()[0]
            == row_counts["operations_hub_customers"]
        )
