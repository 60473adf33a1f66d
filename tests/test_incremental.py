"""Incremental loads must match a full rebuild despite out-of-order changes, duplicates and interruptions."""

import os
from datetime import date

import pytest

from starmart.jobs import JOBS
from starmart.plans.incremental.history import customer_country_history
from starmart.plans.incremental.live import live_wide_tables
from starmart.plans.incremental.merges import upsert_fact_sales
from starmart.plans.incremental.refresh import (
    refresh_country_logistics,
    refresh_month_trends,
)
from starmart.plans.ingest.loads import ingest_sales_csv
from starmart.plans.publishing.wide_tables import publish_wide_tables
from starmart.sources.schemas import FEEDS
from starmart.sources.store import Store
from tests.compare import assert_matches_reference, run_reference_sql, values
from tests.odd_shop import make_edge_case_tables
from tests.shop import Shop, make_change, customer, product, make_sale

# Each job, with the wide table it maintains and the star schema tables whose change feeds it consumes.
INCREMENTAL_JOBS = [
    ("upsert_fact_sales",),
    ("upsert_dim_customers",),
    ("customer_country_history",),
    (
        "refresh_customer_360",
        "customer_360",
        "fact_sales",
        "dim_customers",
        "dim_products",
    ),
    ("refresh_product_360", "product_360", "fact_sales", "dim_products"),
    ("refresh_month_trends", "month_trends", "fact_sales"),
    ("refresh_country_logistics", "country_logistics", "fact_sales", "dim_customers"),
]


def test_overlapping_out_of_order_loads_match_full_rebuild(
    spark, odd_dir, tmp_path, check_each
):
    tables = make_edge_case_tables()

    def sample_feeds(skip_offset):
        """Return two thirds of each feed. The feed rows are already in random order."""
        return {
            feed.name: [
                row for i, row in enumerate(tables[feed.name]) if i % 3 != skip_offset
            ]
            for feed in FEEDS
        }

    def check(job, wide_table=None, *source_tables):
        shop = Shop(tmp_path / job / "data")
        out_dir = str(tmp_path / job / "out")
        JOBS[job](spark, shop.add(**{**tables, **sample_feeds(0)}), out_dir)
        for feed_file in shop.folder.glob("*_feed.parquet/*"):
            feed_file.unlink()
        assert_matches_reference(
            JOBS[job](spark, shop.add(**sample_feeds(1)), out_dir), odd_dir, job
        )
        if wide_table:
            merged = {
                name: run_reference_sql(odd_dir, f"upsert_{name}").to_pylist()
                for name in source_tables
            }
            merged_dir = Shop(tmp_path / job / "merged").add(**{**tables, **merged})
            assert_matches_reference(
                Store(spark, out_dir).read(wide_table), merged_dir, wide_table
            )

    check_each(check, INCREMENTAL_JOBS)


def test_late_update_does_not_restore_deleted_row_and_null_keys_are_quarantined_once(
    spark, shop, out_dir
):
    null_key_change = make_change(9, "insert", make_sale(None))
    data_dir = shop.add(
        fact_sales=[make_sale("A"), make_sale("A"), make_sale("B")],
        sales_feed=[
            make_change(1, "delete", make_sale("A"), 5),
            null_key_change,
            null_key_change,
        ],
    )
    upsert_fact_sales(spark, data_dir, out_dir)
    shop.add(
        sales_feed=[
            make_change(2, "update", make_sale("A"), 4),
            make_change(3, "update", make_sale("B", quantity=7), 4),
        ]
    )
    assert values(
        upsert_fact_sales(spark, data_dir, out_dir),
        "order_number",
        "quantity",
        "change_id",
    ) == {"B": (7, 3)}
    assert values(
        Store(spark, out_dir).read("fact_sales_change_quarantine"), "change_id", "op"
    ) == {9: "insert"}


def test_late_changes_split_and_merge_validity_periods(spark, shop, out_dir):
    def apply_change(change_id, country, hour):
        data_dir = shop.add(
            customer_feed=[
                make_change(change_id, "update", customer(country=country), hour)
            ]
        )
        return values(
            customer_country_history(spark, data_dir, out_dir),
            "version",
            "country",
            "is_current",
        )

    shop.add(dim_customers=[customer(country="North")])
    assert apply_change(1, "North", hour=9) == {1: ("North", True)}
    assert apply_change(2, "South", hour=5) == {
        1: ("North", False),
        2: ("South", False),
        3: ("North", True),
    }
    assert apply_change(3, "North", hour=5) == {1: ("North", True)}


@pytest.mark.parametrize("takes_effect", [False, True])
def test_interrupted_refresh_applies_order_date_change_exactly_once(
    spark, shop, out_dir, takes_effect, faults
):
    data_dir = shop.add(
        dim_products=[product()],
        fact_sales=[
            make_sale("A"),
            make_sale("B", order_date="2025-02-10"),
            make_sale("C", order_date="2025-03-10"),
        ],
        sales_feed=[make_change(1, "update", make_sale("A", order_date="2025-03-01"))],
    )
    with faults.stop(out_dir, at_commit=2, takes_effect=takes_effect):
        refresh_month_trends(spark, data_dir, out_dir)
    months = values(
        refresh_month_trends(spark, data_dir, out_dir),
        "sales_month",
        "monthly_profit",
        "restated",
    )
    assert months == {2: (6, False), 3: (12, True)}


def test_refresh_rejects_changed_sla_days(spark, empty_dir, out_dir):
    refresh_country_logistics(spark, empty_dir, out_dir)
    with pytest.raises(ValueError, match="sla_days = 7, not 3"):
        refresh_country_logistics(spark, empty_dir, out_dir, sla_days=3)


def test_upsert_rejects_table_loaded_from_csv(spark, empty_dir, out_dir):
    ingest_sales_csv(spark, empty_dir, out_dir)
    with pytest.raises(ValueError, match="CSV extracts, not change feed"):
        upsert_fact_sales(spark, empty_dir, out_dir)


def test_refresh_is_visible_in_catalog_view_across_sessions(spark, shop, out_dir):
    data_dir = shop.add(
        dim_customers=[customer()],
        dim_products=[product()],
        fact_sales=[make_sale("A")],
    )
    publish_wide_tables(spark, data_dir, out_dir, database="refreshed")
    shop.add(sales_feed=[make_change(1, "insert", make_sale("B"))])
    refresh_month_trends(spark.newSession(), data_dir, out_dir)
    assert (
        spark.newSession().table("refreshed.month_trends").first().monthly_profit == 12
    )


def test_source_change_outside_feed_triggers_rebuild(spark, shop, out_dir):
    data_dir = shop.add(
        dim_products=[product()],
        fact_sales=[make_sale("A")],
        sales_feed=[make_change(1, "insert", make_sale("B"))],
    )
    for job in (refresh_month_trends, upsert_fact_sales):
        job(spark, data_dir, out_dir)
    shop.add(
        fact_sales=[make_sale("C"), make_sale("D")],
        sales_feed=[make_change(2, "delete", make_sale("C"))],
    )
    assert values(
        refresh_month_trends(spark, data_dir, out_dir), "monthly_profit", "old_profit"
    ) == {18: 18}
    assert set(
        values(upsert_fact_sales(spark, data_dir, out_dir), "order_number", "change_id")
    ) == set("ABD")


def test_live_tables_advance_atomically_and_update_ages_without_reading_facts(
    spark, shop, out_dir, faults
):
    def advance_to(as_of_date):
        live_wide_tables(
            spark,
            data_dir,
            out_dir,
            today=as_of_date,
            since=as_of_date,
            database="live",
        )

    def read_live_metrics():
        session = spark.newSession()
        profile = session.table("live.customer_360").first()
        month = session.table("live.month_trends").first()
        return profile.age, profile.total_profit, month.monthly_profit

    data_dir = shop.add(
        dim_customers=[customer(birthdate="1990-01-03")],
        dim_products=[product()],
        fact_sales=[make_sale("A")],
        sales_feed=[make_change(1, "insert", make_sale("B"), hour=1, delay_hours=23)],
        product_feed=[
            make_change(1, "update", product(cost=1), hour=30),
            make_change(2, "update", product(cost=9), 2, 50),
        ],
    )
    advance_to(date(2026, 1, 1))
    with faults.stop(out_dir, at_commit=1, takes_effect=True):
        advance_to(date(2026, 1, 2))
    assert read_live_metrics() == (35, 6, 6)

    # Deliberately corrupt the fact files so any read fails, preserving their size and timestamps.
    for file in (shop.folder / "fact_sales.parquet").iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    advance_to(date(2026, 1, 2))
    assert read_live_metrics() == (35, 18, 18)
    advance_to(date(2026, 1, 3))
    assert read_live_metrics() == (36, 18, 18)
    with pytest.raises(ValueError, match="already stands at 2026-01-03"):
        advance_to(date(2026, 1, 2))
