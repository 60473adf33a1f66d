"""Tests for the physical plan properties that let the jobs scale to large datasets."""

import re

import pytest

from starmart.plans.customers.wide_table import build_customer_360
from starmart.plans.ingest.loads import dq_csv_rejects
from starmart.plans.logistics.wide_table import build_country_logistics
from starmart.plans.products.wide_table import build_product_360
from starmart.plans.quality.rules import build_star_rule_sets
from starmart.plans.sales.trends import build_month_trends
from starmart.sources.store import Store
from starmart.sources.tables import read_star


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    sales, customers, products = read_star(spark, odd_dir)
    trends_plan = plan_of(build_month_trends(sales, products))
    assert "IsNotNull(order_date)" in trends_plan
    assert (
        "ReadSchema: struct<product_key:bigint,order_date:date,sales_amount:decimal(18,2),quantity:int>"
        in trends_plan
    )
    logistics_plan = plan_of(build_country_logistics(sales, customers))
    assert "IsNotNull(country)" in logistics_plan
    assert "sales_amount" not in logistics_plan


def test_dimension_is_broadcast_only_within_size_threshold(
    spark, crowded, odd_dir, plan_of
):
    assert "BroadcastHashJoin" in plan_of(
        build_country_logistics(*read_star(spark, odd_dir)[:2])
    )
    assert "Broadcast" not in plan_of(
        build_country_logistics(*read_star(crowded, odd_dir)[:2])
    )


def test_sales_are_preaggregated_before_joining_large_product_dimension(
    crowded, odd_dir, plan_of
):
    sales, _, products = read_star(crowded, odd_dir)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", plan_of(build_month_trends(sales, products))
    )
    assert shuffle_inputs and not any(
        "sales_amount" in columns for columns in shuffle_inputs
    )


def test_validation_report_reads_written_output_without_revalidating_facts(
    spark, odd_dir, out_dir
):
    rule_set = build_star_rule_sets(*read_star(spark, odd_dir))[0]
    files = rule_set.report(*rule_set.split(Store(spark, out_dir))).inputFiles()
    assert files and all(out_dir in file for file in files)


def test_scoring_does_not_shuffle_wide_customer_rows(spark, odd_dir, plan_of):
    plan = plan_of(build_customer_360(*read_star(spark, odd_dir)))
    assert not any(
        "customer_name" in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    )
    assert not re.search("Window|Python|CartesianProduct|NestedLoop", plan)


def test_cumulative_profit_avoids_single_partition_for_large_product_dimension(
    crowded, odd_dir, plan_of
):
    sales, _, products = read_star(crowded, odd_dir)
    plan = plan_of(build_product_360(sales, products))
    assert "windowspecdefinition(_slice" in plan
    assert not re.search(
        "SinglePartition|Coalesce|Python|CartesianProduct|NestedLoop", plan
    )


def test_csv_parsing_codegen_stays_below_jit_method_size_limit(spark, odd_dir, plan_of):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(dq_csv_rejects(spark, odd_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000
