"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from tillstar.analytics import customers, profitability
from tillstar.plans import marts, silver
from tillstar.plans.cleaning import valid_sales_lines
from tillstar.quality.landing import landing_header_audit
from tillstar.sources.inputs import read_star, read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def star(spark, sample_dir):
    return read_star(spark, sample_dir)


@pytest.fixture
def lines(spark, sample_dir):
    return valid_sales_lines(read_table(spark, sample_dir, "raw_order_lines"))


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall("ReadSchema: (.*)", plan)
    ]


def test_cleaning_and_header_audit_avoid_shuffles_and_python_udfs(
    spark, sample_dir, lines, plan_of
):
    for df in (silver.order_fact(lines), landing_header_audit(spark, sample_dir)):
        assert not re.search("Exchange|Python|Arrow", plan_of(df))


def test_dimensions_scan_only_required_columns(lines, plan_of):
    products_df = silver.product_dimension(lines)
    dates_df = silver.date_dimension(lines)
    assert get_scanned_columns(plan_of(products_df)) == [
        {"product_id", "product_name", "category", "sub_category", "quantity"}
    ]
    assert get_scanned_columns(plan_of(dates_df)) == [
        {"order_date", "ship_date", "quantity"}
    ]


def test_aggregates_prune_unused_wide_fact_columns(star, plan_of):
    assert get_scanned_columns(
        plan_of(marts.shipping_by_region(marts.fact_sales(star)))
    )[1:] == [
        {"date_key"},
        {"customer_key", "region"},
        {"product_key"},
    ]


def test_small_dimensions_join_without_shuffling_the_fact(star, plan_of):
    assert "hashpartitioning" not in plan_of(marts.fact_sales(star))


def test_large_dimensions_join_on_salted_keys(star, plan_of, as_if_large):
    plan = plan_of(marts.fact_sales(star))
    for join_key in ("customer_key", "product_key"):
        assert re.search(rf"hashpartitioning\({join_key}#\d+, _salt", plan)


def test_shipments_are_aggregated_before_joining_large_customer_dimension(
    star, plan_of, as_if_large
):
    plan = plan_of(marts.shipping_performance(marts.shipment_counts_from_star(star)))
    assert re.search(
        r"Keys \[3\]: \[shipping_mode#\d+, delivery_days#\d+, customer_key#", plan
    )
    assert not re.search(r"hashpartitioning\(customer_key#\d+, _salt", plan)


def test_preview_pushes_down_key_filters_to_dimension_scans(star, plan_of, as_if_large):
    plan = plan_of(marts.preview(star))
    for join_key in ("customer_key", "product_key"):
        assert re.search(rf"PushedFilters: .*(In|EqualTo)\({join_key},", plan)


def test_top_customers_pushes_down_year_filter_and_limits_before_ranking(star, plan_of):
    plan = plan_of(
        marts.top_customers(marts.fact_sales(marts.filter_to_year(star, 2019)), 2019)
    )
    assert "GreaterThanOrEqual(order_date_key,2019" in plan
    assert re.search(r"Window \(\d+\)\s+\+- TakeOrderedAndProject", plan)


def test_rankings_apply_window_group_limit_before_shuffle(star, plan_of):
    for df in (
        customers.top_accounts(star.fact_orders, star.dim_customers),
        profitability.worst_products(star.fact_orders, star.dim_products),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(df))
