"""Tests for the wide sales fact and dashboard metrics on small inputs with known results."""

from collections import Counter
from datetime import date

from tests.compare import assert_same_rows, collect_tuples
from tests.made_up import (
    make_customer_row,
    make_fact_row,
    make_product_row,
    make_star_schema,
)
from tillstar.plans import marts
from tillstar.plans.dimensions import deduplicate_dimensions
from tillstar.plans.gold import (
    PROFITABILITY_TABLE,
    TOP_CUSTOMERS_TABLE,
    GoldRules,
    build_gold,
    sales_preview,
)
from tillstar.sources.inputs import read_star


def make_rows_with_amounts(*amounts, **overrides):
    return [
        make_fact_row(sales_amount=s, profit_amount=p, **overrides) for s, p in amounts
    ]


def test_line_margin_is_zero_without_sales_and_null_without_profit(spark):
    star = make_star_schema(
        spark, make_rows_with_amounts((None, 1), (0, 1), (2, None), (3, 1))
    )
    assert_same_rows(
        marts.fact_sales(star).select("sales_amount", "profit_margin_pct"),
        [(None, 0.0), (0.0, 0.0), (2.0, None), (3.0, 33.33)],
    )


def test_keeps_fact_rows_with_unmatched_dimension_keys(spark):
    line = make_fact_row(customer_key="?", product_key=None, ship_date=date(2023, 1, 1))
    sales_df = marts.fact_sales(
        make_star_schema(spark, [line], products=[make_product_row(product_key=None)])
    )
    result_df = sales_df.select(
        "region", "product_name", "delivery_days", "discounted_sales_amount"
    )
    assert collect_tuples(result_df) == [(None, None, -2, 90.0)]


def test_duplicate_dimension_keys_fan_out_unless_deduplicated_to_min_row(spark):
    star = make_star_schema(
        spark,
        [make_fact_row()],
        [
            make_customer_row(customer_id_raw=None, region="A"),
            make_customer_row(region="B"),
        ],
        [make_product_row(product_name="Pad"), make_product_row(product_name="Block")],
    )
    assert marts.fact_sales(star).count() == 4
    deduplicated_df = marts.fact_sales(deduplicate_dimensions(star))
    assert collect_tuples(deduplicated_df.select("region", "product_name")) == [
        ("B", "Block")
    ]


def test_preview_is_subset_of_wide_fact(spark, awkward_dir):
    preview_df = sales_preview(spark, awkward_dir)
    sales_df = marts.fact_sales(read_star(spark, awkward_dir)).select(
        preview_df.columns
    )
    row_counts = Counter(map(repr, collect_tuples(preview_df)))
    assert row_counts.total() == 5 and row_counts <= Counter(
        map(repr, collect_tuples(sales_df))
    )


def test_kpi_margin_averages_line_margins_and_group_margin_is_ratio_of_totals(spark):
    sales_df = marts.fact_sales(
        make_star_schema(spark, make_rows_with_amounts((100, 50), (300, 30)))
    )
    assert marts.kpis(sales_df).withColumnsRenamed(
        marts.KPI_CAPTIONS
    ).first().asDict() == {
        "Total Revenue": 400,
        "Total Profit": 80,
        "Avg Profit Margin %": 30,
        "Total Orders": 1,
        "Avg Delivery Days": 4,
    }
    assert collect_tuples(marts.profitability(sales_df)) == [
        ("Office", "Paper", 400, 80, 2, 20)
    ]


def test_lowest_margins_excludes_groups_with_null_margin(spark):
    lines = make_rows_with_amounts((0, 1), product_key="free") + make_rows_with_amounts(
        (10, None), (None, 1)
    )
    totals_df = marts.profitability(marts.fact_sales(make_star_schema(spark, lines)))
    assert totals_df.count() == 2
    assert collect_tuples(marts.lowest_margins(totals_df)) == [
        (1, "Office", "Paper", 10, 1, 2, 10)
    ]


def test_top_customers_breaks_ties_by_customer_key(spark):
    lines = [make_fact_row(customer_key=f"c{number:02}") for number in range(12, 0, -1)]
    top_customers_df = marts.top_customers(
        marts.fact_sales(make_star_schema(spark, lines)), 2023
    )
    assert collect_tuples(top_customers_df.select("rank", "customer_key")) == [
        (n, f"c{n:02}") for n in range(1, 11)
    ]


def test_shipment_only_year_has_no_top_customers_unless_skipped(spark, warehouse):
    line = make_fact_row(order_date=date(2017, 12, 30), ship_date=date(2018, 1, 3))
    star = make_star_schema(
        spark,
        [line],
        products=[make_product_row(), make_product_row(product_name="Pad")],
    )

    assert build_gold(warehouse, star)["latest_year"] == 2018
    assert warehouse.table("gold", TOP_CUSTOMERS_TABLE).read().isEmpty()
    assert (
        warehouse.table("gold", PROFITABILITY_TABLE).read().first().total_sales == 200
    )

    corrected_rules = GoldRules(one_row_per_key=True, latest_year_with_orders=True)
    assert build_gold(warehouse, star, corrected_rules)["latest_year"] == 2017
    assert (
        warehouse.table("gold", TOP_CUSTOMERS_TABLE).read().first().total_spend == 100
    )
