"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import query, collect_tuples
from tests.made_up import make_bronze_row
from tillstar.analytics import sketches
from tillstar.analytics.duckdb_sql import ENRICHED_LINES
from tillstar.functions.duckdb_sql import total
from tillstar.plans.duckdb_sql import VALID_LINES


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_best_sellers(estimates, exact_counts):
    line_count = sum(exact_counts.values())
    reported_products = {product for product, *_ in estimates}
    assert reported_products >= {
        product
        for product, count in exact_counts.items()
        if count >= 0.005 * line_count
    }
    for product, estimate, total_lines in estimates:
        assert total_lines == line_count and exact_counts[product] >= 0.004 * line_count
        assert estimate == pytest.approx(exact_counts[product], abs=0.001 * line_count)


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    sql = f"""
        SELECT 2 - bit_count(grouping(region, order_month)), region, order_month, count(*),
            count(DISTINCT order_id), count(DISTINCT customer_key)
        FROM {ENRICHED_LINES} WHERE order_date IS NOT NULL
        GROUP BY ROLLUP (region, order_month) HAVING count(*) > 0"""
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in query(data_dir, sql)
    }
    estimates = collect_tuples(
        sketches.approx_distinct_orders_customers(spark, data_dir)
    )
    assert {row[:4]: row[4:] for row in estimates} == expected
    assert len(estimates) == len(expected)


def test_order_value_quantiles_are_within_half_a_percentile(spark, data_dir):
    sql = f"""
        SELECT customer_segment, list(value ORDER BY value) FROM (
            SELECT customer_segment, {total("sales_amount")} AS value FROM {ENRICHED_LINES}
            WHERE order_id IS NOT NULL AND isfinite(sales_amount)
            GROUP BY customer_segment, order_id)
        GROUP BY customer_segment"""
    values_by_segment = dict(query(data_dir, sql))
    estimates = collect_tuples(sketches.approx_order_value_quantiles(spark, data_dir))
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 5 * len(values_by_segment)
    )
    for segment, percentile, count, estimate in estimates:
        sorted_values = values_by_segment[segment]
        min_rank = max(math.floor((percentile - 0.5) * count / 100), 1)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert (
            count == len(sorted_values)
            and sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
        )


def test_best_sellers(spark, data_dir):
    sql = f"SELECT product_id, count(*) FROM {VALID_LINES} WHERE product_id IS NOT NULL GROUP BY ALL"
    estimates = collect_tuples(sketches.approx_best_selling_products(spark, data_dir))
    assert_best_sellers(estimates, dict(query(data_dir, sql)))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = """CASE WHEN id % 200 = 0 THEN 'Zoë 青' WHEN id % 200 = 2 THEN ''
                      WHEN id % 260 = 1 THEN 'too rare' ELSE string(id) END"""
    bronze_df = (
        spark.range(200_000, numPartitions=2)
        .withColumns({name: F.lit(value) for name, value in make_bronze_row().items()})
        .withColumn("product_id", F.expr(product_id_expr))
    )
    exact_counts = dict(collect_tuples(bronze_df.groupBy("product_id").count()))
    assert_best_sellers(collect_tuples(sketches.best_sellers(bronze_df)), exact_counts)
