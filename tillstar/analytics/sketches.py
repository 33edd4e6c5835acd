"""Approximate aggregates from mergeable sketches, where exact ones would need a large shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.aggregates import rollup_depth
from tillstar.functions.dates import order_month
from tillstar.functions.keys import short_hash
from tillstar.functions.money import money_sum
from tillstar.functions.parsing import is_finite
from tillstar.plans.cleaning import valid_sales_lines
from tillstar.plans.dimensions import with_customer
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
_PERCENTILES = [25, 50, 75, 90, 99]
# Each input bucket reports its top k products from a sketch with 4 * k counters. Summed over
# the buckets, the error in a product's count is less than 0.04% of all lines.
_NUM_BUCKETS = 256
_TOP_K_PER_BUCKET = 5000


def monthly_sketches(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Build line counts and HLL sketches of distinct orders and customers per region and month."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        return F.hll_sketch_agg(short_hash(col_name), _HLL_BITS)

    return (
        with_customer(fact.filter("order_date IS NOT NULL"), customers, "region")
        .groupBy("region", order_month())
        .agg(
            F.count("*").alias("line_count"),
            build_hll_sketch("order_id").alias("orders"),
            build_hll_sketch("customer_key").alias("customers"),
        )
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from sketches by month (``depth`` 2), region (1) and overall (0)."""
    levels = ("region", "order_month")
    return (
        sketches.rollup(*levels)
        .agg(
            rollup_depth(*levels),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .select("depth", *levels, "line_count", "approx_orders", "approx_customers")
    )


def order_value_quantiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate order value percentiles for each customer segment."""
    lines = fact.filter(F.isnotnull("order_id") & is_finite("sales_amount"))
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    estimates = F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY)
    percentile_map = F.map_from_arrays(F.lit(_PERCENTILES), "estimates")
    return (
        with_customer(lines, customers, "customer_segment")
        .groupBy("customer_segment", "order_id")
        .agg(money_sum("sales_amount").alias("value"))
        .groupBy("customer_segment")
        .agg(F.count("*").alias("order_count"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("percentile", "order_value"))
        .select("customer_segment", "percentile", "order_count", "order_value")
    )


def best_sellers(bronze: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find products estimated to be on at least ``min_share`` of sales lines, in a single pass.

    With the default, every product on 0.5% of the lines is reported and none on less than 0.4%.
    Sketches are merged per bucket, so no single task has to merge all the partial sketches.
    """
    k = F.lit(_TOP_K_PER_BUCKET)
    max_items_tracked = F.lit(4 * _TOP_K_PER_BUCKET)
    top_products = F.call_function(
        "approx_top_k", F.col("product_id_raw"), k, max_items_tracked
    )
    bucket_summaries = materialize(
        valid_sales_lines(bronze)
        .filter("product_id_raw IS NOT NULL")
        .select(
            "product_id_raw", (F.spark_partition_id() % _NUM_BUCKETS).alias("slice")
        )
        .groupBy("slice")
        .agg(F.count("*").alias("lines"), top_products.alias("frequent"))
    )
    return (
        bucket_summaries.select(F.inline("frequent").alias("product_id", "estimate"))
        .groupBy("product_id")
        .agg(F.sum("estimate").alias("approx_lines"))
        .withColumn("total_lines", bucket_summaries.select(F.sum("lines")).scalar())
        .filter(F.col("approx_lines") >= min_share * F.col("total_lines"))
    )


def approx_distinct_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sketches per region and month, then estimate all rollup levels from that table."""
    sketches = monthly_sketches(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )
    saved_sketches = Warehouse.temporary(spark).save(
        "gold", "agg_monthly_sketches", sketches
    )
    return distinct_counts(saved_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distribution of order values in each customer segment."""
    return order_value_quantiles(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best-selling products in bronze without an exact count for every product."""
    return best_sellers(read_table(spark, data_dir, "raw_order_lines"))
