"""Order-level reports: order headers, per-customer order sequences and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.aggregates import has_multiple_values
from tillstar.functions.dates import order_year
from tillstar.functions.keys import short_hash
from tillstar.functions.money import round_to_cents, money_sum
from tillstar.operators.joins import skew_safe_join, lookup_group
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.running import (
    RangePartitionedWindow,
    preceding_max,
    running_row_number,
    running_sum,
)
from tillstar.plans.dimensions import with_customer
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.scratch import materialize


def order_headers(fact: DataFrame) -> DataFrame:
    """Return one row per order, with totals, fulfilment time, and split and inconsistency flags."""
    first_order_date = F.min("order_date")
    last_ship_date = F.max("ship_date")
    # Hash first: min/max on strings would force a sort and shuffle two copies of each key.
    customer_hash = short_hash("customer_key")
    mode_hash = short_hash("shipping_mode")
    is_inconsistent = (
        has_multiple_values(customer_hash)
        | has_multiple_values("order_date")
        | has_multiple_values(mode_hash)
    )
    return (
        fact.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("product_key").alias("product_count"),
            first_order_date.alias("order_date"),
            last_ship_date.alias("last_ship_date"),
            F.datediff(last_ship_date, first_order_date).alias("fulfilment_days"),
            money_sum("sales_amount").alias("total_sales"),
            money_sum("profit_amount").alias("total_profit"),
            has_multiple_values("ship_date").alias("is_split"),
            is_inconsistent.alias("is_inconsistent"),
        )
    )


def orders_in_sequence(fact: DataFrame) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative spend.

    A marketplace account can hold a large share of all orders, so the window is range-partitioned
    to avoid skew.
    """
    orders = (
        fact.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_key", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            money_sum("sales_amount").alias("sales"),
        )
        .select("*", order_year())
    )
    customer_cols = ["customer_key"]
    customer_year_cols = ["customer_key", "order_year"]
    return (
        RangePartitionedWindow(orders, [*customer_year_cols, "order_date", "order_id"])
        .running(
            order_number=running_row_number(customer_cols),
            previous_date=preceding_max("order_date", customer_cols),
            lifetime=running_sum("sales", customer_cols),
            year_to_date=running_sum("sales", customer_year_cols),
        )
        .select(
            "customer_key",
            "order_id",
            "order_date",
            "order_number",
            F.datediff("order_date", "previous_date").alias("days_since_previous"),
            F.col("sales").alias("order_sales"),
            round_to_cents("lifetime").alias("lifetime_spend"),
            round_to_cents("year_to_date").alias("year_to_date_spend"),
        )
    )


def audit_sample(
    fact: DataFrame, customers: DataFrame, per_stratum: int = 20
) -> DataFrame:
    """Sample orders stratified by region and year, returning all their lines with sampling weights.

    The orders with the lowest hashes are selected, so the sample is deterministic.
    """
    stratum_cols = ("region", "order_year")
    lines = fact.filter("order_id IS NOT NULL").select("*", order_year())
    orders = (
        with_customer(lines, customers, "region")
        .select(F.struct(*stratum_cols).alias("stratum"), "order_id")
        .distinct()
    )
    stratum_sizes = orders.groupBy("stratum").agg(F.count("*").alias("stratum_orders"))
    sampled_orders = materialize(
        top_n_per_group(orders, ["stratum"], per_stratum, F.sha2("order_id", 256))
        .join(stratum_sizes, "stratum")
        .select("stratum.*", "order_id", "stratum_orders")
    )
    # Filter to the sampled orders first to keep the second customer join small.
    candidate_lines = skew_safe_join(
        lines, sampled_orders.select("order_id"), "order_id", "left_semi"
    )
    lines_with_region = with_customer(candidate_lines, customers, "region")
    weight = F.col("stratum_orders") / F.least("stratum_orders", F.lit(per_stratum))
    return lookup_group(
        lines_with_region, sampled_orders, [*stratum_cols, "order_id"]
    ).select(
        *stratum_cols,
        "order_id",
        "row_id",
        "sales_amount",
        "profit_amount",
        "stratum_orders",
        weight.alias("weight"),
    )


def order_header_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored order lines to one row per order."""
    return order_headers(read_table(spark, data_dir, "fact_orders"))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, numbered chronologically."""
    return orders_in_sequence(read_table(spark, data_dir, "fact_orders"))


def audit_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty complete orders per region and year."""
    return audit_sample(*read_tables(spark, data_dir, "fact_orders", "dim_customers"))
