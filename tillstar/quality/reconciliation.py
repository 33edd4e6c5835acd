"""Reconciliation across layers: filtered rows, join fan-out, key collisions and nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import order_year
from tillstar.functions.keys import CUSTOMER_NATURAL_KEY, customer_key
from tillstar.functions.money import money_sum
from tillstar.operators.joins import skew_safe_join
from tillstar.plans.cleaning import (
    has_full_identity,
    is_sale,
    is_unparseable,
    valid_sales_lines,
    typed_lines,
)
from tillstar.plans.silver import customer_dimension, product_dimension
from tillstar.schemas import RAW_COLUMNS, SILVER_NAMES
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Reconcile row counts and sales per order year across bronze, removed rows, silver and gold.

    Gold totals are derived without building gold. A line's join fan-out is the product of the
    dimension row counts for its keys, so only the few duplicated keys are joined.
    """
    lines = typed_lines(bronze).withColumn("kept", is_sale())
    valid = lines.filter("kept")
    customer_key_counts, product_key_counts = run_concurrently(
        bronze.sparkSession,
        lambda: _duplicate_key_counts(
            customer_dimension(valid), "customer_key", "customer_rows"
        ),
        lambda: _duplicate_key_counts(
            product_dimension(valid), "product_id_raw", "product_rows"
        ),
    )
    joined = skew_safe_join(lines, customer_key_counts, "customer_key")
    joined = skew_safe_join(
        joined, product_key_counts, "product_id_raw", keys_from=lines
    )

    # Row weight per stage. Excluded rows get null, not 0, so their NaNs do not propagate to sums.
    weights = {
        "bronze": F.lit(1),
        "removed": F.when(~F.col("kept"), 1),
        "silver": F.when(F.col("kept"), 1),
        "gold": F.when(F.col("kept"), F.col("customer_rows") * F.col("product_rows")),
    }
    row_counts, sales_totals = [], []
    for stage, weight in weights.items():
        row_counts.append(F.zeroifnull(F.sum(weight)).alias(f"{stage}_rows"))
        sales_totals.append(
            money_sum(F.col("sales_amount") * weight).alias(f"{stage}_sales")
        )
    joined = joined.fillna(1, ["customer_rows", "product_rows"])
    return joined.groupBy(order_year()).agg(*row_counts, *sales_totals)


def key_collisions(bronze: DataFrame) -> DataFrame:
    """Find customer keys that map to multiple accounts or natural keys (name and address)."""
    return (
        valid_sales_lines(bronze)
        .groupBy("customer_id_raw", *CUSTOMER_NATURAL_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~has_full_identity()).alias("incomplete"),
        )
        .groupBy(customer_key())
        .agg(
            F.count_distinct("customer_id_raw").alias("account_count"),
            F.count_distinct(F.struct(*CUSTOMER_NATURAL_KEY)).alias("input_count"),
            F.sum("lines").alias("line_count"),
            F.sum("incomplete").alias("incomplete_lines"),
        )
        .filter("account_count > 1 OR input_count > 1")
    )


def null_profile(bronze: DataFrame) -> DataFrame:
    """Count missing, unparseable, defaulted and remaining null values per column of valid lines."""
    line_count, column_stats = F.count("*"), []
    for raw_name in RAW_COLUMNS:
        silver_name = SILVER_NAMES.get(raw_name, raw_name)
        column_stats.append(
            F.struct(
                F.lit(silver_name).alias("column_name"),
                line_count.alias("line_count"),
                (line_count - F.count(f"raw.{raw_name}")).alias("missing_count"),
                F.count_if(is_unparseable(raw_name)).alias("unreadable_count"),
                (line_count - F.count(silver_name)).alias("null_count"),
            )
        )
    return (
        valid_sales_lines(bronze)
        .select(F.inline(F.array(*column_stats)))
        .withColumn(
            "defaulted_count", F.expr("missing_count + unreadable_count - null_count")
        )
    )


def _duplicate_key_counts(dimension: DataFrame, key: str, count_name: str) -> DataFrame:
    counts = dimension.groupBy(key).count().filter("count > 1")
    return materialize(counts.withColumnRenamed("count", count_name))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and sales across bronze, silver and gold per order year."""
    return reconcile_layers(read_table(spark, data_dir, "raw_order_lines"))


def customer_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer keys that may be shared by different customers."""
    return key_collisions(read_table(spark, data_dir, "raw_order_lines"))


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the nulls in each column of the cleaned lines by cause."""
    return null_profile(read_table(spark, data_dir, "raw_order_lines"))
