"""Address history and identity resolution for customers who moved or opened a new account."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import has_multiple_values
from tillstar.functions.keys import CUSTOMER_NATURAL_KEY, customer_key
from tillstar.functions.money import money_sum
from tillstar.operators.components import connected_components
from tillstar.operators.joins import skew_safe_join, lookup_group
from tillstar.operators.summaries import union_by_name
from tillstar.plans.cleaning import (
    has_full_address,
    has_full_identity,
    valid_sales_lines,
)
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Warehouse


def address_history(bronze: DataFrame) -> DataFrame:
    """Build each account's SCD Type 2 address history, with validity ranges from order dates.

    Lines are reduced to the minimum address per account and day, so even the largest account's
    window partition has at most one row per calendar day.
    """
    account_window = Window.partitionBy("customer_id_raw").orderBy("order_date")
    return (
        valid_sales_lines(bronze)
        .filter("customer_id_raw IS NOT NULL AND order_date IS NOT NULL")
        .filter(has_full_address())
        .groupBy("customer_id_raw", "order_date")
        .agg(F.min(F.struct("city", "postal_code")).alias("address"))
        .withColumn("address_before", F.lag("address").over(account_window))
        .filter("address IS DISTINCT FROM address_before")
        .select(
            "customer_id_raw",
            F.row_number().over(account_window).alias("version"),
            "address.*",
            F.col("order_date").alias("valid_from"),
            F.lead("order_date").over(account_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def lines_at_address(bronze: DataFrame) -> DataFrame:
    """Join each valid line to its account's address version as of the order date.

    The version is resolved once per account and day by forward-filling the latest one. Lines then
    equi-join on those two keys, which avoids join fan-out for accounts with many versions.
    """
    lines = valid_sales_lines(bronze)
    history = address_history(bronze)
    join_keys = ["customer_id_raw", "order_date"]
    version_cols = history.columns[1:]
    version_starts = history.select(
        join_keys[0], "valid_from", F.struct(*version_cols)
    ).toDF(*join_keys, "valid")
    account_window = Window.partitionBy("customer_id_raw").orderBy("order_date")
    daily_versions = materialize(
        union_by_name(lines.select(*join_keys).distinct(), version_starts)
        .groupBy(*join_keys)
        .agg(F.max("valid").alias("valid"))
        .withColumn("valid", F.max("valid").over(account_window))
        .filter("valid IS NOT NULL")
    )
    line_address_cols = (
        F.col(name).alias(f"line_{name}") for name in ("city", "postal_code")
    )
    lines = lines.select(
        "row_id", "order_id", *join_keys, "sales_amount", *line_address_cols
    )
    return lookup_group(lines, daily_versions, join_keys, "left").select(
        *lines.columns, "valid.*"
    )


def identity_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster accounts transitively by shared customer keys, adding cluster size and spend.

    Keys derived from a default value create no edges. Each account is linked only to the minimum
    account ID for each of its keys, which gives the same connected components as linking all pairs.
    """
    account_keys = materialize(
        valid_sales_lines(bronze)
        .filter("customer_id_raw IS NOT NULL")
        .groupBy(
            "customer_id_raw", *CUSTOMER_NATURAL_KEY, has_full_identity().alias("links")
        )
        .agg(F.sum("sales_amount").alias("sales"))
        .select(
            "customer_id_raw",
            F.when(F.col("links"), customer_key()).alias("key"),
            "sales",
        )
    )
    linkable_accounts = account_keys.filter("key IS NOT NULL")
    shared_keys = (
        linkable_accounts.groupBy("key")
        .agg(
            F.min("customer_id_raw").alias("b"),
            has_multiple_values("customer_id_raw").alias("is_shared"),
        )
        .filter("is_shared")
    )
    edges = skew_safe_join(
        linkable_accounts, shared_keys, "key", "inner"
    ).withColumnRenamed("customer_id_raw", "a")
    components = connected_components(edges).withColumnRenamed(
        "node", "customer_id_raw"
    )

    accounts = materialize(
        account_keys.groupBy("customer_id_raw")
        .agg(F.sum("sales").alias("sales"))
        .join(components, "customer_id_raw", "left")
        .withColumn("component", F.coalesce("component", "customer_id_raw"))
    )
    clusters = accounts.groupBy("component").agg(
        F.min("customer_id_raw").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        money_sum("sales").alias("cluster_spend"),
    )
    return skew_safe_join(accounts, clusters, "component", "inner").drop(
        "component", "sales"
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account address history dimension and return it."""
    history = address_history(read_table(spark, data_dir, "raw_order_lines"))
    return Warehouse.temporary(spark).save(
        "silver", "dim_customer_address_history", history
    )


def lines_with_point_in_time_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its account's address as of the order date."""
    return lines_at_address(read_table(spark, data_dir, "raw_order_lines"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster, resolving customers split across IDs and addresses."""
    return identity_clusters(read_table(spark, data_dir, "raw_order_lines"))
