"""Streaming alerts for shipping delays and returns made shortly after a sale."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.analytics.shipping import LATE_AFTER_DAYS, count_lines_by_shipping_days
from tillstar.functions.dates import delivery_days
from tillstar.functions.parsing import is_finite
from tillstar.operators.joins import skew_safe_join, lookup_group
from tillstar.operators.summaries import union_by_name
from tillstar.plans.cleaning import valid_sales_lines, typed_lines
from tillstar.session import run_concurrently
from tillstar.sources.inputs import Star, read_star, read_table
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.load_log import LoadLog
from tillstar.streaming.runner import replay_bronze, start_stream

DELAY_ALERTS_TABLE = "shipping_delay_alerts"
AVG_SHIPPING_DAYS_TABLE = "usual_shipping_days"
MATCHED_RETURNS_TABLE = "matched_returns"
SALES_AND_RETURNS_TABLE = "sales_and_returns"
RETURN_WINDOW_HOURS = 720
_MICROS_PER_HOUR = 3_600_000_000
_SHIPPING_GROUP_KEYS = ("region", "shipping_mode")


def compute_avg_shipping_days(star: Star) -> DataFrame:
    """Compute the average days to ship per region and shipping mode from the stored fact table."""
    counts_df = count_lines_by_shipping_days(
        star.fact_orders, star.dim_customers, ["region"]
    ).dropna(subset=_SHIPPING_GROUP_KEYS)
    avg_days = F.sum(counts_df.lines * counts_df.delivery_days) / F.sum(counts_df.lines)
    return counts_df.groupBy(*_SHIPPING_GROUP_KEYS).agg(avg_days.alias("usual_days"))


def start_delay_alerts(
    warehouse: Warehouse,
    bronze: DataFrame,
    every: str | None = None,
    star: Star | None = None,
) -> StreamingQuery:
    """Append an alert for each line shipped more than ``LATE_AFTER_DAYS`` later than its baseline.

    The baseline is the average days to ship per region and shipping mode. It is computed on the
    first run from ``star`` (default: the warehouse's star schema) and saved as a gold table, so
    thresholds stay the same across restarts. Overwrite that table to change them.
    """
    alerts_table, baseline_table = (
        warehouse.table("gold", name)
        for name in (DELAY_ALERTS_TABLE, AVG_SHIPPING_DAYS_TABLE)
    )
    if not baseline_table.exists():
        baseline_table.overwrite(compute_avg_shipping_days(star or warehouse.star()))
    baseline_df = baseline_table.read()
    lines_df = valid_sales_lines(bronze).select(
        "row_id", "order_id", *_SHIPPING_GROUP_KEYS, "order_date", delivery_days()
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = lookup_group(batch_df, baseline_df, _SHIPPING_GROUP_KEYS)
        is_late = joined_df.delivery_days > joined_df.usual_days + LATE_AFTER_DAYS
        alerts_table.append(joined_df.filter(is_late), batch_id)

    return start_stream(
        warehouse, DELAY_ALERTS_TABLE, lines_df, write_alerts, every=every
    )


def start_return_matching(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match sales to returns of the same order and product within 30 days and append the pairs.

    A pair is emitted by the micro-batch that completes it, no matter how late either row arrives.
    Each batch is joined with itself and with logged lines up to 30 days before or after it. Returns
    are usually small enough to broadcast; otherwise, join keys detected as skewed are salted.
    """
    matches_table = warehouse.table("gold", MATCHED_RETURNS_TABLE)
    load_log = LoadLog(warehouse, SALES_AND_RETURNS_TABLE)
    quantity = F.col("order_quantity")
    window_micros = RETURN_WINDOW_HOURS * _MICROS_PER_HOUR
    join_key = F.struct("order_id", F.col("product_id_raw").alias("product_id")).alias(
        "item"
    )
    lines_df = (
        typed_lines(bronze)
        .filter(is_finite(quantity) & (quantity != 0))
        .dropna(subset=["order_id", "product_id_raw"])
        .select(join_key, "row_id", "_ingest_timestamp", quantity)
    )

    def match_returns(
        sales_source_df: DataFrame, returns_source_df: DataFrame
    ) -> DataFrame:
        sales_df = sales_source_df.filter(quantity > 0).toDF(
            "item", "sale_row_id", "sale_loaded_at", "sold_units"
        )
        returns_df = materialize(returns_source_df.filter(quantity < 0))
        elapsed_micros = F.unix_micros("_ingest_timestamp") - F.unix_micros(
            "sale_loaded_at"
        )
        matches_df = skew_safe_join(sales_df, returns_df, "item", "inner").filter(
            elapsed_micros.between(0, window_micros)
        )
        return matches_df.select(
            "item.*",
            "sale_row_id",
            F.col("row_id").alias("return_row_id"),
            "sale_loaded_at",
            F.col("_ingest_timestamp").alias("return_loaded_at"),
            "sold_units",
            F.abs(quantity).alias("returned_units"),
        )

    def write_matches(batch_df: DataFrame, batch_id: int) -> None:
        new_df = load_log.add(batch_df, batch_id)
        match_dfs = run_concurrently(
            warehouse.spark,
            lambda: match_returns(
                new_df.union(load_log.near(batch_id, window_micros, 0)), new_df
            ),
            lambda: match_returns(new_df, load_log.near(batch_id, 0, window_micros)),
        )
        matches_table.append(union_by_name(*match_dfs), batch_id)

    return start_stream(
        warehouse, MATCHED_RETURNS_TABLE, lines_df, write_matches, every=every
    )


def stream_shipping_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order updates and return delay alerts, with the stored star schema as the baseline."""
    start_query = partial(start_delay_alerts, star=read_star(spark, data_dir))
    warehouse = replay_bronze(
        read_table(spark, data_dir, "raw_order_updates"), start_query
    )
    return warehouse.table("gold", DELAY_ALERTS_TABLE).read()


def stream_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze through the return-matching job and return all matches."""
    bronze = read_table(spark, data_dir, "raw_order_lines")
    columns = ["row_id", "order_id", "product_id", "quantity", "_ingest_timestamp"]
    warehouse = replay_bronze(bronze, start_return_matching, columns)
    return warehouse.table("gold", MATCHED_RETURNS_TABLE).read()
