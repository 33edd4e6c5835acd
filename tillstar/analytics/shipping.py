"""Shipping reports: days-to-ship percentiles, slow states and the unshipped backlog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_if
from tillstar.functions.balances import round_balance, balance_entry, balance_sum
from tillstar.functions.dates import delivery_days, order_year
from tillstar.operators.quantiles import exact_quantiles
from tillstar.operators.summaries import union_by_name
from tillstar.plans.dimensions import totals_by_customer
from tillstar.sources.inputs import read_tables
from tillstar.sources.scratch import materialize

# A line is late when it exceeds its shipping mode's average by more than this many days.
LATE_AFTER_DAYS = 2


def count_lines_by_shipping_days(
    fact: DataFrame,
    customers: DataFrame,
    attributes: Sequence[str],
    *group_cols: Column
) -> DataFrame:
    """Count ``lines`` with valid dates by days to ship, shipping mode and the given columns."""
    shipped_lines = fact.filter("ship_date >= order_date")
    shipping_cols = ("shipping_mode", delivery_days())
    return totals_by_customer(
        shipped_lines, customers, attributes, *shipping_cols, *group_cols
    )


def delivery_percentiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum days to ship per year, region and mode."""
    return exact_quantiles(
        count_lines_by_shipping_days(fact, customers, ["region"], order_year()),
        ["order_year", "region", "shipping_mode"],
        "delivery_days",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100},
        weight="lines",
        few_values=True,
    ).withColumnRenamed("row_count", "line_count")


def slow_states(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank states by average days to ship in excess of those expected for their shipping mode mix.

    Lines are pre-aggregated to counts per state, mode and duration, so the input to both windows
    scales with the number of states rather than with sales volume.
    """
    lines = F.col("lines")
    days = F.col("delivery_days")
    expected_days = F.col("expected")
    mode_window = Window.partitionBy("shipping_mode")
    excess_days = F.round(F.col("average_days") - F.col("expected_days"), 4)
    return (
        count_lines_by_shipping_days(fact, customers, ["region", "state"])
        .withColumn(
            "expected",
            F.sum(lines * days).over(mode_window) / F.sum(lines).over(mode_window),
        )
        .groupBy("region", "state")
        .agg(
            F.sum(lines).alias("line_count"),
            (F.sum(lines * days) / F.sum(lines)).alias("average_days"),
            (F.sum(lines * expected_days) / F.sum(lines)).alias("expected_days"),
            sum_if(days > expected_days + LATE_AFTER_DAYS, "lines").alias("late_lines"),
        )
        .withColumn("rank", F.rank().over(Window.orderBy(excess_days.desc())))
    )


def backlog(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the count, value and maximum age of lines awaiting shipment per region and day.

    Lines are not exploded into one row per day. They are added to a running total when ordered and
    subtracted when shipped, so a line that is open for years costs no more than any other.
    """
    backlog_lines = fact.filter("ship_date > order_date")
    intervals = materialize(
        totals_by_customer(
            backlog_lines, customers, ["region"], "order_date", "ship_date"
        ).drop("profit")
    )
    events = intervals.selectExpr(
        "*", "stack(2, order_date, 1, ship_date, -1) AS (calendar_date, sign)"
    )
    deltas = events.select(
        "region",
        "calendar_date",
        (events.sign * events.lines).alias("lines"),
        balance_entry("sales", events.sign).alias("sales"),
    )
    running_window = Window.partitionBy("region").orderBy("calendar_date")
    return (
        union_by_name(deltas, _oldest_open_order(intervals))
        .groupBy("region", "calendar_date")
        .agg(
            F.sum("lines").alias("lines"),
            balance_sum("sales").alias("sales"),
            F.min("oldest").alias("oldest"),
        )
        .withColumn("open_lines", F.sum("lines").over(running_window))
        .withColumn("open_balance", balance_sum("sales", running_window))
        .filter("open_lines > 0")
        .select(
            "region",
            "calendar_date",
            "open_lines",
            round_balance("open_balance").alias("open_sales"),
            F.datediff("calendar_date", "oldest").alias("oldest_age_days"),
        )
    )


def _oldest_open_order(intervals: DataFrame) -> DataFrame:
    """Return the ``oldest`` open order date for each region and day with open lines.

    An order date is the oldest from when all earlier orders have shipped until its last line ships.
    """
    region_window = Window.partitionBy("region").orderBy("oldest")
    prior_max_ship_date = F.max("shipped").over(
        region_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    date_range = F.sequence("oldest_from", F.date_sub("shipped", 1))
    return (
        intervals.groupBy("region", F.col("order_date").alias("oldest"))
        .agg(F.max("ship_date").alias("shipped"))
        .withColumn("oldest_from", F.greatest("oldest", prior_max_ship_date))
        .filter("oldest_from < shipped")
        .select("region", "oldest", F.explode(date_range).alias("calendar_date"))
    )


def delivery_days_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail percentiles of days to ship, exposing delays that averages hide."""
    return delivery_percentiles(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )


def shipping_bottleneck_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by how far they exceed their expected days to ship, largest excess first."""
    return slow_states(*read_tables(spark, data_dir, "fact_orders", "dim_customers"))


def open_line_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped lines in each region."""
    return backlog(*read_tables(spark, data_dir, "fact_orders", "dim_customers"))
