"""Serving tables updated from the bronze stream. No watermark is set, so late data is included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import delivery_days, order_year
from tillstar.functions.keys import CUSTOMER_NATURAL_KEY
from tillstar.functions.money import round_to_cents, line_totals
from tillstar.operators.ranking import top_n
from tillstar.operators.summaries import union_by_name
from tillstar.plans.cleaning import valid_sales_lines
from tillstar.schemas import RAW_DATE_COLUMNS, RAW_NUMERIC_COLUMNS
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import replay_bronze, start_stream

WEEKLY_SALES_TABLE = "agg_weekly_sales"
LIVE_TOP_CUSTOMERS_TABLE = "agg_live_top_customers"
LATEST_YEAR_SPEND_TABLE = "agg_latest_year_spend"
_AMOUNT_COLUMNS = ("sales_amount", "profit_amount")


def start_weekly_sales(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate sales, profit and days to ship, keeping one state row per week and region."""
    table = warehouse.table("gold", WEEKLY_SALES_TABLE)
    weekly_df = (
        valid_sales_lines(bronze)
        .filter("order_date IS NOT NULL")
        .groupBy(F.trunc("order_date", "week").alias("week_start"), "region")
        .agg(*line_totals(), F.avg(delivery_days()).alias("average_delivery_days"))
    )
    return start_stream(
        warehouse,
        WEEKLY_SALES_TABLE,
        weekly_df,
        lambda batch_df, _: table.overwrite(batch_df),
        "complete",
        every,
    )


def start_top_customers(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None, count: int = 10
) -> StreamingQuery:
    """Publish the top customers by spend in the latest order year after each micro-batch.

    Spend can decrease as well as increase, so any customer may move up the ranking and running
    totals are stored for all of that year's customers. Earlier years can never become the latest
    again, so they are dropped.
    """
    top_customers_table, totals_table = (
        warehouse.table("gold", name)
        for name in (LIVE_TOP_CUSTOMERS_TABLE, LATEST_YEAR_SPEND_TABLE)
    )
    lines_df = (
        valid_sales_lines(bronze)
        .filter("order_date IS NOT NULL")
        .select(order_year(), "customer_key", F.lit(1).alias("lines"), *_AMOUNT_COLUMNS)
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("lines", *_AMOUNT_COLUMNS))
        return df.groupBy("order_year", "customer_key").agg(*sum_exprs)

    def update_top_customers(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(aggregate_totals(batch_df)).withColumn(
            "batch", F.lit(None).cast("long")
        )
        combined_df = (
            union_by_name(batch_totals_df, totals_table.read())
            if totals_table.exists()
            else batch_totals_df
        )
        latest_year, last_batch_id = combined_df.select(
            F.max("order_year"), F.max("batch")
        ).first()
        # The totals store the last applied batch ID, so a retried batch is not double-counted.
        if last_batch_id != batch_id:
            totals_df = aggregate_totals(
                combined_df.filter(F.col("order_year") == latest_year)
            )
            totals_table.overwrite(
                totals_df.withColumn("batch", F.lit(batch_id).cast("long"))
            )
        spend_df = totals_table.read().select(
            "order_year",
            "customer_key",
            F.col("lines").alias("line_count"),
            round_to_cents("sales_amount").alias("total_spend"),
            round_to_cents("profit_amount").alias("total_profit"),
        )
        top_customers_df = top_n(spend_df, count, F.desc("total_spend"), "customer_key")
        top_customers_table.overwrite(
            top_customers_df.select("rank", *spend_df.columns)
        )

    return start_stream(
        warehouse, LIVE_TOP_CUSTOMERS_TABLE, lines_df, update_top_customers, every=every
    )


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into the table of weekly sales per region and return it."""
    bronze = read_table(spark, data_dir, "raw_order_lines")
    warehouse = replay_bronze(
        bronze, start_weekly_sales, [*RAW_DATE_COLUMNS, *RAW_NUMERIC_COLUMNS, "region"]
    )
    return warehouse.table("gold", WEEKLY_SALES_TABLE).read()


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into the live top 10 customers table and return it."""
    bronze = read_table(spark, data_dir, "raw_order_lines")
    warehouse = replay_bronze(
        bronze,
        start_top_customers,
        [*RAW_DATE_COLUMNS, *RAW_NUMERIC_COLUMNS, *CUSTOMER_NATURAL_KEY],
    )
    return warehouse.table("gold", LIVE_TOP_CUSTOMERS_TABLE).read()
