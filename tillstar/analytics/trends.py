"""Sales trends. Lines are aggregated by period first to keep window partitions small."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_if
from tillstar.functions.dates import order_month
from tillstar.functions.money import round_to_cents
from tillstar.operators.gaps import fill_missing_periods
from tillstar.operators.joins import skew_safe_join
from tillstar.plans.dimensions import totals_by_customer, totals_by_product
from tillstar.sources.inputs import read_tables


def monthly_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales per category, with year-to-date and prior-period sales."""
    dated_df = fact.filter("order_date IS NOT NULL")
    monthly_df = totals_by_product(
        dated_df, products, ["product_category"], order_month()
    ).drop("profit")
    month_window = Window.partitionBy("product_category").orderBy("order_month")
    ytd_window = Window.partitionBy("product_category", F.year("order_month")).orderBy(
        "order_month"
    )
    current = F.col("total_sales")
    prior_year = F.col("previous_year_sales")
    return (
        fill_missing_periods(
            monthly_df, ["product_category"], "order_month", F.expr("INTERVAL 1 MONTH")
        )
        .withColumn("total_sales", round_to_cents("sales"))
        .select(
            "product_category",
            "order_month",
            current,
            round_to_cents(F.sum("sales").over(ytd_window)).alias("year_to_date_sales"),
            F.lag(current, 1).over(month_window).alias("previous_month_sales"),
            F.lag(current, 12).over(month_window).alias("previous_year_sales"),
        )
        .withColumn(
            "year_over_year_pct", F.try_divide(100 * (current - prior_year), prior_year)
        )
    )


def daily_trend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per region, with 7-day and 28-day moving averages."""
    dated_df = fact.filter("order_date IS NOT NULL")
    date_col = fact.order_date.alias("calendar_date")
    daily_df = totals_by_customer(dated_df, customers, ["region"], date_col).drop(
        "profit"
    )

    def trailing_average(days: int) -> Column:
        window = (
            Window.partitionBy("region")
            .orderBy("calendar_date")
            .rowsBetween(1 - days, 0)
        )
        return round_to_cents(F.sum("sales").over(window)) / F.count("*").over(window)

    return fill_missing_periods(
        daily_df, ["region"], "calendar_date", F.expr("INTERVAL 1 DAY")
    ).select(
        "region",
        "calendar_date",
        F.zeroifnull("lines").alias("line_count"),
        round_to_cents("sales").alias("total_sales"),
        trailing_average(7).alias("average_7_days"),
        trailing_average(28).alias("average_28_days"),
    )


def orders_and_shipments(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ordered and shipped line counts and sales per month.

    Facts are aggregated by order date and ship date before joining the date dimension.
    """
    date_pairs_df = fact.groupBy("order_date_key", "ship_date_key").agg(
        F.count("*").alias("lines"), F.sum("sales_amount").alias("sales")
    )
    for role in ("order", "ship"):
        dates_df = calendar.select(
            "date_key", F.struct("year", "month_number"), "is_weekend"
        )
        dates_df = dates_df.toDF(
            f"{role}_date_key", f"{role}_month", f"{role}_on_weekend"
        )
        date_pairs_df = skew_safe_join(
            date_pairs_df, dates_df, f"{role}_date_key", keys_from=fact
        )

    unpivot_expr = "stack(2, order_month, true, ship_month, false) AS (month, ordered)"
    is_order = F.col("ordered")
    is_shipment = ~F.col("ordered")
    ships_in_later_month = F.col("ship_month") > F.col("order_month")
    return (
        date_pairs_df.selectExpr("*", unpivot_expr)
        .filter("month IS NOT NULL")
        .groupBy("month.year", "month.month_number")
        .agg(
            sum_if(is_order, "lines").alias("ordered_lines"),
            sum_if(is_shipment, "lines").alias("shipped_lines"),
            round_to_cents(sum_if(is_order, "sales")).alias("ordered_sales"),
            round_to_cents(sum_if(is_shipment, "sales")).alias("shipped_sales"),
            sum_if(is_shipment & F.col("ship_on_weekend"), "lines").alias(
                "weekend_shipped_lines"
            ),
            sum_if(is_order & ships_in_later_month, "lines").alias(
                "carried_over_lines"
            ),
        )
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per category, with year-to-date totals and prior-period comparisons."""
    return monthly_trend(*read_tables(spark, data_dir, "fact_orders", "dim_products"))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales per region with trailing averages."""
    return daily_trend(*read_tables(spark, data_dir, "fact_orders", "dim_customers"))


def ordered_versus_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered and shipped totals by month."""
    return orders_and_shipments(
        *read_tables(spark, data_dir, "fact_orders", "dim_date")
    )
