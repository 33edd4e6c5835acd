"""Customer value and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index, order_month, order_year
from tillstar.functions.money import round_to_cents, money_sum
from tillstar.operators.quantiles import exact_quantiles
from tillstar.operators.ranking import top_n_per_group
from tillstar.operators.running import (
    RangePartitionedWindow,
    running_row_number,
    running_sum,
)
from tillstar.plans.dimensions import totals_by_customer, with_customer
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.scratch import materialize

_QUINTILES = {f"border_{percent}": percent for percent in (20, 40, 60, 80)}


def top_accounts(fact: DataFrame, customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top accounts by spend per year and region, aggregated across their addresses."""
    group_cols = ("order_year", "region")
    spend_df = (
        with_customer(
            fact.filter("order_date IS NOT NULL"),
            customers,
            "customer_id_raw",
            "region",
        )
        .filter("customer_id_raw IS NOT NULL")
        .groupBy(order_year(), "region", "customer_id_raw")
        .agg(
            money_sum("sales_amount").alias("total_spend"),
            money_sum("profit_amount").alias("total_profit"),
            F.count_distinct("order_id").alias("distinct_orders"),
        )
    )
    return top_n_per_group(
        spend_df, group_cols, count, F.desc("total_spend"), "customer_id_raw"
    ).select(
        *group_cols,
        "rank",
        "customer_id_raw",
        "total_spend",
        "total_profit",
        "distinct_orders",
    )


def spend_ranking(fact: DataFrame) -> DataFrame:
    """Rank customers by lifetime spend, with cumulative spend and its share of the total."""
    spend_df = fact.groupBy("customer_key").agg(
        money_sum("sales_amount").alias("total_spend")
    )
    window = RangePartitionedWindow(
        spend_df, ["total_spend", "customer_key"], descending={"total_spend"}
    )
    grand_totals_df = window.rows.select(
        F.struct(
            F.count("*").alias("customers"), money_sum("total_spend").alias("spend")
        )
    )
    return (
        window.running(rank=running_row_number(), so_far=running_sum("total_spend"))
        .withColumn("overall", grand_totals_df.scalar())
        .select(
            "customer_key",
            "total_spend",
            "rank",
            round_to_cents("so_far").alias("cumulative_spend"),
            F.try_divide(round_to_cents("so_far"), "overall.spend").alias(
                "cumulative_share"
            ),
            F.expr("int(1 + 10 * (rank - 1) DIV overall.customers)").alias("decile"),
        )
    )


def compute_rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute recency in days (as of the latest order overall), order count and spend per customer."""
    totals_df = materialize(
        fact.filter("order_date IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("sales_amount").alias("total_spend"),
        )
    )
    as_of_date = totals_df.select(F.max("last_order")).scalar()
    recency = F.datediff(as_of_date, "last_order").alias("recency_days")
    return totals_df.select("customer_key", recency, "order_count", "total_spend")


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact share of customers who rank strictly lower.

    At least k customers rank lower if and only if the value exceeds the k-th lowest. Four exact
    quintile boundaries per metric therefore determine all scores, without joining ranks back.
    """
    # Negate recency so that higher is better for every metric.
    metric_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_spend"),
    }
    metrics_df = compute_rfm_metrics(fact)
    unpivoted_df = metrics_df.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score", "value"
    )
    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for boundaries in exact_quantiles(
        unpivoted_df, ["score"], "value", _QUINTILES
    ).collect():
        for boundary_col in _QUINTILES:
            scores[boundaries.score] += (
                metric_exprs[boundaries.score] > boundaries[boundary_col]
            ).cast("int")
    return metrics_df.withColumns(scores)


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Group accounts into cohorts by first order month and count the active accounts each month.

    Aggregating by account and month first limits each account's window to one row per month.
    """
    first_month = F.min("order_month").over(Window.partitionBy("customer_id_raw"))
    months_since = month_index("order_month") - month_index("cohort_month")
    # Every account is active in its cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    dated_fact_df = fact.filter("order_date IS NOT NULL")
    return (
        totals_by_customer(dated_fact_df, customers, ["customer_id_raw"], order_month())
        .filter("customer_id_raw IS NOT NULL")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_accounts"),
            money_sum("sales").alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_accounts",
            F.try_divide("active_accounts", "cohort_size").alias("retention"),
            "total_sales",
        )
    )


def top_accounts_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by spend for each region and year."""
    return top_accounts(*read_tables(spark, data_dir, "fact_orders", "dim_customers"))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers ranked by lifetime spend."""
    return spend_ranking(read_table(spark, data_dir, "fact_orders"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary scores to identify high-value and at-risk customers."""
    return rfm_scores(read_table(spark, data_dir, "fact_orders"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and sales for each monthly cohort of accounts."""
    return cohort_retention(
        *read_tables(spark, data_dir, "fact_orders", "dim_customers")
    )
