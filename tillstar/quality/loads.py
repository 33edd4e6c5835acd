"""Data quality checks on the bronze table: column profiles, load completeness and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_if
from tillstar.functions.dates import order_month, utc_day
from tillstar.operators.gaps import find_missing_ranges
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.summaries import union_by_name
from tillstar.plans.cleaning import valid_sales_lines, normalize_bronze
from tillstar.schemas import RAW_COLUMNS
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize

# Baseline latency: the reporting lag of the manual month-end spreadsheet process.
MANUAL_REPORTING_DAYS = 30


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, blanks, padding, exact distinct counts and lengths of string columns.

    Uses a single scan. Values are pre-aggregated before the shuffle, so each distinct value is
    evaluated once.
    """
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    # Placeholder rows ensure that every column is reported, even for an empty table.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    value, trimmed = F.col("value"), F.trim("value")
    return (
        union_by_name(unpivoted.groupBy("position", "value").count(), placeholders)
        .groupBy(F.get(F.lit(list(columns)), "position").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            sum_if(trimmed == "", "count").alias("blank_count"),
            sum_if((trimmed != "") & (trimmed != value), "count").alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile the 21 business columns."""
    return profile_text_columns(normalize_bronze(bronze), RAW_COLUMNS)


def repeated_line_ids(bronze: DataFrame) -> DataFrame:
    """Find duplicate line IDs. One version means exact duplicates; more mean changed values.

    IDs are counted first, so full rows are compared only for duplicated IDs.
    """
    lines = normalize_bronze(bronze).filter("row_id IS NOT NULL")
    duplicate_ids = materialize(
        lines.groupBy("row_id").count().filter("count > 1").select("row_id")
    )
    return (
        skew_safe_join(lines, duplicate_ids, "row_id", "left_semi")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*RAW_COLUMNS)).alias("version_count"),
            F.count_distinct("_ingest_timestamp").alias("load_count"),
            F.min("_ingest_timestamp").alias("first_loaded"),
            F.max("_ingest_timestamp").alias("last_loaded"),
        )
    )


def missing_line_numbers(bronze: DataFrame) -> DataFrame:
    """Find ranges of missing line numbers between the minimum and maximum loaded."""
    row_id = F.col("row_id")
    numbered = normalize_bronze(bronze).filter(row_id.rlike(r"\A[0-9]{1,18}\z"))
    gaps = find_missing_ranges(
        numbered.select(row_id.try_cast("bigint").alias("number")), "number"
    )
    return gaps.withColumn("missing_count", gaps.gap_end - gaps.gap_start + 1)


def load_latency(bronze: DataFrame) -> DataFrame:
    """Summarize days from order date to first ingestion per order month, ignoring resent lines."""
    return (
        valid_sales_lines(bronze)
        .filter("row_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("row_id", "order_date")
        .agg(F.datediff(utc_day(F.min("_ingest_timestamp")), "order_date").alias("lag"))
        .groupBy(order_month())
        .agg(
            F.count("*").alias("line_count"),
            F.avg("lag").alias("average_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.count_if(F.col("lag") > MANUAL_REPORTING_DAYS).alias(
                "lines_over_30_days"
            ),
        )
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct counts and lengths of bronze business columns."""
    return column_profile(read_table(spark, data_dir, "raw_order_lines"))


def duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line IDs that were loaded more than once."""
    return repeated_line_ids(read_table(spark, data_dir, "raw_order_lines"))


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of line numbers that are missing from bronze."""
    return missing_line_numbers(read_table(spark, data_dir, "raw_order_lines"))


def load_latency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion latency of order lines per order month."""
    return load_latency(read_table(spark, data_dir, "raw_order_lines"))
