"""Quality gates between bronze and silver that retain rejected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.parsing import is_finite
from tillstar.operators.joins import skew_safe_join
from tillstar.plans.cleaning import (
    is_sale,
    is_unparseable,
    valid_sales_lines,
    normalize_bronze,
    typed_lines,
)
from tillstar.plans.silver import log_filter_counts
from tillstar.schemas import (
    AUDIT_COLUMNS,
    CLEAN_LINE_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    SILVER_NAMES,
)
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.warehouse import Warehouse


def removed_lines(bronze: DataFrame) -> DataFrame:
    """Return the raw rows rejected by the quality filter, each with a rejection ``reason``."""
    reason = (
        F.when(F.isnull("raw.quantity"), "missing")
        .when(F.isnull("order_quantity"), "unreadable")
        .when(F.col("order_quantity") == 0, "zero")
        .otherwise("return")
    )
    rejected = typed_lines(bronze).filter(~is_sale())
    return rejected.select("raw.*", *AUDIT_COLUMNS, reason.alias("reason"))


def quarantine_rejected_lines(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write valid and rejected lines to separate tables, log counts, and return the rejects."""
    valid_lines = valid_sales_lines(bronze).select(*CLEAN_LINE_COLUMNS)
    warehouse.create_layers("silver")
    clean, quarantined, rows_before = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("silver", "clean_lines", valid_lines),
        lambda: warehouse.save("silver", "quarantined_lines", removed_lines(bronze)),
        bronze.count,
    )
    log_filter_counts(rows_before, clean.count())
    return quarantined


def typing_failures(bronze: DataFrame) -> DataFrame:
    """Count non-null values that fail to parse, per source file. A bad date fails the file."""
    unparseable_count = sum(
        F.count_if(is_unparseable(name)) for name in RAW_NUMERIC_COLUMNS
    )
    non_finite_count = sum(
        F.count_if(~is_finite(SILVER_NAMES[name])) for name in RAW_NUMERIC_COLUMNS
    )
    return (
        typed_lines(bronze)
        .groupBy("_source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_unparseable("order_date")).alias("bad_order_dates"),
            F.count_if(is_unparseable("ship_date")).alias("bad_ship_dates"),
            unparseable_count.alias("bad_numbers"),
            non_finite_count.alias("non_finite_numbers"),
        )
        .withColumn("passed", F.expr("bad_order_dates = 0 AND bad_ship_dates = 0"))
    )


def load_strictly(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write clean lines only from files that pass type validation.

    Returns each file's validation result and loaded row count. Failed files remain intact in
    bronze and are listed in ``typing_verdicts`` for repair.
    """
    results = warehouse.save("silver", "typing_verdicts", typing_failures(bronze))
    failed_files = results.filter("NOT passed").select("_source_file")
    valid_lines = valid_sales_lines(
        skew_safe_join(
            normalize_bronze(bronze), failed_files, "_source_file", "left_anti"
        )
    )
    lines = valid_lines.select(*CLEAN_LINE_COLUMNS, *AUDIT_COLUMNS)
    written = warehouse.save("silver", "strictly_typed_lines", lines)
    return results.join(
        written.groupBy("_source_file").count(), "_source_file", "left"
    ).select(*results.columns, F.zeroifnull("count").alias("loaded_rows"))


def silver_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by the quality filter, and return them."""
    bronze = read_table(spark, data_dir, "raw_order_lines")
    return quarantine_rejected_lines(Warehouse.temporary(spark), bronze)


def strict_typing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject source files with an unparseable date, and return per-file validation results."""
    return load_strictly(
        Warehouse.temporary(spark), read_table(spark, data_dir, "raw_order_lines")
    )
