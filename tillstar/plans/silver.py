"""Silver layer: cleaned order lines as a star schema with one fact and three dimensions."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_attributes, month_label
from tillstar.functions.keys import customer_key, product_key
from tillstar.functions.parsing import parse_date
from tillstar.operators.summaries import counts_to_df
from tillstar.plans.cleaning import (
    ADDRESS_DEFAULTS,
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    valid_sales_lines,
)
from tillstar.quality.star import check_star
from tillstar.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.warehouse import LayerStore, Warehouse

log = logging.getLogger(__name__)


def order_fact(lines: DataFrame) -> DataFrame:
    """Return one fact row per order line, with dimension keys and without deduplication."""
    return lines.select(*FACT_ORDERS)


def customer_dimension(lines: DataFrame) -> DataFrame:
    """Return distinct customer rows. A key repeats if it has multiple accounts or segments."""
    return _deduplicate_and_add_key(lines, DIM_CUSTOMERS, customer_key())


def product_dimension(lines: DataFrame) -> DataFrame:
    """Return distinct product rows. A key repeats if it has multiple names or categories."""
    return _deduplicate_and_add_key(lines, DIM_PRODUCTS, product_key())


def date_dimension(lines: DataFrame) -> DataFrame:
    """Build a sorted dimension of order and ship dates, parsing each distinct string once."""
    raw_dates = lines.select(
        F.explode(F.array("raw.order_date", "raw.ship_date")).alias("text")
    )
    # Drop nulls with explode: a filter would be pushed below `distinct` and parse every row.
    valid_date = F.explode(F.array_compact(F.array(parse_date(F.col("text")))))
    dates = raw_dates.distinct().select(valid_date.alias("calendar_date")).distinct()
    return with_date_attributes(dates).orderBy("calendar_date")


def with_date_attributes(dates: DataFrame) -> DataFrame:
    """Add the date dimension attributes derived from ``calendar_date``."""
    return dates.withColumns(calendar_attributes("calendar_date"))


def _deduplicate_and_add_key(
    lines: DataFrame, columns: Iterable[str], key: Column
) -> DataFrame:
    """Deduplicate, then add the key, so each row is hashed once and the long key isn't shuffled."""
    _, *attributes = columns
    return lines.select(*attributes).distinct().select(key, "*")


SILVER_TABLES = {
    "fact_orders": order_fact,
    "dim_customers": customer_dimension,
    "dim_products": product_dimension,
    "dim_date": date_dimension,
}
DIMENSIONS = ("dim_customers", "dim_products", "dim_date")


def silver_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Return the four silver DataFrames, keyed by table name.

    Each table scans only the bronze columns it needs, so ``lines`` is neither cached nor staged.
    """
    return {name: build_table(lines) for name, build_table in SILVER_TABLES.items()}


def write_silver(
    warehouse: LayerStore, lines: DataFrame, *table_names: str
) -> list[DataFrame]:
    """Overwrite the named silver tables from valid lines, partitioning the fact by order month.

    Nothing is written if any table's schema would change.
    """
    tables = {name: SILVER_TABLES[name](lines) for name in table_names}

    def write_table(name: str) -> DataFrame:
        partition_by = month_label("order_date") if name == "fact_orders" else None
        return warehouse.save("silver", name, tables[name], partition_by)

    warehouse.create_layers("silver")
    warehouse.check("silver", tables)
    return run_concurrently(
        warehouse.spark, *(partial(write_table, name) for name in table_names)
    )


def log_filter_counts(rows_before: int, rows_after: int) -> dict[str, int]:
    """Log and return the row counts before and after the quality filter."""
    counts = {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "rows_removed": rows_before - rows_after,
    }
    log.info("quality filter: %s", counts)
    return counts


def build_star(
    warehouse: LayerStore,
    bronze: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> dict[str, int]:
    """Write the four silver tables, then validate them. Failed checks do not stop the job.

    The report does not rescan the bronze data: an unfiltered count reads only file footers.
    """
    lines = valid_sales_lines(bronze, rules)
    _, rows_before = run_concurrently(
        warehouse.spark,
        lambda: write_silver(warehouse, lines, *SILVER_TABLES),
        bronze.count,
    )
    metrics = check_star(warehouse.star())
    del metrics["passed"]
    null_counts = {f"null_{name}": metrics[f"null_{name}"] for name in ADDRESS_DEFAULTS}
    return log_filter_counts(rows_before, metrics["fact_rows"]) | null_counts | metrics


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lines = valid_sales_lines(read_table(spark, data_dir, "raw_order_lines"))
    (saved,) = write_silver(Warehouse.temporary(spark), lines, name)
    return saved


def silver_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver fact table and return it."""
    return _build_silver_table(spark, data_dir, "fact_orders")


def silver_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and return it."""
    return _build_silver_table(spark, data_dir, "dim_customers")


def silver_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension and return it."""
    return _build_silver_table(spark, data_dir, "dim_products")


def silver_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it."""
    return _build_silver_table(spark, data_dir, "dim_date")


def silver_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the full star schema, and return the report as one row."""
    bronze = read_table(spark, data_dir, "raw_order_lines")
    return counts_to_df(spark, build_star(Warehouse.temporary(spark), bronze))
