"""Gold layer: publish the dimensions, the wide sales fact table and the serving aggregates."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label
from tillstar.operators.summaries import union_by_name
from tillstar.plans import marts
from tillstar.plans.dimensions import filter_to_duplicate_keys, deduplicate_dimensions
from tillstar.quality.star import DataQualityError, star_sizes
from tillstar.schemas import SUB_CATEGORY_COLUMNS
from tillstar.session import run_concurrently
from tillstar.sources.inputs import Star, read_star
from tillstar.sources.warehouse import LayerStore, Warehouse

log = logging.getLogger(__name__)

PROFITABILITY_TABLE = "agg_profitability_by_subcategory"
SHIPPING_TABLE = "agg_shipping_performance_by_region"
TOP_CUSTOMERS_TABLE = "agg_top_customers_by_spend"
GOLD_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales",
    PROFITABILITY_TABLE,
    SHIPPING_TABLE,
    TOP_CUSTOMERS_TABLE,
)
_SORT_COLUMNS = {
    PROFITABILITY_TABLE: ["profit_margin_pct"],
    SHIPPING_TABLE: ["region", "average_delivery_days"],
}


@dataclass(frozen=True)
class GoldRules:
    """Optional corrections to the star join, disabled by default because they change the metrics.

    ``one_row_per_key`` deduplicates the dimensions to prevent join fan-out, and
    ``latest_year_with_orders`` ranks customers in the latest year that has orders.
    """

    one_row_per_key: bool = False
    latest_year_with_orders: bool = False


DEFAULT_GOLD_RULES = GoldRules()


def publish(warehouse: LayerStore, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite and return a gold table, applying its sort order or partitioning.

    Schema changes are rejected.
    """
    output_df = rows.orderBy(_SORT_COLUMNS[name]) if name in _SORT_COLUMNS else rows
    partition_expr = month_label("order_date") if name == "fact_sales" else None
    return warehouse.save("gold", name, output_df, partition_expr)


def gold_dimensions(star: Star) -> dict[str, DataFrame]:
    """Return the three dimensions keyed by gold table name."""
    return dict(zip(GOLD_TABLES, star[1:]))


def validate_gold_schemas(warehouse: LayerStore, star: Star) -> None:
    """Raise if building from ``star`` would change the schema of any existing gold table."""
    warehouse.create_layers("gold")
    if any(warehouse.table("gold", name).exists() for name in GOLD_TABLES):
        sales = marts.fact_sales(Star(*(df.limit(0) for df in star)))
        aggregates = {
            PROFITABILITY_TABLE: marts.profitability(sales),
            SHIPPING_TABLE: marts.shipping_performance(sales),
            TOP_CUSTOMERS_TABLE: marts.top_customers(sales, None),
        }
        warehouse.check(
            "gold", gold_dimensions(star) | {"fact_sales": sales} | aggregates
        )


def build_gold(
    warehouse: LayerStore, star: Star, rules: GoldRules = DEFAULT_GOLD_RULES
) -> dict:
    """Write the seven gold tables and return the silver row counts, latest year and KPIs.

    The star join runs once, and the aggregates read only the columns they need from the saved
    result. Nothing is written if any table's schema would change.
    """
    validate_gold_schemas(warehouse, star)
    save = partial(publish, warehouse)
    source = deduplicate_dimensions(star) if rules.one_row_per_key else star
    sales, year, row_counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: save("fact_sales", marts.fact_sales(source)),
        lambda: marts.latest_year(source, rules.latest_year_with_orders),
        lambda: star_sizes(star).first(),
        *(partial(save, name, df) for name, df in gold_dimensions(source).items()),
    )
    kpi_row, *_ = run_concurrently(
        warehouse.spark,
        lambda: marts.kpis(sales).first(),
        lambda: save(PROFITABILITY_TABLE, marts.profitability(sales)),
        lambda: save(SHIPPING_TABLE, marts.shipping_performance(sales)),
        lambda: save(TOP_CUSTOMERS_TABLE, marts.top_customers(sales, year)),
    )
    report = {
        "silver_rows": row_counts.asDict(),
        "latest_year": year,
        "kpis": kpi_row.asDict(),
    }
    log.info("gold layer published: %s", report)
    return report


def control_totals(name: str, rows: DataFrame) -> DataFrame:
    """Return a table's row count, sales total and line total as one row, for reconciliation."""
    sales_col = _first_existing_column(
        rows, "sales_amount", "total_sales", "total_spend"
    )
    line_count_col = _first_existing_column(rows, "total_orders", "total_shipments")
    return rows.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.round(F.sum(sales_col.cast("double")), 2).alias("sales_total"),
        F.sum(line_count_col.cast("bigint")).alias("line_total"),
    )


def publish_deduplicated_sales(warehouse: Warehouse, star: Star) -> DataFrame:
    """Write deduplicated customer and product dimensions, then ``fact_sales`` without fan-out."""
    warehouse.create_layers("gold")
    deduplicated = deduplicate_dimensions(star)
    customers, products, expected_count = run_concurrently(
        warehouse.spark,
        lambda: publish(warehouse, "dim_customer", deduplicated.dim_customers),
        lambda: publish(warehouse, "dim_product", deduplicated.dim_products),
        star.fact_orders.count,
    )
    published_star = star._replace(dim_customers=customers, dim_products=products)
    sales = publish(warehouse, "fact_sales", marts.fact_sales(published_star))
    actual_count = sales.count()
    if actual_count != expected_count:
        raise DataQualityError(
            f"fact_sales has {actual_count} rows for {expected_count} order lines"
        )
    return sales


def _first_existing_column(rows: DataFrame, *names: str) -> Column:
    return next((rows[name] for name in names if name in rows.columns), F.lit(None))


def _sales_without_products(star: Star) -> DataFrame:
    """Return all ``fact_sales`` rows without product attributes, for metrics that do not use them."""
    product_keys = filter_to_duplicate_keys(star.dim_products, "product_key")
    return marts.fact_sales(star._replace(dim_products=product_keys)).drop(
        "product_name", *SUB_CATEGORY_COLUMNS
    )


def _top_customers(star: Star, with_orders: bool = False) -> DataFrame:
    year = marts.latest_year(star, with_orders)
    log.info("ranking the customers of %s", year)
    return marts.top_customers(
        _sales_without_products(marts.filter_to_year(star, year)), year
    )


def gold_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold layer from the stored star schema and return each table's control totals."""
    warehouse = Warehouse.temporary(spark)
    build_gold(warehouse, read_star(spark, data_dir))
    tables = {name: warehouse.table("gold", name).read() for name in GOLD_TABLES}
    return union_by_name(*(control_totals(name, df) for name, df in tables.items()))


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide sales fact table."""
    df = marts.fact_sales(read_star(spark, data_dir))
    return publish(Warehouse.temporary(spark), "fact_sales", df)


def gold_fact_sales_one_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide sales fact table with exactly one row per order line."""
    return publish_deduplicated_sales(
        Warehouse.temporary(spark), read_star(spark, data_dir)
    )


def gold_profitability_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the serving table of sales, profit and margin by sub-category."""
    df = marts.profitability_from_star(read_star(spark, data_dir))
    return publish(Warehouse.temporary(spark), PROFITABILITY_TABLE, df)


def gold_shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the serving table of days to ship by region and shipping mode."""
    df = marts.shipping_performance(
        marts.shipment_counts_from_star(read_star(spark, data_dir))
    )
    return publish(Warehouse.temporary(spark), SHIPPING_TABLE, df)


def gold_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the serving table of the top ten customers by spend in the latest year."""
    df = _top_customers(read_star(spark, data_dir))
    return publish(Warehouse.temporary(spark), TOP_CUSTOMERS_TABLE, df)


def gold_top_customers_one_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in the latest year with orders, without join fan-out."""
    return _top_customers(
        deduplicate_dimensions(read_star(spark, data_dir)), with_orders=True
    )


def gold_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with revenue, profit, mean line margin, order count and mean days to ship."""
    star = read_star(spark, data_dir)
    customer_keys = filter_to_duplicate_keys(star.dim_customers, "customer_key")
    return marts.kpis(
        _sales_without_products(star._replace(dim_customers=customer_keys))
    )


def lowest_margin_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sub-categories with the lowest profit margins."""
    return marts.lowest_margins(
        marts.profitability_from_star(read_star(spark, data_dir))
    )


def shipping_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days to ship for each region."""
    return marts.shipping_by_region(
        marts.shipment_counts_from_star(read_star(spark, data_dir))
    )


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows of the wide sales fact table as a preview."""
    return marts.preview(read_star(spark, data_dir))
