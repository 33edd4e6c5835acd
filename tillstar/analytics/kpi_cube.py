"""Precomputed KPI card metrics for every combination of dashboard filters."""

from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import delivery_days, order_year
from tillstar.functions.money import money_sum, reported_line_margin
from tillstar.plans.dimensions import with_customer, with_product
from tillstar.sources.inputs import read_tables
from tillstar.sources.warehouse import Warehouse

# Maps each slicer column to the flag that is true when that filter is not applied.
SLICERS = {
    "order_year": "all_years",
    "region": "all_regions",
    "product_category": "all_categories",
}
# All combinations of slicer columns, in `grouping_id()` order.
_GROUPING_SETS = [
    list(compress(SLICERS, mask))
    for mask in product((True, False), repeat=len(SLICERS))
]


def slicer_cube(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute KPIs and exact order counts for all eight grouping sets of year, region and category.

    A cube with a distinct count would shuffle every order eight times. Instead, each order is
    counted in just one of the cells that a grouping set merges. This makes all measures additive,
    so the cube runs over one pre-aggregated row per cell.
    """
    lines = with_customer(fact, customers, "region")
    lines = with_product(lines, products, "product_category", keys_from=fact)
    additive_measures = {
        "sales": F.sum("sales_amount"),
        "profit": F.sum("profit_amount"),
        "margins": F.sum("profit_margin_pct"),
        "with_margin": F.count("profit_margin_pct"),
        "days": F.sum("delivery_days"),
        "with_days": F.count("delivery_days"),
    }
    order_counts = {
        f"orders_{i}": F.count_if(_is_first_cell_for_order(cols))
        for i, cols in enumerate(_GROUPING_SETS)
    }
    # After pre-aggregation, an order has at most one row per cube cell, whatever its line count.
    order_cells = F.collect_list(F.struct(*SLICERS)).over(
        Window.partitionBy("order_id")
    )
    cell_totals = (
        lines.select("*", order_year(), reported_line_margin(), delivery_days())
        .groupBy("order_id", *SLICERS)
        .agg(*(measure.alias(name) for name, measure in additive_measures.items()))
        .withColumn("cells", order_cells)
        .withColumn(
            "lesser_cells", F.filter("cells", lambda cell: cell < F.struct(*SLICERS))
        )
        .groupBy(*SLICERS)
        .agg(
            *(F.sum(name).alias(name) for name in additive_measures),
            *(count.alias(name) for name, count in order_counts.items()),
        )
    )
    kpis = {
        "total_revenue": money_sum("sales"),
        "total_profit": money_sum("profit"),
        "avg_profit_margin_pct": F.try_divide(F.sum("margins"), F.sum("with_margin")),
        "total_orders": F.array(*map(F.sum, order_counts))[F.grouping_id().cast("int")],
        "avg_delivery_days": F.try_divide(F.sum("days"), F.sum("with_days")),
    }
    flags = {flag: F.grouping(name) == 1 for name, flag in SLICERS.items()}
    return (
        cell_totals.cube(*SLICERS)
        .agg(*(value.alias(name) for name, value in (flags | kpis).items()))
        .select(*flags, *SLICERS, *kpis)
    )


def _is_first_cell_for_order(group_cols: list[str]) -> Column:
    """Check whether this cell sorts first among the order's cells that match on ``group_cols``."""

    def is_same_group(cell: Column) -> Column:
        condition = F.lit(True)
        for name in group_cols:
            condition &= cell[name].eqNullSafe(F.col(name))
        return condition

    return F.isnotnull("order_id") & ~F.exists("lesser_cells", is_same_group)


def kpi_slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI cube as a serving table and return it."""
    tables = read_tables(
        spark, data_dir, "fact_orders", "dim_customers", "dim_products"
    )
    return Warehouse.temporary(spark).save("gold", "agg_kpi_cube", slicer_cube(*tables))
