"""Profitability reports by sub-category, discount band, product and order line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.aggregates import rollup_depth, sum_if
from tillstar.functions.dates import order_year
from tillstar.functions.keys import fingerprint
from tillstar.functions.money import (
    round_to_cents,
    has_margin,
    line_totals,
    margin_of_totals,
    margin_pct,
    money_sum,
)
from tillstar.functions.parsing import is_finite, parse_number
from tillstar.operators.joins import lookup_group
from tillstar.operators.quantiles import bracketed_quantiles
from tillstar.operators.ranking import top_n_per_group
from tillstar.plans.cleaning import normalize_bronze
from tillstar.plans.dimensions import one_row_per_key, totals_by_product, with_product
from tillstar.schemas import RAW_COLUMNS, SUB_CATEGORY_COLUMNS
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.scratch import materialize

# Inclusive upper bound on the discount rate for each band.
DISCOUNT_BANDS = {"none": 0.0, "low": 0.2, "medium": 0.4, "high": 1.0}


def drill_down(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate by year, category and sub-category (``depth`` 3), with subtotals up to depth 0.

    The rollup runs over pre-aggregated totals, so lines are not replicated once per level.
    """
    levels = ("order_year", *SUB_CATEGORY_COLUMNS)
    return (
        totals_by_product(fact, products, SUB_CATEGORY_COLUMNS, order_year())
        .rollup(*levels)
        .agg(
            rollup_depth(*levels),
            F.sum("lines").alias("line_count"),
            *_rounded_totals(),
        )
        .select(
            "depth",
            *levels,
            "line_count",
            "total_sales",
            "total_profit",
            margin_of_totals(),
        )
    )


def by_discount_band(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the margin and loss-making line count per sub-category and discount band."""
    band = F.when(fact.discount_rate < 0, "unknown")
    for name, max_rate in DISCOUNT_BANDS.items():
        band = band.when(fact.discount_rate <= max_rate, name)
    group_cols = {
        "discount_band": band.otherwise("unknown"),
        "is_loss": fact.profit_amount < 0,
    }
    return (
        totals_by_product(
            fact.withColumns(group_cols), products, SUB_CATEGORY_COLUMNS, *group_cols
        )
        .groupBy(*SUB_CATEGORY_COLUMNS, "discount_band")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_if(F.col("is_loss"), "lines").alias("loss_lines"),
            *_rounded_totals(),
        )
        .select("*", margin_of_totals())
    )


def worst_products(fact: DataFrame, products: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` products with the largest losses in each sub-category.

    Lines are aggregated per product first, so the join has no hot keys and needs no extra shuffle.
    """
    totals = (
        fact.filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(*line_totals())
    )
    deduplicated_products = one_row_per_key(products, "product_key")
    product_losses = totals.filter("total_profit < 0").join(
        deduplicated_products, "product_key", "left"
    )
    return top_n_per_group(
        product_losses, SUB_CATEGORY_COLUMNS, count, "total_profit", "product_key"
    ).select(
        *SUB_CATEGORY_COLUMNS,
        "rank",
        "product_key",
        "product_name",
        *totals.columns[1:],
    )


def margin_outliers(
    fact: DataFrame, products: DataFrame, spreads: float = 3
) -> DataFrame:
    """Return lines whose margin is over ``spreads`` IQRs outside their sub-category's quartiles."""
    lines = materialize(
        with_product(fact.filter(has_margin()), products, *SUB_CATEGORY_COLUMNS).select(
            "row_id", "order_id", *SUB_CATEGORY_COLUMNS, "sales_amount", "profit_amount"
        )
    ).withColumn("margin_pct", margin_pct())
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    quartiles = bracketed_quantiles(
        lines, SUB_CATEGORY_COLUMNS, "margin_pct", percentiles
    ).drop("row_count")
    margin, q1, q3 = map(F.col, ("margin_pct", *percentiles))
    scaled_iqr = spreads * (q3 - q1)
    return lookup_group(lines, materialize(quartiles), SUB_CATEGORY_COLUMNS).filter(
        (margin < q1 - scaled_iqr) | (margin > q3 + scaled_iqr)
    )


def return_rates(bronze: DataFrame) -> DataFrame:
    """Compute units sold and returned, return rate, and gross and net sales per sub-category.

    Resent rows are deduplicated by fingerprint, which reduces the amount of data shuffled.
    """
    units = F.col("quantity")
    sold_units = sum_if(units > 0, "quantity")
    returned_units = F.abs(sum_if(units < 0, "quantity"))
    return (
        normalize_bronze(bronze)
        .select(
            fingerprint(RAW_COLUMNS), "category", "sub_category", "quantity", "sales"
        )
        .distinct()
        .withColumns(
            {name: parse_number(F.col(name)) for name in ("quantity", "sales")}
        )
        .filter((units != 0) & is_finite(units))
        .groupBy("category", "sub_category")
        .agg(
            sold_units.alias("sold_units"),
            returned_units.alias("returned_units"),
            F.try_divide(returned_units, sold_units).alias("return_rate"),
            round_to_cents(sum_if(units > 0, "sales")).alias("gross_sales"),
            money_sum("sales").alias("net_sales"),
        )
    )


def _rounded_totals() -> list[Column]:
    return [money_sum(name).alias(f"total_{name}") for name in ("sales", "profit")]


def profitability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin, rolled up from sub-category to the grand total."""
    return drill_down(*read_tables(spark, data_dir, "fact_orders", "dim_products"))


def discount_band_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin for each sub-category and discount band."""
    return by_discount_band(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the largest losses in each sub-category."""
    return worst_products(*read_tables(spark, data_dir, "fact_orders", "dim_products"))


def margin_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose margin suggests a pricing or data entry error."""
    return margin_outliers(*read_tables(spark, data_dir, "fact_orders", "dim_products"))


def return_rates_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates per sub-category from bronze, since silver filters out returns."""
    return return_rates(read_table(spark, data_dir, "raw_order_lines"))
