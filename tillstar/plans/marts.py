"""Gold layer transformations: the denormalized sales fact and its dashboard aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_if
from tillstar.functions.dates import delivery_days
from tillstar.functions.money import discounted_sales, margin_pct, reported_line_margin
from tillstar.operators.joins import skew_safe_join, join_and_aggregate
from tillstar.operators.ranking import top_n
from tillstar.plans.dimensions import filter_to_duplicate_keys
from tillstar.schemas import SUB_CATEGORY_COLUMNS
from tillstar.sources.inputs import Star

_ORDER_DATE_ATTRIBUTES = ("year", "quarter", "month_number", "month_name")
_SHIPPING_GROUP_COLUMNS = ("region", "shipping_mode")
_CUSTOMER_COLUMNS = ("customer_key", "customer_name", "customer_segment", "region")

# Captions for the KPI card: `kpis(sales).withColumnsRenamed(KPI_CAPTIONS)`.
KPI_CAPTIONS = {
    "total_revenue": "Total Revenue",
    "total_profit": "Total Profit",
    "avg_profit_margin_pct": "Avg Profit Margin %",
    "total_orders": "Total Orders",
    "avg_delivery_days": "Avg Delivery Days",
}


def fact_sales(star: Star) -> DataFrame:
    """Left-join the fact to its dimensions and add delivery days, margin and discounted sales.

    Duplicate dimension keys fan out the fact rows; ``deduplicate_dimensions`` prevents that.
    """
    # Join products last to keep long product names out of any shuffle of the fact rows.
    lines = _join_date_and_customer(star)
    sales = skew_safe_join(
        lines, star.dim_products, "product_key", keys_from=star.fact_orders
    )
    return sales.select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        *(f"order_{name}" for name in _ORDER_DATE_ATTRIBUTES),
        "customer_key",
        "customer_name",
        "customer_segment",
        "city",
        "state",
        "region",
        "country",
        "product_key",
        "product_name",
        *SUB_CATEGORY_COLUMNS,
        "shipping_mode",
        "order_quantity",
        "sales_amount",
        "discount_rate",
        discounted_sales(),
        "profit_amount",
        reported_line_margin(),
        delivery_days(),
    )


def preview(star: Star, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary rows of the denormalized fact.

    Left joins drop no rows, so only ``count`` fact rows and their dimension rows are fetched.
    """
    fact_sample = star.fact_orders.limit(count).toArrow()

    def filter_to_sample_keys(dimension: DataFrame, key: str) -> DataFrame:
        return dimension.filter(
            F.col(key).isin(fact_sample[key].drop_null().to_pylist())
        )

    sales = fact_sales(
        star._replace(
            fact_orders=star.fact_orders.sparkSession.createDataFrame(fact_sample),
            dim_customers=filter_to_sample_keys(star.dim_customers, "customer_key"),
            dim_products=filter_to_sample_keys(star.dim_products, "product_key"),
        )
    )
    preview_columns = (
        "order_id",
        "customer_name",
        "product_sub_category",
        "sales_amount",
    )
    return sales.select(*preview_columns, "profit_margin_pct", "delivery_days").limit(
        count
    )


def profitability(sales: DataFrame) -> DataFrame:
    """Return sales, profit and margin per sub-category. ``total_orders`` is a line count."""
    return _with_margin(
        sales.groupBy(*SUB_CATEGORY_COLUMNS).agg(
            *_alias_aggregates(_profit_aggregates())
        )
    )


def profitability_from_star(star: Star) -> DataFrame:
    """Compute ``profitability`` directly, for jobs that do not persist the denormalized fact."""
    duplicate_customers = filter_to_duplicate_keys(star.dim_customers, "customer_key")
    lines = _join_date_and_customer(star._replace(dim_customers=duplicate_customers))
    categories = star.dim_products.select("product_key", *SUB_CATEGORY_COLUMNS)
    return _with_margin(
        join_and_aggregate(lines, categories, "product_key", **_profit_aggregates())
    )


def lowest_margins(by_sub_category: DataFrame, count: int = 5) -> DataFrame:
    """Return the lowest-margin rows of ``profitability``, excluding null margins."""
    sort_order = map(F.asc_nulls_last, ("profit_margin_pct", *SUB_CATEGORY_COLUMNS))
    ranked = top_n(
        by_sub_category.filter("profit_margin_pct IS NOT NULL"), count, *sort_order
    )
    return ranked.select("rank", *by_sub_category.columns)


def additive_totals(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate dashboard measures by sub-category, region, shipping mode and delivery days."""
    margin = F.col("profit_margin_pct")
    aggregates = (
        _profit_aggregates()
        | _shipment_aggregates()
        | {"margins": F.sum(margin), "priced": F.count(margin)}
    )
    return sales.groupBy(
        *group_cols, *SUB_CATEGORY_COLUMNS, *_SHIPPING_GROUP_COLUMNS, "delivery_days"
    ).agg(*_alias_aggregates(aggregates))


def profitability_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``profitability`` from the output of ``additive_totals``."""
    sums = {name: F.sum(name) for name in _profit_aggregates()}
    return _with_margin(
        totals.groupBy(*SUB_CATEGORY_COLUMNS).agg(*_alias_aggregates(sums))
    )


def shipment_counts_from_star(star: Star) -> DataFrame:
    """Count ``fact_sales`` rows by region, shipping mode and delivery days without building it.

    For a large customer dimension, lines are pre-aggregated per customer before the region join.
    """
    duplicate_products = filter_to_duplicate_keys(
        star.dim_products, "product_key"
    ).select("product_key")
    lines = skew_safe_join(
        star.fact_orders.select("*", delivery_days()), duplicate_products, "product_key"
    )
    regions = star.dim_customers.select("customer_key", "region")
    return join_and_aggregate(
        lines,
        regions,
        "customer_key",
        "shipping_mode",
        "delivery_days",
        **_shipment_aggregates(),
    )


def shipping_performance(shipments: DataFrame) -> DataFrame:
    """Return mean, min and max delivery days per region and shipping mode.

    Accepts either sales rows or pre-aggregated shipment counts.
    """
    return _aggregate_shipping(shipments, *_SHIPPING_GROUP_COLUMNS).drop(
        "measured_shipments"
    )


def shipping_by_region(shipments: DataFrame) -> DataFrame:
    """Return mean delivery days per region, averaged over lines rather than per-mode means."""
    return _aggregate_shipping(shipments, "region").drop(
        "min_delivery_days", "max_delivery_days"
    )


def latest_year(star: Star, with_orders: bool = False) -> int | None:
    """Return the date dimension's latest year or, if ``with_orders``, the latest with orders.

    The dimension also holds ship dates, so when December's orders ship in January its latest year
    has no orders and no top customers.
    """
    dates = star.dim_date
    if with_orders:
        order_date_keys = star.fact_orders.select(
            F.col("order_date_key").alias("date_key")
        ).distinct()
        dates = dates.join(order_date_keys, "date_key", "left_semi")
    return dates.select(F.max("year")).first()[0]


def filter_to_year(star: Star, year: int | None) -> Star:
    """Filter the fact to a year's range of order date keys, which enables file skipping."""
    dates = star.dim_date.filter(F.col("year") == year)
    min_key, max_key = dates.select(F.min("date_key"), F.max("date_key")).first()
    in_year = F.col("order_date_key").between(min_key, max_key)
    return star._replace(fact_orders=star.fact_orders.filter(in_year))


def top_customers(sales: DataFrame, year: int | None, count: int = 10) -> DataFrame:
    """Return the top customers by spend in a year, breaking ties deterministically."""
    spend = (
        sales.filter(sales.order_year == year)
        .groupBy(*_CUSTOMER_COLUMNS)
        .agg(
            _rounded_sum("sales_amount").alias("total_spend"),
            _rounded_sum("profit_amount").alias("total_profit_generated"),
            F.count("order_id").alias("total_orders"),
            F.count_distinct("order_id").alias("distinct_orders"),
        )
    )
    return top_n(
        spend,
        count,
        F.desc_nulls_last("total_spend"),
        *map(F.asc_nulls_last, _CUSTOMER_COLUMNS),
    )


def kpis(sales: DataFrame) -> DataFrame:
    """Compute the KPI card. Margin is the mean of line margins, not total profit over revenue."""
    return sales.select(
        _rounded_sum("sales_amount").alias("total_revenue"),
        _rounded_sum("profit_amount").alias("total_profit"),
        F.round(F.avg("profit_margin_pct"), 2).alias("avg_profit_margin_pct"),
        F.count_distinct("order_id").alias("total_orders"),
        F.round(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
    )


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the KPI card from ``additive_totals``, omitting the distinct order count."""
    return totals.select(
        _rounded_sum("total_sales").alias("total_revenue"),
        _rounded_sum("total_profit").alias("total_profit"),
        F.round(F.try_divide(F.sum("margins"), F.sum("priced")), 2).alias(
            "avg_profit_margin_pct"
        ),
        _weighted_avg_delivery_days().alias("avg_delivery_days"),
    )


def _join_date_and_customer(star: Star) -> DataFrame:
    order_dates = star.dim_date.select(
        *(
            F.col(name).alias(f"order_{name}")
            for name in ("date_key", *_ORDER_DATE_ATTRIBUTES)
        )
    )
    with_dates = skew_safe_join(star.fact_orders, order_dates, "order_date_key")
    return skew_safe_join(
        with_dates, star.dim_customers, "customer_key", keys_from=star.fact_orders
    )


def _profit_aggregates() -> dict[str, Column]:
    return {
        "total_sales": F.sum("sales_amount"),
        "total_profit": F.sum("profit_amount"),
        "total_orders": _count_line_ids(),
    }


def _with_margin(totals: DataFrame) -> DataFrame:
    margin = margin_pct("total_profit", "total_sales")
    return totals.withColumn("profit_margin_pct", F.round(margin, 2))


def _shipment_aggregates() -> dict[str, Column]:
    return {"lines": F.count("*"), "total_shipments": _count_line_ids()}


def _aggregate_shipping(shipments: DataFrame, *group_cols: str) -> DataFrame:
    if "lines" not in shipments.columns:
        shipments = shipments.groupBy(*group_cols, "delivery_days").agg(
            *_alias_aggregates(_shipment_aggregates())
        )
    days = F.col("delivery_days")
    return shipments.groupBy(*group_cols).agg(
        _weighted_avg_delivery_days().alias("average_delivery_days"),
        F.min(days).alias("min_delivery_days"),
        F.max(days).alias("max_delivery_days"),
        sum_if(days.isNotNull(), "lines").alias("measured_shipments"),
        F.sum("total_shipments").alias("total_shipments"),
    )


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in aggregates.items()]


def _rounded_sum(column: str) -> Column:
    """Sum a column and round to two decimals. The result is null if it has no non-null values."""
    return F.round(F.sum(column), 2)


def _weighted_avg_delivery_days() -> Column:
    days = F.col("delivery_days")
    return F.round(
        F.try_divide(F.sum(days * F.col("lines")), sum_if(days.isNotNull(), "lines")), 1
    )


def _count_line_ids() -> Column:
    """Count lines with a non-null ``row_id``; dashboard counts exclude the rest."""
    return F.count("row_id")
