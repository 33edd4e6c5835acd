"""Rounding, totals and margins for monetary amounts: doubles that may be NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.parsing import is_finite


def round_to_cents(amount: Column | str) -> Column:
    """Round to cents, half away from zero, treating null as 0."""
    return F.round(F.coalesce(amount, F.lit(0.0)), 2)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts and round to cents, returning 0 if there are no values."""
    return round_to_cents(F.sum(amount))


def line_totals() -> list[Column]:
    """Return the order line aggregates ``line_count``, ``total_sales`` and ``total_profit``."""
    return [
        F.count("*").alias("line_count"),
        money_sum("sales_amount").alias("total_sales"),
        money_sum("profit_amount").alias("total_profit"),
    ]


def margin_pct(
    profit_col: str = "profit_amount", sales_col: str = "sales_amount"
) -> Column:
    """Return profit as an unrounded percentage of sales, or null if sales are zero or null."""
    return F.try_divide(profit_col, sales_col) * 100


def margin_of_totals() -> Column:
    """Compute the unrounded profit margin from the ``line_totals`` aggregates."""
    return F.try_divide(100 * F.col("total_profit"), "total_sales").alias(
        "profit_margin_pct"
    )


def reported_line_margin() -> Column:
    """Return an order line's profit margin as shown on the dashboard.

    Zero or null sales give a margin of 0, which is included in averages.
    """
    has_sales = F.col("sales_amount") != 0
    return (
        F.when(has_sales, F.round(margin_pct(), 2))
        .otherwise(0.0)
        .alias("profit_margin_pct")
    )


def has_margin() -> Column:
    """Check whether an order line has positive, finite sales and finite profit."""
    return (
        (F.col("sales_amount") > 0)
        & is_finite("sales_amount")
        & is_finite("profit_amount")
    )


def discounted_sales() -> Column:
    """Return an order line's sales amount after discount."""
    discount_factor = 1 - F.col("discount_rate")
    return F.round(F.col("sales_amount") * discount_factor, 2).alias(
        "discounted_sales_amount"
    )
