"""Monthly sales forecasts per sub-category.

A single sub-category has too few sales to estimate seasonality, so trend and seasonality are
fitted on total sales and only the level is estimated per sub-category.
"""

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_if
from tillstar.functions.dates import month_index
from tillstar.functions.money import round_to_cents
from tillstar.functions.parsing import is_finite
from tillstar.plans.dimensions import totals_by_product
from tillstar.schemas import SUB_CATEGORY_COLUMNS
from tillstar.sources.inputs import read_tables
from tillstar.sources.scratch import materialize

log = logging.getLogger(__name__)

# Age at which a month gets half the weight of the latest month.
_HALF_LIFE_MONTHS = 24
# Ridge penalty that shrinks trend and seasonality; it matters with under two years of history.
_REGULARIZATION = 0.1


def fit_seasonal_trend(totals: Mapping[int, float], months: np.ndarray) -> np.ndarray:
    """Fit an exponential trend with monthly seasonality, and return relative sales for ``months``.

    Months are indexed from January of year 0. ``totals`` maps each observed month to its sales.
    """
    observed = np.array(
        [month for month, total in totals.items() if 0 < total < np.inf]
    )
    if not observed.size:
        return np.ones(len(months))

    def design_matrix(indices: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(indices - observed.max()) / 12, np.eye(12)[indices % 12]]
        )

    weights = _decay_weight(observed.max() - observed)
    features = design_matrix(observed) - np.average(
        design_matrix(observed), axis=0, weights=weights
    )
    log_sales = np.log([totals[month] for month in observed])
    weighted = features.T * weights
    coefficients = np.linalg.solve(
        weighted @ features + _REGULARIZATION * np.eye(13), weighted @ log_sales
    )
    return np.exp(np.clip(design_matrix(months) @ coefficients, -20, 20))


def sales_forecast(
    fact: DataFrame, products: DataFrame, horizon: int = 3, hold_out: bool = True
) -> DataFrame:
    """Forecast ``horizon`` months per sub-category, alongside their actual sales.

    With ``hold_out``, backtest on the latest months using only earlier data. Otherwise, forecast
    the months after the latest order.
    """
    lines = fact.filter(F.isnotnull("order_date") & is_finite("sales_amount"))
    month_key = month_index("order_date").alias("month")
    monthly = materialize(
        totals_by_product(lines, products, SUB_CATEGORY_COLUMNS, month_key).drop(
            "profit"
        )
    )
    # Collects only one row per month to the driver.
    totals = dict(monthly.groupBy("month").sum("sales").collect())
    start = max(totals, default=0) + 1 - (horizon if hold_out else 0)
    history = {month: total for month, total in totals.items() if month < start}

    # The level is a weighted sum of past sales, so normalize by the same sum over the fitted curve.
    past = np.array(list(history), dtype=int)
    future = start + np.arange(horizon)
    curve_level = max(
        _decay_weight(start - past) @ fit_seasonal_trend(history, past), 1e-9
    )
    factors = fit_seasonal_trend(history, future) / curve_level
    month = F.col("month")
    level = F.sum(F.when(month < start, F.col("sales") * _decay_weight(start - month)))
    results = (
        F.struct(
            F.make_date(F.lit(index // 12), F.lit(index % 12 + 1), F.lit(1)).alias(
                "order_month"
            ),
            round_to_cents(sum_if(month == index, "sales")).alias("actual_sales"),
            F.greatest(level * factor, F.lit(0.0)).alias("forecast_sales"),
        )
        for index, factor in zip(future.tolist(), factors.tolist())
    )
    return (
        monthly.groupBy(*SUB_CATEGORY_COLUMNS)
        .agg(F.min(month).alias("first_seen"), F.array(*results).alias("results"))
        .filter(F.col("first_seen") < start)
        .select(*SUB_CATEGORY_COLUMNS, F.inline("results"))
    )


def coming_months(fact: DataFrame, products: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast sales per sub-category for the ``horizon`` months after the latest order."""
    return sales_forecast(fact, products, horizon, hold_out=False).drop("actual_sales")


def compute_wape(forecast: DataFrame) -> float | None:
    """Return the total absolute error as a fraction of actual sales (WAPE)."""
    abs_error = F.sum(F.abs(forecast.forecast_sales - forecast.actual_sales))
    return forecast.select(
        F.try_divide(abs_error, F.sum(F.abs("actual_sales")))
    ).first()[0]


def _decay_weight(months_ago):
    return 0.5 ** (months_ago / _HALF_LIFE_MONTHS)


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the per-sub-category forecast on the latest three months, and log the WAPE."""
    forecast = sales_forecast(
        *read_tables(spark, data_dir, "fact_orders", "dim_products")
    )
    log.info(
        "error on the held-out months, as a share of sales: %s", compute_wape(forecast)
    )
    return forecast


def sales_forecast_coming_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales per sub-category for the three months after the latest order."""
    return coming_months(*read_tables(spark, data_dir, "fact_orders", "dim_products"))
