"""Registry of named reports that can be run against a saved warehouse."""

from collections.abc import Callable
from inspect import getdoc
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstar.analytics import (
    baskets,
    customers,
    identity,
    kpi_cube,
    orders,
    profitability,
    shipping,
    sketches,
    trends,
)
from tillstar.models import delivery, forecast, losses, recommendations, segments
from tillstar.plans import marts, month_end
from tillstar.plans.bronze import bronze_table
from tillstar.quality import gates, loads, reconciliation, star
from tillstar.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A DataFrame transformation and the function that reads its inputs from a warehouse."""

    compute: Callable[..., DataFrame]
    inputs: Callable[[Warehouse], list]

    @property
    def purpose(self) -> str:
        """The first line of the ``compute`` function's docstring."""
        return getdoc(self.compute).splitlines()[0].replace("``", "")


def _table_reader(layer: str, *names: str) -> Callable[[Warehouse], list]:
    return lambda warehouse: [warehouse.table(layer, name).read() for name in names]


def _read_bronze(warehouse: Warehouse) -> list:
    return [bronze_table(warehouse).read()]


def _read_star(warehouse: Warehouse) -> list:
    return [warehouse.star()]


_fact = _table_reader("silver", "fact_orders")
_read_fact_and_customers = _table_reader("silver", "fact_orders", "dim_customers")
_read_fact_and_products = _table_reader("silver", "fact_orders", "dim_products")
_read_fact_customers_and_products = _table_reader(
    "silver", "fact_orders", "dim_customers", "dim_products"
)
_read_fact_and_dates = _table_reader("silver", "fact_orders", "dim_date")
_read_sales = _table_reader("gold", "fact_sales")
_read_subcategory_profitability = _table_reader(
    "gold", "agg_profitability_by_subcategory"
)

REPORTS = {
    # Dashboard
    "kpis": Report(marts.kpis, _read_sales),
    "lowest_margins": Report(marts.lowest_margins, _read_subcategory_profitability),
    "shipping_by_region": Report(marts.shipping_by_region, _read_sales),
    "kpi_cube": Report(kpi_cube.slicer_cube, _read_fact_customers_and_products),
    # Data quality
    "column_profile": Report(loads.column_profile, _read_bronze),
    "repeated_line_ids": Report(loads.repeated_line_ids, _read_bronze),
    "missing_line_numbers": Report(loads.missing_line_numbers, _read_bronze),
    "load_latency": Report(loads.load_latency, _read_bronze),
    "removed_lines": Report(gates.removed_lines, _read_bronze),
    "typing_failures": Report(gates.typing_failures, _read_bronze),
    "null_profile": Report(reconciliation.null_profile, _read_bronze),
    "key_collisions": Report(reconciliation.key_collisions, _read_bronze),
    "reconciliation": Report(reconciliation.reconcile_layers, _read_bronze),
    "validation": Report(star.validation_report, _read_star),
    "key_conflicts": Report(star.key_conflicts, _read_star),
    "referential_integrity": Report(star.referential_integrity, _read_star),
    # Profitability
    "drill_down": Report(profitability.drill_down, _read_fact_and_products),
    "discount_bands": Report(profitability.by_discount_band, _read_fact_and_products),
    "worst_products": Report(profitability.worst_products, _read_fact_and_products),
    "margin_outliers": Report(profitability.margin_outliers, _read_fact_and_products),
    "return_rates": Report(profitability.return_rates, _read_bronze),
    "best_sellers": Report(sketches.best_sellers, _read_bronze),
    "product_pairs": Report(baskets.product_pairs, _fact),
    "sub_category_sets": Report(
        baskets.frequent_sub_category_sets, _read_fact_and_products
    ),
    # Sales over time
    "monthly_trend": Report(trends.monthly_trend, _read_fact_and_products),
    "daily_trend": Report(trends.daily_trend, _read_fact_and_customers),
    "orders_and_shipments": Report(trends.orders_and_shipments, _read_fact_and_dates),
    "close_versus_final": Report(month_end.close_versus_final, _read_bronze),
    # Shipping
    "delivery_percentiles": Report(
        shipping.delivery_percentiles, _read_fact_and_customers
    ),
    "slow_states": Report(shipping.slow_states, _read_fact_and_customers),
    "backlog": Report(shipping.backlog, _read_fact_and_customers),
    # Orders and customers
    "order_headers": Report(orders.order_headers, _fact),
    "order_sequence": Report(orders.orders_in_sequence, _fact),
    "order_value_quantiles": Report(
        sketches.order_value_quantiles, _read_fact_and_customers
    ),
    "monthly_sketches": Report(sketches.monthly_sketches, _read_fact_and_customers),
    "distinct_counts": Report(
        sketches.distinct_counts, _table_reader("gold", "report_monthly_sketches")
    ),
    "audit_sample": Report(orders.audit_sample, _read_fact_and_customers),
    "top_accounts": Report(customers.top_accounts, _read_fact_and_customers),
    "spend_ranking": Report(customers.spend_ranking, _fact),
    "rfm_scores": Report(customers.rfm_scores, _fact),
    "cohort_retention": Report(customers.cohort_retention, _read_fact_and_customers),
    "address_history": Report(identity.address_history, _read_bronze),
    "lines_at_address": Report(identity.lines_at_address, _read_bronze),
    "identity_clusters": Report(identity.identity_clusters, _read_bronze),
    # Models
    "break_even_discounts": Report(
        losses.break_even_discounts, _read_fact_and_products
    ),
    "loss_risk": Report(losses.score_losses, _read_fact_and_products),
    "predicted_delivery": Report(
        delivery.predict_delivery_days, _read_fact_and_customers
    ),
    "value_clusters": Report(segments.value_clusters, _fact),
    "forecast_test": Report(forecast.sales_forecast, _read_fact_and_products),
    "forecast": Report(forecast.coming_months, _read_fact_and_products),
    "recommendations": Report(recommendations.recommend, _fact),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute a report, save it as the gold table ``report_<name>``, and return the saved table."""
    report = REPORTS[name]
    return warehouse.save(
        "gold", f"report_{name}", report.compute(*report.inputs(warehouse))
    )
