"""Helpers for joining dimensions that contain duplicate keys.

A plain join fans out each order line to every matching dimension row. The ``with_*`` and
``totals_by_*`` functions use only the minimum row per key, so each line is counted exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import fits_broadcast, skew_safe_join, join_and_aggregate
from tillstar.operators.ranking import min_row_per_key
from tillstar.sources.inputs import Star
from tillstar.sources.scratch import materialize


def one_row_per_key(dimension: DataFrame, key: str) -> DataFrame:
    """Drop null keys and deduplicate, keeping the minimum row per key by whole-row comparison."""
    return min_row_per_key(dimension.filter(F.isnotnull(key)), key)


def deduplicate_dimensions(star: Star) -> Star:
    """Return the star schema with the customer and product dimensions deduplicated by key."""
    return star._replace(
        dim_customers=one_row_per_key(star.dim_customers, "customer_key"),
        dim_products=one_row_per_key(star.dim_products, "product_key"),
    )


def filter_to_duplicate_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Reduce a dimension to its duplicate keys, for a left join that uses none of its attributes.

    The only effect of such a join is fan-out on duplicate keys. These keys are few and can often
    be broadcast, avoiding a shuffle of the fact table. A dimension that is already small enough
    to broadcast is returned unchanged.
    """
    if fits_broadcast(dimension):
        return dimension
    keys = dimension.select(key).dropna()
    duplicates = skew_safe_join(
        keys, keys.groupBy(key).count().filter("count > 1"), key, "left_semi"
    )
    return materialize(duplicates.to(dimension.schema))


def with_customer(df: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Add customer attributes by ``customer_key``; they are null for unmatched keys."""
    return skew_safe_join(
        df, _select_attributes(customers, "customer_key", attributes), "customer_key"
    )


def with_product(
    df: DataFrame,
    products: DataFrame,
    *attributes: str,
    keys_from: DataFrame | None = None
) -> DataFrame:
    """Add product attributes by ``product_key``; they are null for null and unmatched keys."""
    lookup_df = _select_attributes(products, "product_key", attributes)
    return skew_safe_join(df, lookup_df, "product_key", keys_from=keys_from)


def totals_by_customer(
    fact: DataFrame,
    customers: DataFrame,
    attributes: Sequence[str],
    *group_cols: Column | str
) -> DataFrame:
    """Aggregate unrounded ``lines``, ``sales`` and ``profit`` by customer attributes and fact columns."""
    lookup_df = _select_attributes(customers, "customer_key", attributes)
    return join_and_aggregate(fact, lookup_df, "customer_key", *group_cols, **_totals())


def totals_by_product(
    fact: DataFrame,
    products: DataFrame,
    attributes: Sequence[str],
    *group_cols: Column | str
) -> DataFrame:
    """Aggregate unrounded ``lines``, ``sales`` and ``profit`` by product attributes and fact columns."""
    lookup_df = _select_attributes(products, "product_key", attributes)
    return join_and_aggregate(fact, lookup_df, "product_key", *group_cols, **_totals())


def _select_attributes(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    return one_row_per_key(dimension, key).select(key, *attributes)


def _totals() -> dict[str, Column]:
    return {
        "lines": F.count("*"),
        "sales": F.sum("sales_amount"),
        "profit": F.sum("profit_amount"),
    }
