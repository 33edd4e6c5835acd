"""Global and per-group top-N selection, with rows pruned in each task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the minimum row (columns compared left to right, nulls last)."""
    attribute_cols = [name for name in df.columns if name != key]
    nulls_last = F.struct(
        *(term for name in attribute_cols for term in (F.isnull(name), name))
    )
    return (
        df.groupBy(key)
        .agg(F.min(nulls_last).alias("_least"))
        .select(*(name if name == key else f"_least.{name}" for name in df.columns))
    )


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in sort order, with their position as ``rank``.

    The limit is applied first, so the ranking window processes at most ``n`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their position as ``rank``.

    Spark plans this filter as a partial ``WindowGroupLimit``: each task emits at most
    ``n`` rows per group, so no task receives a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
