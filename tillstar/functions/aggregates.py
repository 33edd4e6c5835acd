"""Aggregate helpers with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if there are no values."""
    return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))


def has_multiple_values(col: Column | str) -> Column:
    """Check whether a column has more than one distinct non-null value.

    Comparing min and max avoids the row expansion of a distinct count.
    """
    return ~F.min(col).eqNullSafe(F.max(col))


def rollup_depth(*levels: str) -> Column:
    """Count the rollup levels a row is grouped by, to distinguish subtotals from null keys."""
    return (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
