"""Exact quantiles per group, without buffering a whole group as Spark's ``percentile`` does."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_group
from tillstar.operators.running import RangePartitionedWindow, running_sum
from tillstar.sources.scratch import materialize

# The sketch's rank error is at most 0.1% of a group's rows; the bracket margin is five times that.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY


def bracketed_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``exact_quantiles`` for a high-cardinality column. Scans the input twice.

    A sketch brackets each quantile. Values outside the brackets are clamped to a bracket boundary,
    which preserves the ordering and the quantiles but lets tasks pre-aggregate those rows before
    the shuffle. About 1% of the rows per quantile remain distinct.
    """
    fractions = sorted(percentile / 100 for percentile in percentiles.values())
    bound_fractions = [
        min(max(fraction + offset, 0.0), 1.0)
        for fraction in fractions
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    sketch = F.percentile_approx(value_col, bound_fractions, _SKETCH_ACCURACY).alias(
        "_edges"
    )
    bracketed = lookup_group(
        df, materialize(df.groupBy(*group_cols).agg(sketch)), group_cols
    )

    value, bounds = F.col(value_col), F.col("_edges")
    clamp_exprs = (
        F.when(value >= bounds[i], F.least(value, bounds[i + 1]))
        for i in range(0, len(bound_fractions), 2)
    )
    clamped = bracketed.select(
        *group_cols, F.greatest(bounds[0], *clamp_exprs).alias(value_col)
    )
    counts = materialize(
        clamped.groupBy(*group_cols, value_col).agg(F.count("*").alias("_weight"))
    )
    return exact_quantiles(counts, group_cols, value_col, percentiles, weight="_weight")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    few_values: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``row_count`` n and its nearest-rank percentiles, at ceil(p * n / 100).

    ``percentiles`` maps each output column to its p; ``value_col`` must not contain nulls. Each row
    counts once, unless ``weight`` names a column of frequency weights.

    Rows are first counted by value. For low-cardinality types (such as days), set ``few_values`` to
    accumulate the counts with a plain window; otherwise a range-partitioned window is used.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        F.sum(weight or F.lit(1)).alias("_rows")
    )
    if few_values:
        group_window = Window.partitionBy(*group_cols)
        cumulative_counts = counts.select(
            "*",
            F.sum("_rows").over(group_window.orderBy(value_col)).alias("_through"),
            F.sum("_rows").over(group_window).alias("row_count"),
        )
    else:
        range_window = RangePartitionedWindow(counts, [*group_cols, value_col])
        group_sizes = materialize(
            range_window.rows.groupBy(*group_cols).agg(
                F.sum("_rows").alias("row_count")
            )
        )
        cumulative_counts = lookup_group(
            range_window.running(_through=running_sum("_rows", group_cols)),
            group_sizes,
            group_cols,
        )

    quantile_exprs = []
    for name, percentile in percentiles.items():
        reaches_percentile = F.col("_through") * 100 >= F.col("row_count") * percentile
        quantile_exprs.append(
            F.min(F.when(reaches_percentile, F.col(value_col))).alias(name)
        )
    return cumulative_counts.groupBy(*group_cols, "row_count").agg(*quantile_exprs)
