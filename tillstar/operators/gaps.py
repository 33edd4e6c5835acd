"""Gap detection for numeric sequences and gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.summaries import union_by_name
from tillstar.sources.scratch import materialize

# At each level, values share a block if they differ only in this many low-order bits.
_BLOCK_LEVELS = (16, 32, 48, 63)


def find_missing_ranges(df: DataFrame, number_col: str) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap in a non-negative bigint column.

    Gaps are found hierarchically: first within blocks of values, then between the sub-blocks of
    each larger block. No window partition exceeds 2^16 rows.
    """
    ranges = materialize(
        _consecutive_ranges(df.select(F.col(number_col).alias("number")).dropna())
    )
    block_window = Window.partitionBy("block").orderBy("low")
    gaps = []
    for bits in _BLOCK_LEVELS:
        blocks = ranges.withColumn("block", F.shiftright("low", bits))
        candidate_gaps = blocks.select(
            (F.lag("high").over(block_window) + 1).alias("gap_start"),
            (F.col("low") - 1).alias("gap_end"),
        )
        gaps.append(candidate_gaps.filter("gap_start <= gap_end"))
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_by_name(*gaps)


def _consecutive_ranges(numbers: DataFrame) -> DataFrame:
    """Return ``low`` and ``high`` for each run of consecutive numbers, split at multiples of 64.

    Each task packs its numbers into bitmaps, so a dense sequence shuffles one row per 64 values.
    """
    bitmaps = numbers.groupBy(F.expr("number - number % 64").alias("base")).agg(
        F.expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits")
    )

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bitmaps.bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        offsets = F.filter(
            F.expr("sequence(0, 63)"), lambda bit: F.bit_get(boundary_bits, bit) == 1
        )
        return F.transform(offsets, lambda bit: bitmaps.base + bit)

    lows = find_boundaries(F.shiftleft("bits", 1))
    highs = find_boundaries(F.shiftrightunsigned("bits", 1))
    return bitmaps.select(F.inline(F.arrays_zip(lows, highs)).alias("low", "high"))


def fill_missing_periods(
    totals: DataFrame, group_cols: Sequence[str], period_col: str, step: Column
) -> DataFrame:
    """Add rows so that every group covers each period from the global minimum to the maximum.

    ``totals`` must have at most one row per group and period, so the number of periods bounds the
    window size. Each row is exploded in ``step`` intervals up to the next row, which avoids
    building and joining a grid of groups and periods. Added rows have null metrics.
    """
    totals = materialize(totals)
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    bounds = totals.select(
        F.struct(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
    )
    is_first = F.lag(period_col).over(window).isNull()
    exploded = (
        totals.withColumn("_span", bounds.scalar())
        .select(
            "*",
            F.when(is_first, F.col("_span.first"))
            .otherwise(F.col(period_col))
            .alias("_from"),
            F.coalesce(F.lead(period_col).over(window) - step, "_span.last").alias(
                "_to"
            ),
        )
        .withColumn("_period", F.explode(F.sequence("_from", "_to", step)))
    )
    is_original = F.col("_period") == F.col(period_col)
    metric_cols = (
        name for name in totals.columns if name not in (*group_cols, period_col)
    )
    return exploded.select(
        *group_cols,
        F.col("_period").alias(period_col),
        *(F.when(is_original, F.col(name)).alias(name) for name in metric_cols),
    )
