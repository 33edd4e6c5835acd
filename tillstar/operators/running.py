"""Running totals over a whole table, or over groups too large for one task."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A running aggregate and the function that merges its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    group: tuple[str, ...]
    last_row: int


def running_sum(
    value: Column | str, group_cols: Sequence[str] = ()
) -> RunningAggregate:
    """Define a cumulative sum within each group, including the current row."""
    return RunningAggregate(
        F.sum,
        lambda a, b: F.coalesce(a + b, a, b),
        value,
        tuple(group_cols),
        last_row=0,
    )


def running_row_number(group_cols: Sequence[str] = ()) -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1), group_cols)


def preceding_max(
    value: Column | str, group_cols: Sequence[str] = ()
) -> RunningAggregate:
    """Define the maximum over a group's preceding rows, which is null for its first row."""
    return RunningAggregate(F.max, F.greatest, value, tuple(group_cols), last_row=-1)


class RangePartitionedWindow:
    """A window evaluated over evenly sized range partitions, regardless of group size.

    A plain window processes each group in a single task. This class scans each range partition
    independently, then merges in each group's partial aggregates from the preceding partitions.

    ``order_by`` must uniquely identify each row and start with every aggregate's group columns.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], descending: Collection[str] = ()
    ):
        self._order = tuple(order_by)
        self._sort = [
            F.desc(name) if name in descending else F.asc(name) for name in order_by
        ]
        # Range boundaries are sampled, so materialize to keep them stable across later reads.
        self._ranged = materialize(
            rows.repartitionByRange(*self._sort).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        self.rows = self._ranged.drop("_range")

    def running(self, **measures: RunningAggregate) -> DataFrame:
        """Return the rows with a running aggregate column added for each measure."""
        measures_by_group: dict[tuple[str, ...], dict[str, RunningAggregate]] = {}
        for name, measure in measures.items():
            if measure.group != self._order[: len(measure.group)]:
                raise ValueError(
                    f"the order {self._order} does not begin with {measure.group}"
                )
            measures_by_group.setdefault(measure.group, {})[name] = measure

        result = self._ranged.withColumns(
            {name: self._within_range(measure) for name, measure in measures.items()}
        )
        for group_cols, group_measures in measures_by_group.items():
            # Only one group can span each boundary, so this has at most one row per partition.
            carryover = F.broadcast(self._carried_in(group_cols, group_measures))
            keyed = result.withColumn("_piece", F.struct("_range", *group_cols))
            result = keyed.join(carryover, "_piece", "left")
        totals = (
            measure.combine(F.col(f"_earlier_{name}"), F.col(name)).alias(name)
            for name, measure in measures.items()
        )
        return result.select(*self.rows.columns, *totals)

    def _within_range(self, measure: RunningAggregate) -> Column:
        window = (
            Window.partitionBy("_range", *measure.group)
            .orderBy(*self._sort)
            .rowsBetween(Window.unboundedPreceding, measure.last_row)
        )
        return measure.aggregate(measure.value).over(window)

    def _carried_in(
        self, group_cols: tuple[str, ...], measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate each group's preceding partitions, for every partition after its first."""
        group_window = Window.partitionBy(*group_cols).orderBy("_range")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        partial_aggs = (
            m.aggregate(m.value).alias(name) for name, m in measures.items()
        )
        preceding_aggs = (
            m.aggregate(name).over(preceding_window).alias(f"_earlier_{name}")
            for name, m in measures.items()
        )
        return (
            self._ranged.groupBy("_range", *group_cols)
            .agg(*partial_aggs)
            .select(
                F.struct("_range", *group_cols).alias("_piece"),
                F.row_number().over(group_window).alias("_nth"),
                *preceding_aggs,
            )
            .filter("_nth > 1")
            .drop("_nth")
        )
