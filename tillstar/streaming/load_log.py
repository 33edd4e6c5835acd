"""Micro-batch history for streaming jobs, stored as Parquet instead of in the state store."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.tables import batch_part
from tillstar.sources.warehouse import Warehouse


class LoadLog:
    """A log of every micro-batch's rows, indexed by ``_ingest_timestamp`` range.

    Entries never expire, so rows can arrive arbitrarily late. A batch that arrives in order still
    reads only the files of batches close to it in time.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._table = warehouse.table("silver", name)
        self._spans = warehouse.journal(name)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, replacing any previous attempt, and read it back."""
        saved_df = self._table.append(df, batch_id).read([batch_part(batch_id)])
        ingest_micros = F.unix_micros("_ingest_timestamp")
        min_micros, max_micros = saved_df.select(
            F.min(ingest_micros), F.max(ingest_micros)
        ).first()
        if min_micros is not None:
            self._spans.record(
                self._spans.latest() | {batch_part(batch_id): [min_micros, max_micros]}
            )
        return saved_df

    def near(
        self, batch_id: int, micros_before: int = 0, micros_after: float = math.inf
    ) -> DataFrame:
        """Return rows from other batches ingested within the given window around a batch.

        The result may also include rows ingested after the window ends.
        """
        time_ranges = self._spans.latest()
        if batch_part(batch_id) not in time_ranges:
            return self._table.read([])
        min_micros, max_micros = time_ranges.pop(batch_part(batch_id))
        window_start = min_micros - micros_before
        window_end = max_micros + micros_after
        partitions = [
            partition
            for partition, (start, end) in time_ranges.items()
            if start <= window_end and end >= window_start
        ]
        is_recent = F.col("_ingest_timestamp") >= F.timestamp_micros(
            F.lit(window_start)
        )
        return self._table.read(partitions).filter(is_recent)
