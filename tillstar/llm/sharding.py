"""Size-balanced sharding with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least loaded shard.
Groups of equal size are interchangeable, so the heap only needs a histogram of group sizes. This
gives exactly the same loads as sequential LPT while the groups stay distributed across the
cluster. The histogram is small: ``n`` bytes yield at most ``sqrt(2 n)`` distinct sizes.
"""

import heapq
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_safe_join
from tillstar.operators.running import RangePartitionedWindow, running_row_number
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize

# Storage overhead per document: an 8-byte id and an 8-byte length.
RECORD_OVERHEAD = 16


class ShardLoads:
    """Min-heap of ``(load, shard)``, with ties broken by the lowest shard id."""

    def __init__(self, shards: int):
        self.heap = [(0, shard) for shard in range(shards)]

    def place(self, size: int, num_groups: int) -> list[int]:
        """Assign equal-sized groups, each to the least loaded shard; return the count per shard."""
        counts = [0] * len(self.heap)
        if not size:
            counts[self.heap[0][1]] = num_groups
        elif num_groups > len(counts):
            self._level_up(size, num_groups - len(counts), counts)
        for _ in range(num_groups - sum(counts)):
            load, shard = self.heap[0]
            heapq.heapreplace(self.heap, (load + size, shard))
            counts[shard] += 1
        return counts

    def _level_up(self, size: int, num_groups: int, counts: list[int]) -> None:
        """Bulk-assign groups to shards below the water-filling level, updating ``counts``."""
        cumulative_loads = accumulate(load for load, _ in sorted(self.heap))
        target_load = min(
            (total + size * num_groups) // n
            for n, total in enumerate(cumulative_loads, 1)
        )
        for load, shard in self.heap:
            counts[shard] = max(0, -((load - target_load) // size))
        self.heap = sorted(
            (load + counts[shard] * size, shard) for load, shard in self.heap
        )


def assign_shards(
    df: DataFrame, group_key: Column, size: Column, shards: int
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Rows with the same ``group_key`` (null-safe) get adjacent slots in one shard, ordered by their
    columns. The maximum shard load is at most 4/3 of the optimum. Among groups of equal size, shard
    ids are non-decreasing in key order. A null or negative ``size`` is treated as 0, duplicate rows
    each get a slot, and empty input produces empty output. Existing ``shard`` and ``slot`` columns
    are overwritten. All other columns are shuffled and must be sortable, so pass digests rather
    than long texts.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = materialize(
        df.select(
            F.struct(group_key.alias("key")).alias("group"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("row"),
        )
    )
    group_sizes = materialize(
        packed_df.groupBy("group").agg(F.sum("size").alias("size"))
    )
    ranked_groups = RangePartitionedWindow(group_sizes, ["size", "group"]).running(
        turn=running_row_number(["size"])
    )
    shard = F.size(
        F.filter("last_turns", lambda upper_bound: upper_bound < F.col("turn"))
    )
    assignments = skew_safe_join(
        ranked_groups,
        _build_shard_schedule(group_sizes, shards),
        "size",
        keys_from=group_sizes,
    )
    assignments = materialize(assignments.select("group", shard.alias("shard")))

    sharded_df = skew_safe_join(packed_df, assignments, "group").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    slot_window = RangePartitionedWindow(
        materialize(sharded_df), ["shard", "group", "row", "copy"]
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - 1)
    )
    return (
        slot_window.running(place=running_row_number(["shard"]))
        .select(row.alias("row"))
        .select("row.*")
    )


def _build_shard_schedule(group_sizes: DataFrame, shards: int) -> DataFrame:
    """For each group size, compute the cumulative number of groups assigned up to each shard."""

    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = ShardLoads(shards)
        for batch in batches:
            buckets = zip(batch["size"].to_pylist(), batch["count"].to_pylist())
            upper_bounds = [
                list(accumulate(loads.place(*bucket))) for bucket in buckets
            ]
            yield pa.record_batch({"size": batch["size"], "last_turns": upper_bounds})

    histogram = (
        group_sizes.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    return materialize(
        histogram.mapInArrow(schedule_groups, "size long, last_turns array<long>")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard documents evenly by bytes, co-locating duplicate texts. Null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return assign_shards(docs, F.col("digest"), F.col("size"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
