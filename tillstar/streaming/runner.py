"""Utilities for starting checkpointed streaming queries and replaying stored tables as streams."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.batches import split_by_time
from tillstar.plans.cleaning import normalize_bronze
from tillstar.session import run_concurrently, shuffle_partitions, temporary_settings
from tillstar.sources.inputs import read_table_stream
from tillstar.sources.scratch import scratch_folder, short_lived_scratch
from tillstar.sources.warehouse import Warehouse

# For state that grows with order lines or customers: off-heap RocksDB with changelog checkpoints.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ROWS_PER_PARTITION = 30_000


def start_stream(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
    spark_conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, checkpointing in the warehouse alongside its output tables.

    Spark replays the last micro-batch after a failure, so ``write_batch`` must be idempotent.
    ``spark_conf`` applies only to this query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation",
            (warehouse.root / "checkpoints" / checkpoint_name).path,
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with temporary_settings(stream_df.sparkSession, spark_conf or {}):
        return writer.start()


def replay_bronze(
    bronze_df: DataFrame,
    start_query: Callable[[Warehouse, DataFrame], StreamingQuery],
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> Warehouse:
    """Replay stored bronze rows through a streaming job and return the new output warehouse.

    Rows arrive in the source directory in batches ordered by ingestion time. The job starts after
    each batch arrives and stops once it has caught up, simulating a scheduled run. Pass the
    ``columns`` the job reads to avoid copying the rest, which are then read as null.
    """
    bronze_df = normalize_bronze(bronze_df)
    spark = bronze_df.sparkSession
    row_count = bronze_df.count()
    # Streaming queries do not coalesce small shuffle partitions, and each has its own state files.
    num_partitions = min(
        shuffle_partitions(spark), row_count // _ROWS_PER_PARTITION + 1
    )
    rows_per_file = row_count // (num_batches * num_partitions) + 1

    replay_dir = scratch_folder(spark)

    def stage_batch(index: int, df: DataFrame) -> None:
        writer = df.select(*columns).write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet((replay_dir / f"waiting/{index}").path)

    batches = enumerate(split_by_time(bronze_df, "_ingest_timestamp", num_batches))
    run_concurrently(spark, *(partial(stage_batch, index, df) for index, df in batches))
    stream_df = read_table_stream(
        spark, (replay_dir / "arrived").create().path, bronze_df.schema
    )

    warehouse = Warehouse.temporary(spark)
    for index in range(num_batches):
        replay_dir.rename(f"waiting/{index}", f"arrived/{index}")
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = start_query(warehouse, stream_df)
        query.awaitTermination()
    return warehouse
