"""Streaming ingestion of order files from the landing directory into bronze."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.batches import split_by_time
from tillstar.plans.bronze import (
    bronze_table,
    claim_bronze,
    loaded_records,
    standard_rows,
)
from tillstar.quality.landing import audit_headers
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import batch_part
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import start_stream

QUARANTINED_FILES_TABLE = "files_set_aside"


def start_file_ingest(
    warehouse: Warehouse,
    landing: LandingFolder,
    every: str | None = None,
    max_bytes_per_batch: int = 64 << 30,
    then: Callable[[DataFrame, int], object] | None = None,
) -> StreamingQuery:
    """Append each new file's records exactly once, parsed with the declared all-string schema.

    Files with an unexpected header are recorded in the ``files_set_aside`` quarantine table and do
    not fail the stream. Committed batches are never rewritten. The ``then`` callback receives each
    batch's saved rows and ID, and may be called again for the same batch after a restart.
    """
    bronze = claim_bronze(
        warehouse, "the file stream" if then is None else "the stream to gold"
    )
    quarantine_table = warehouse.table("bronze", QUARANTINED_FILES_TABLE)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            csv_files = landing.split_batch(batch_df.persist())
            rejected_df = audit_headers(csv_files.headers.filter("NOT is_standard"))
            write_tasks = [partial(quarantine_table.append, rejected_df, batch_id)]
            if not bronze.has_batch(batch_id):
                write_tasks.append(
                    partial(bronze.append, standard_rows(csv_files.records), batch_id)
                )
            run_concurrently(warehouse.spark, *write_tasks)
        finally:
            batch_df.unpersist()
        if then is not None:
            then(bronze.read([batch_part(batch_id)]), batch_id)

    files_df = landing.watch(max_bytes_per_batch)
    return start_stream(warehouse, "file_ingest", files_df, ingest_batch, every=every)


def stream_bronze_file_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Ingest files in chronological batches, restarting the stream for each, and return bronze."""
    files_df = read_table(spark, data_dir, "landing_files")
    warehouse = Warehouse.temporary(spark)
    landing = LandingFolder.temporary(spark)
    for delivery_df in split_by_time(files_df, "modified_at", deliveries):
        start_file_ingest(warehouse, landing.deliver(delivery_df)).awaitTermination()
    bronze = bronze_table(warehouse)
    if not bronze.exists():
        # The stream does not trigger a micro-batch until a non-empty file arrives.
        bronze.append(standard_rows(landing.read().records))
    return loaded_records(bronze)
