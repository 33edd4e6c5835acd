"""Production bronze ingestion: append new files incrementally and track every file in a ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.batches import split_by_time
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.summaries import union_by_name
from tillstar.plans.bronze import bronze_table, claim_bronze, standard_rows
from tillstar.sources.inputs import read_table
from tillstar.sources.landing import LandingFolder
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Table
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def file_ledger(warehouse: Warehouse) -> Table:
    """Return the ledger table, which has one row per processed file.

    The status is ``loaded``, ``rejected`` (invalid header) or ``copy`` (duplicate content).
    """
    return warehouse.table("bronze", "file_ledger")


def append_new_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    manifest: DataFrame | None = None,
    files_per_batch: int = 50_000,
) -> int:
    """Ingest files missing from the ledger in batches and return the number of files processed.

    Only new files are opened. Files are deduplicated by content, keeping the earliest by
    modification time. An optional ``manifest`` of ``(file_name, modified_at)`` overrides that time.

    Each batch's ledger entries are staged before its rows are committed. If the job fails between
    the bronze and ledger writes, the next run recovers by committing only the staged entries, so
    bronze rows are never written twice.
    """
    bronze = claim_bronze(warehouse, "the append job")
    ledger = file_ledger(warehouse)
    staging = warehouse.table("bronze", "file_ledger_draft")
    processed_count = 0
    if bronze.has_batch(ledger.writes()):
        processed_count = staging.read().count()
        ledger.append(staging.read(), ledger.writes())

    listing = _with_manifest_timestamps(landing.listing(), manifest)
    while True:
        batch_id = ledger.writes()
        ledger_df = ledger.read() if batch_id else None
        new_files = (
            listing.join(ledger_df, "file_name", "left_anti") if batch_id else listing
        )
        batch_files = (
            new_files.orderBy("modified_at", "file_name")
            .limit(files_per_batch)
            .toArrow()
        )
        log.info("%d new file(s) in %s", len(batch_files), landing.folder.path)
        if batch_id and not len(batch_files):
            return processed_count

        files = landing.read(batch_files["file_id"].drop_null().to_pylist())
        headers = files.headers.select("file_name", "is_standard", "digest")
        file_metadata = warehouse.spark.createDataFrame(batch_files).join(
            headers, "file_name", "left"
        )
        entries = staging.overwrite(
            _build_ledger_entries(materialize(file_metadata), ledger_df)
        ).read()
        files_to_load = entries.filter("status = 'loaded'").select("file_name")
        records = skew_safe_join(files.records, files_to_load, "file_name", "left_semi")
        bronze.append(standard_rows(records), batch_id)
        ledger.append(entries, batch_id)
        processed_count += len(batch_files)
        if len(batch_files) < files_per_batch:
            return processed_count


def ledger_report(warehouse: Warehouse) -> DataFrame:
    """Return each file in the ledger with its status and bronze row count."""
    rows_per_file = bronze_table(warehouse).read().groupBy("file_name").count()
    return (
        file_ledger(warehouse)
        .read()
        .join(rows_per_file, "file_name", "left")
        .select(
            "file_name", "status", "copy_of", F.zeroifnull("count").alias("bronze_rows")
        )
    )


def _with_manifest_timestamps(
    listing: DataFrame, manifest: DataFrame | None
) -> DataFrame:
    if manifest is None:
        return listing
    overrides = manifest.select("file_name", F.col("modified_at").alias("stated_at"))
    return listing.join(overrides, "file_name", "left").select(
        "file_name",
        F.coalesce("stated_at", "modified_at").alias("modified_at"),
        "file_id",
    )


def _build_ledger_entries(
    file_metadata: DataFrame, ledger_df: DataFrame | None
) -> DataFrame:
    """Assign a status to each new file. Previously loaded files take precedence over duplicates."""
    candidates = file_metadata.filter("is_standard").withColumn("is_new", F.lit(True))
    if ledger_df is not None:
        candidates = union_by_name(
            candidates,
            ledger_df.filter("status = 'loaded'").withColumn("is_new", F.lit(False)),
        )
    earliest = F.min(F.struct("is_new", "modified_at", "file_name"))
    originals = candidates.groupBy("digest").agg(
        earliest["file_name"].alias("original")
    )

    copy_of = F.nullif("original", "file_name")
    status = F.when(F.isnull("original"), "rejected").when(copy_of.isNull(), "loaded")
    return skew_safe_join(file_metadata, originals, "digest").select(
        "file_name",
        "modified_at",
        "digest",
        status.otherwise("copy").alias("status"),
        copy_of.alias("copy_of"),
    )


def bronze_append_new_files(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Simulate successive order file deliveries, ingest each one, and return the ledger report."""
    files = read_table(spark, data_dir, "landing_files")
    warehouse = Warehouse.temporary(spark)
    landing = LandingFolder.temporary(spark)
    for delivery in split_by_time(files, "modified_at", num_deliveries):
        append_new_files(warehouse, landing.deliver(delivery), manifest=files)
    append_new_files(warehouse, landing, manifest=files)
    return ledger_report(warehouse)
