"""Bronze layer: raw order files ingested as strings, with ingest timestamp and source file."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_text import parse_record, standard_names
from tillstar.plans.cleaning import normalize_bronze
from tillstar.quality.landing import audit_folder
from tillstar.schemas import RAW_COLUMNS, STANDARD_HEADER
from tillstar.session import run_concurrently
from tillstar.sources.csv_files import CsvFiles
from tillstar.sources.inputs import read_table
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import FULL_TABLE_PART, Table
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MATCHABLE_BY_NAME = ("ok", "reordered", "extra", "missing")


class MixedLoadsError(ValueError):
    """Raised when another loader populated bronze, so this one would re-ingest the same files."""


def bronze_table(warehouse: Warehouse) -> Table:
    """Return the raw orders table, whose columns use the normalised standard header names."""
    return warehouse.table("bronze", "raw_orders")


def claim_bronze(warehouse: Warehouse, loader: str) -> Table:
    """Claim and return the bronze table. Only the first loader to claim it may append to it."""
    table = bronze_table(warehouse)
    journal = warehouse.journal("bronze_loader")
    owner = (
        "a full load"
        if FULL_TABLE_PART in table.parts()
        else journal.latest().get("loader")
    )
    if owner is None:
        journal.record({"loader": loader})
    elif owner != loader:
        raise MixedLoadsError(
            f"{loader} cannot add to a bronze table that {owner} filled"
        )
    return table


def standard_rows(records: DataFrame) -> DataFrame:
    """Parse records from files with the standard header into bronze rows."""
    return (
        records.filter("is_standard")
        .withColumn("fields", parse_record("record", STANDARD_HEADER))
        .select("fields.*", *_lineage_columns())
    )


def rows_matched_by_name(records: DataFrame, max_columns: int) -> DataFrame:
    """Parse records into bronze rows, mapping columns by name from each file's header.

    Non-standard columns are preserved in ``extra_fields`` as ``name=value|...``.
    """

    def format_extra_field(name: Column, index: Column) -> Column:
        pair = F.concat(name, F.lit("="), F.get("fields", index))
        return F.when(~F.array_contains(standard_names(), name), pair)

    extra_fields = F.nullif(
        F.array_join(F.transform("header", format_extra_field), "|"), F.lit("")
    )
    standard_cols = (
        F.get("fields", F.get("positions", index)).alias(name)
        for index, name in enumerate(STANDARD_HEADER)
    )
    return (
        records.filter("header = array_distinct(header)")
        .withColumn(
            "parsed", parse_record("record", (f"f{n}" for n in range(max_columns)))
        )
        .withColumn("fields", F.array("parsed.*"))
        .select(
            *standard_cols,
            F.when(~F.col("is_standard"), extra_fields).alias("extra_fields"),
            *_lineage_columns(),
        )
    )


def load_bronze(
    warehouse: Warehouse, landing: LandingFolder, by_name: bool = False
) -> Table:
    """Overwrite the bronze table, including its schema, with the files in the landing folder.

    By default only files with the standard header are loaded; ``by_name`` also accepts reordered,
    missing or extra columns. Each file's outcome is recorded in the ``landing_audit`` table.
    """
    table = bronze_table(warehouse)
    overwrite = partial(table.overwrite, allow_schema_change=True)
    files = landing.read()
    if by_name:
        max_columns = _write_header_audit(warehouse, landing, files, _MATCHABLE_BY_NAME)
        overwrite(rows_matched_by_name(files.records, max_columns))
    else:
        run_concurrently(
            warehouse.spark,
            lambda: overwrite(standard_rows(files.records)),
            lambda: _write_header_audit(warehouse, landing, files, ("ok",)),
        )
    return table


def loaded_records(table: Table, *extra_columns: str) -> DataFrame:
    """Read the 21 bronze fields with normalised names, plus ``extra_columns`` and the file name."""
    return normalize_bronze(table.read()).select(
        *RAW_COLUMNS, *extra_columns, "file_name"
    )


def landed_files(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Create a temporary landing folder populated from the ``landing_files`` table."""
    return LandingFolder.temporary(spark).deliver(
        read_table(spark, data_dir, "landing_files")
    )


def _lineage_columns() -> list[Column | str]:
    return [
        F.current_timestamp().alias("_ingest_timestamp"),
        "_source_file",
        "file_name",
    ]


def _write_header_audit(
    warehouse: Warehouse,
    landing: LandingFolder,
    files: CsvFiles,
    accepted_statuses: tuple[str, ...],
) -> int:
    """Write and log the header audit; return the maximum column count among accepted files."""
    audit = audit_folder(landing, files)
    audit = audit.withColumn("set_aside", ~audit.status.isin(*accepted_statuses))
    example = F.concat_ws(": ", "file_name", F.nullif("clashing_columns", F.lit("")))
    status_summary = (
        warehouse.save("bronze", "landing_audit", audit)
        .groupBy("status", "set_aside")
        .agg(F.count("*"), F.min(example), F.max("column_count"))
        .collect()
    )
    max_columns = 1
    for status, is_rejected, file_count, example_file, column_count in status_summary:
        if is_rejected:
            log.warning(
                "set aside %d file(s) as %s, such as %s",
                file_count,
                status,
                example_file,
            )
        else:
            max_columns = max(max_columns, column_count)
    return max_columns


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files that have the standard header, and return the bronze table."""
    with Warehouse.on_trial(spark) as warehouse:
        return loaded_records(load_bronze(warehouse, landed_files(spark, data_dir)))


def bronze_schema_drift_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files with schema drift, matching columns by name; return the bronze table."""
    table = load_bronze(
        Warehouse.temporary(spark), landed_files(spark, data_dir), by_name=True
    )
    return loaded_records(table, "extra_fields")
