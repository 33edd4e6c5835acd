"""Pre-ingestion validation of order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_text import field_count, parse_record, standard_names
from tillstar.sources.csv_files import CsvFiles, split_contents
from tillstar.sources.inputs import read_table
from tillstar.sources.landing import LandingFolder
from tillstar.sources.warehouse import Warehouse


def audit_headers(headers: DataFrame) -> DataFrame:
    """Compare each normalized header to the expected one; ``status`` is the most severe issue."""
    header = F.coalesce("header", F.array())
    expected = standard_names()
    header_diffs = headers.select(
        "file_name",
        header.alias("header"),
        F.array_except(expected, header).alias("missing"),
        F.filter(header, lambda name: ~F.array_contains(expected, name)).alias("extra"),
        F.filter(header, lambda name, i: F.array_position(header, name) <= i).alias(
            "repeated"
        ),
    )
    status = (
        F.when(F.array_size("header") == 0, "empty")
        .when(F.array_size("repeated") > 0, "clash")
        .when(F.array_size("missing") > 0, "missing")
        .when(F.array_size("extra") > 0, "extra")
        .when(F.col("header") != expected, "reordered")
        .otherwise("ok")
    )
    return header_diffs.select(
        "file_name",
        F.array_size("header").alias("column_count"),
        F.array_join("header", "|").alias("cleaned_header"),
        F.array_join("missing", "|").alias("missing_columns"),
        F.array_join("extra", "|").alias("extra_columns"),
        status.alias("status"),
        F.array_join(F.array_distinct("repeated"), "|").alias("clashing_columns"),
    )


def audit_folder(landing: LandingFolder, files: CsvFiles) -> DataFrame:
    """Audit the headers of the ``files`` read from a landing folder, including empty files."""
    return audit_headers(landing.names().join(files.headers, "file_name", "left"))


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return records whose field count differs from their file's header.

    Ingestion pads or truncates these records.
    """
    expected = F.col("expected_fields")
    actual = F.col("found_fields")
    return (
        records.withColumn("expected_fields", F.array_size("header"))
        .withColumn("found_fields", field_count("record"))
        .filter(actual != expected)
        .select(
            "file_name",
            parse_record("record", ["first"])["first"].alias("first_field"),
            expected,
            actual,
            F.when(actual < expected, "short").otherwise("long").alias("problem"),
            "record",
        )
    )


def quarantine_malformed(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write the malformed records with their raw text to a bronze table, and return it."""
    return warehouse.save(
        "bronze", "malformed_records", find_malformed_records(records)
    )


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing, extra or reordered columns for each order file."""
    files = split_contents(read_table(spark, data_dir, "landing_files"))
    return audit_headers(files.headers).drop("clashing_columns")


def landing_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the order file records that have too few or too many fields."""
    files = split_contents(read_table(spark, data_dir, "landing_files"))
    return quarantine_malformed(Warehouse.temporary(spark), files.records).drop(
        "record"
    )
