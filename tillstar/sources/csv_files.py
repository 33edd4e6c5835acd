"""Split CSV files into two DataFrames: headers (one row per file) and records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.csv_text import (
    can_close_quotes,
    data_records,
    ends_in_quotes,
    header_names,
    header_record,
    standard_names,
)
from tillstar.operators.joins import skew_safe_join, lookup_group
from tillstar.operators.running import RangePartitionedWindow, running_sum
from tillstar.sources.folder import escape_glob
from tillstar.sources.scratch import materialize

_BLOCK_KEY = ("_source_file", "block")


class CsvFiles(NamedTuple):
    """CSV headers and records, both with the source file and its header metadata.

    ``header`` holds the cleaned column names, ``is_standard`` indicates whether they match the
    standard header in order, and ``positions`` holds each standard column's index (-1 if missing).
    ``headers`` also has a content ``digest``, and ``records`` has the raw text of each ``record``.
    """

    headers: DataFrame
    records: DataFrame


def split_contents(files: DataFrame) -> CsvFiles:
    """Split whole files in a ``content`` column into headers and records without a shuffle."""
    parsed = _parse_header(files.withColumn("header", header_record("content")))
    return CsvFiles(
        headers=parsed.withColumn("digest", F.sha2("content", 256)).drop("content"),
        records=parsed.withColumn("record", F.explode(data_records("content"))).drop(
            "content"
        ),
    )


def split_large_files(spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
    """Split files too large for Spark's ``multiLine`` mode, which reads each file in one task.

    Files are read as lines, block by block, and yield the same records as ``split_contents``.
    """
    lines = _with_line_number_and_quote_state(
        materialize(_read_lines_by_block(spark, paths))
    )
    records = _merge_multiline_records(lines)
    non_empty_line = F.when(F.col("record") != "", F.col("line"))
    # Each hash includes the line number, so both checksums can be aggregated in any order.
    # The text reader strips the BOM and trailing newline, so the digest adds the file size.
    checksums = (
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "line", "text"))) for seed in (1, 2)
    )
    headers = materialize(
        records.groupBy("_source_file")
        .agg(
            F.min(non_empty_line).alias("header_line"),
            F.min_by("record", non_empty_line).alias("header"),
            F.concat_ws("-", F.max("file_size"), *checksums).alias("digest"),
        )
        .transform(_parse_header)
    )
    joined = skew_safe_join(
        records.filter("record != ''"), headers, "_source_file", "inner"
    )
    metadata_columns = ["_source_file", "header", "is_standard", "positions"]
    return CsvFiles(
        headers=headers.select(*metadata_columns, "digest"),
        records=joined.filter("line > header_line").select(*metadata_columns, "record"),
    )


def _parse_header(files: DataFrame) -> DataFrame:
    """Parse ``header`` into column names and match them to the standard header, once per file."""
    expected_names = standard_names()
    positions = F.transform(
        expected_names, lambda name: F.array_position("header", name) - 1
    )
    return files.withColumn("header", header_names("header")).withColumns(
        {
            "is_standard": F.col("header") == expected_names,
            "positions": positions.cast("array<int>"),
        }
    )


def _read_lines_by_block(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and number lines within each file block, tracking cumulative quote state transitions.

    The state is 1 inside a quoted value and 0 outside. A line preserves it, flips it, or resets it
    to a fixed value. The state after a line is therefore ``(base + flips) % 2``, where ``base``
    is derived from the last reset. Until a block's first reset, ``base`` is null and the block's
    initial state applies.
    """
    # The file path is a URI, so escape plus signs to keep them from being decoded as spaces.
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    text = F.col("value")
    lines = spark.read.text([escape_glob(path) for path in paths], lineSep="\n").select(
        path.alias("_source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("position"),
        text.alias("text"),
        ends_in_quotes(text, begins_in_quotes=False).cast("int").alias("from_0"),
        ends_in_quotes(text, begins_in_quotes=True).cast("int").alias("from_1"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    reset_base = F.expr("CASE WHEN from_0 = from_1 THEN from_0 + flips END")
    return (
        lines.withColumn(
            "flips", F.count_if(F.expr("from_0 > from_1")).over(block_window)
        )
        .withColumn("base", F.last(reset_base, ignorenulls=True).over(block_window))
        .withColumns(
            {
                "nth": F.row_number().over(block_window),
                "flips_before": F.lag("flips", default=0).over(block_window),
                "base_before": F.lag("base").over(block_window),
                "bytes": F.octet_length("text"),
                "can_close": can_close_quotes(F.col("text")),
            }
        )
        .drop("position", "from_0", "from_1")
    )


def _with_line_number_and_quote_state(lines: DataFrame) -> DataFrame:
    """Add file-level line numbers and flag lines that start or end inside a quoted value."""
    file_window = Window.partitionBy("_source_file")
    preceding = file_window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.sum("bytes").alias("bytes"),
            F.max("flips").alias("flips"),
            F.max_by("base", "nth").alias("base"),
            F.max(F.when(F.col("can_close"), F.col("nth"))).alias("last_closing"),
        )
        .withColumn("earlier_lines", F.zeroifnull(F.sum("lines").over(preceding)))
        .withColumn("earlier_flips", F.zeroifnull(F.sum("flips").over(preceding)))
        .withColumn(
            "base",
            F.last(F.expr("base + earlier_flips"), ignorenulls=True).over(preceding),
        )
        .select(
            *_BLOCK_KEY,
            "earlier_lines",
            F.expr("zeroifnull(base) + earlier_flips AS start"),
            F.max(F.expr("earlier_lines + last_closing"))
            .over(file_window)
            .alias("last_closing"),
            F.sum("lines").over(file_window).alias("last_line"),
            F.sum(F.expr("bytes + lines")).over(file_window).alias("bytes_with_breaks"),
        )
    )
    # An opening quote with no possible closing quote is treated as a literal character.
    is_continuation = (
        "(coalesce(base_before, start) + flips_before) % 2 = 1 AND line <= last_closing"
    )
    has_continuation = "(coalesce(base, start) + flips) % 2 = 1 AND line < last_closing"
    # Without a trailing newline, a file is one byte under bytes_with_breaks; a BOM adds three.
    lacks_newline = "line = last_line AND file_size - bytes_with_breaks IN (-1, 2)"
    return (
        lookup_group(lines, blocks, _BLOCK_KEY)
        .withColumn("line", F.expr("earlier_lines + nth"))
        .selectExpr(
            "_source_file",
            "file_size",
            "text",
            "line",
            f"{is_continuation} AS continues",
            f"{has_continuation} AS goes_on",
            f"{lacks_newline} AS lacks_break",
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return each ``record`` with its starting ``line``. Only multiline records are shuffled."""
    is_multiline = F.col("continues") | F.col("goes_on")
    record_number = running_sum((~F.col("continues")).cast("int"), ["_source_file"])
    sorted_lines = F.array_sort(F.collect_list(F.struct("line", "text")))
    merged = materialize(
        RangePartitionedWindow(lines.filter(is_multiline), ["_source_file", "line"])
        .running(nth=record_number)
        .groupBy("_source_file", "file_size", "nth")
        .agg(
            F.min("line").alias("line"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
            F.bool_or("lacks_break").alias("lacks_break"),
        )
        .drop("nth")
    )
    stripped_text = F.regexp_replace("text", r"\r\z", "")
    return (
        lines.filter(~is_multiline)
        .select(*merged.columns)
        .union(merged)
        .withColumn(
            "record",
            F.when(F.col("lacks_break"), F.col("text")).otherwise(stripped_text),
        )
    )
