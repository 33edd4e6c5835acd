"""Readers for input tables stored in a single folder as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar import schemas
from tillstar.sources.folder import Folder, escape_glob
from tillstar.sources.tables import FULL_TABLE_PART, Table

# Bronze tables are omitted: their schemas are defined upstream, so they are inferred and validated.
_INPUT_SCHEMAS = {
    "landing_files": schemas.LANDING_FILES,
    "fact_orders": schemas.FACT_ORDERS,
    "dim_customers": schemas.DIM_CUSTOMERS,
    "dim_products": schemas.DIM_PRODUCTS,
    "dim_date": schemas.DIM_DATE,
}


class Star(NamedTuple):
    """The silver fact table and its three dimensions."""

    fact_orders: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read
    if name in _INPUT_SCHEMAS:
        reader = reader.schema(schemas.to_ddl(_INPUT_SCHEMAS[name]))
    return reader.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the tables of the silver star schema."""
    return Star(*read_tables(spark, data_dir, *Star._fields))


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders.

    If ``schema`` is omitted, it is inferred from the existing files. For a warehouse table, the
    stream includes only batches committed so far and excludes files left by interrupted loads.
    To pick up later batches, restart the job with a new stream.
    """
    source_glob = escape_glob(path)
    table = Table(Folder(spark, path))
    if table.exists():
        parts = table.parts()
        if FULL_TABLE_PART in parts or table.is_split():
            raise ValueError(
                f"{path} is overwritten, so a stream would count its rows repeatedly"
            )
        source_glob = source_glob + "/{" + ",".join(parts.values()) + "}"
    schema = schema or spark.read.parquet(source_glob, recursiveFileLookup=True).schema
    return spark.readStream.schema(schema).parquet(
        source_glob, recursiveFileLookup=True
    )
