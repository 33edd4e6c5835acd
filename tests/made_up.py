"""Factories for test rows and files. All names, addresses and amounts are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDERS,
    RAW_COLUMNS,
    STANDARD_HEADER,
)
from tillstar.sources.inputs import Star
from tillstar.sources.landing import LandingFolder

NAN, INFINITY = float("nan"), float("inf")
HEADER = tuple(name.replace("_", " ") for name in STANDARD_HEADER)
BRONZE_SCHEMA = dict.fromkeys(RAW_COLUMNS, "string") | {
    "_ingest_timestamp": "timestamp",
    "_source_file": "string",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_ingest_timestamp(days: float = 0) -> datetime:
    """Return a UTC ingestion timestamp the given number of days after 2023-01-01."""
    return datetime(2023, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


def to_date_key(day: date | None) -> int | None:
    return day and int(f"{day:%Y%m%d}")


def make_bronze_row(**overrides) -> dict:
    """Build a bronze row with valid defaults and optional overrides."""
    return {
        "row_id": "1",
        "order_id": "O-1",
        "order_date": "1/3/2023",
        "ship_date": "1/7/2023",
        "ship_mode": "Standard",
        "customer_id": "C-1",
        "customer_name": "Ada Reed",
        "segment": "Consumer",
        "country": "Utopia",
        "city": "Elm",
        "state": "North",
        "postal_code": "01234",
        "region": "East",
        "product_id": "P-1",
        "category": "Office",
        "sub_category": "Paper",
        "product_name": "Notepad",
        "sales": "100",
        "quantity": "2",
        "discount": "0.1",
        "profit": "20",
        "_ingest_timestamp": make_ingest_timestamp(10),
        "_source_file": "/landing/a.csv",
    } | overrides


def make_fact_row(**overrides) -> dict:
    """Build a fact row, deriving its date keys from its dates unless overridden."""
    row = {
        "row_id": "1",
        "order_id": "O-1",
        "customer_key": "c1",
        "product_key": "p1",
        "shipping_mode": "Standard",
        "order_quantity": 2.0,
        "sales_amount": 100.0,
        "discount_rate": 0.1,
        "profit_amount": 20.0,
        "order_date": date(2023, 1, 3),
        "ship_date": date(2023, 1, 7),
    } | overrides
    date_keys = {
        f"{name}_key": to_date_key(row[name]) for name in ("order_date", "ship_date")
    }
    return date_keys | row


def make_customer_row(**overrides) -> dict:
    values = (
        "c1",
        "C-1",
        "Ada Reed",
        "Consumer",
        "Elm",
        "North",
        "East",
        "Utopia",
        "01234",
    )
    return dict(zip(DIM_CUSTOMERS, values)) | overrides


def make_product_row(**overrides) -> dict:
    return (
        dict(zip(DIM_PRODUCTS, ("p1", "P-1", "Notepad", "Office", "Paper"))) | overrides
    )


def calendar_day(day: date) -> dict:
    values = (
        day,
        to_date_key(day),
        day.year,
        (day.month + 2) // 3,
        day.month,
        f"{day:%B}",
        day.isocalendar().week,
        day.day,
        f"{day:%A}",
        day.weekday() >= 5,
    )
    return dict(zip(DIM_DATE, values))


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], columns: Mapping[str, str]
) -> pa.Table:
    """Build an Arrow table from dict or positional rows; ``columns`` maps names to Spark types."""
    schema = pa.schema(
        {name: _ARROW_TYPES[spark_type] for name, spark_type in columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], **columns: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, **BRONZE_SCHEMA)


def make_fact_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, rows, **FACT_ORDERS)


def make_star_schema(
    spark: SparkSession,
    fact_rows: Sequence[dict],
    customers: Sequence[dict] = (),
    products: Sequence[dict] = (),
) -> Star:
    """Build a star schema whose date dimension covers the dates in ``fact_rows``.

    The customer and product dimensions default to one row each.
    """
    dates = {row[name] for row in fact_rows for name in ("order_date", "ship_date")} - {
        None
    }
    return Star(
        make_fact_df(spark, *fact_rows),
        frame(spark, customers or [make_customer_row()], **DIM_CUSTOMERS),
        frame(spark, products or [make_product_row()], **DIM_PRODUCTS),
        frame(spark, map(calendar_day, dates), **DIM_DATE),
    )


def to_csv_text(records: Iterable[Sequence], line_end: str = "\n") -> str:
    """Serialize records to CSV, quoting values only where needed."""
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def fields_of(line: dict) -> list:
    return [line[name] for name in RAW_COLUMNS]


def make_orders_csv(*rows: dict, line_end: str = "\n") -> str:
    """Return the contents of an orders CSV file with the standard header."""
    return to_csv_text([HEADER, *map(fields_of, rows)], line_end)


def write_landing_files(landing: LandingFolder, **contents: str) -> LandingFolder:
    """Write ``<name>.csv`` files to a local landing folder to simulate an upstream delivery."""
    for name, content in contents.items():
        Path(landing.folder.path, f"{name}.csv").write_bytes(content.encode())
    return landing
