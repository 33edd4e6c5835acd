"""Schemas of the landing files and of the tables in each layer."""

from collections.abc import Mapping

# Expected header of an order file after its column names are cleaned.
STANDARD_HEADER = (
    "Row_ID",
    "Order_ID",
    "Order_Date",
    "Ship_Date",
    "Ship_Mode",
    "Customer_ID",
    "Customer_Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal_Code",
    "Region",
    "Product_ID",
    "Category",
    "Sub-Category",
    "Product_Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)


def normalize_column_name(header_name: str) -> str:
    """The plain SQL identifier for a header name: ``Sub-Category`` is ``sub_category``."""
    return header_name.lower().replace("-", "_")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


RAW_COLUMNS = tuple(normalize_column_name(name) for name in STANDARD_HEADER)
AUDIT_COLUMNS = ("_ingest_timestamp", "_source_file")
RAW_DATE_COLUMNS = ("order_date", "ship_date")
RAW_NUMERIC_COLUMNS = ("sales", "quantity", "discount", "profit")

# Raw columns that are renamed in silver and downstream layers.
SILVER_NAMES = {
    "ship_mode": "shipping_mode",
    "customer_id": "customer_id_raw",
    "segment": "customer_segment",
    "product_id": "product_id_raw",
    "category": "product_category",
    "sub_category": "product_sub_category",
    "sales": "sales_amount",
    "quantity": "order_quantity",
    "discount": "discount_rate",
    "profit": "profit_amount",
}

CLEAN_LINE_COLUMNS = (
    *(SILVER_NAMES.get(name, name) for name in RAW_COLUMNS),
    "customer_key",
    "product_key",
    "order_date_key",
    "ship_date_key",
)

LANDING_FILES = {"file_name": "string", "modified_at": "timestamp", "content": "string"}

# Star schema. Date keys are built as int but read as bigint, which supports either stored type.
FACT_ORDERS = {
    "row_id": "string",
    "order_id": "string",
    "order_date_key": "bigint",
    "ship_date_key": "bigint",
    "customer_key": "string",
    "product_key": "string",
    "shipping_mode": "string",
    "order_quantity": "double",
    "sales_amount": "double",
    "discount_rate": "double",
    "profit_amount": "double",
    "order_date": "date",
    "ship_date": "date",
}
DIM_CUSTOMERS = {
    "customer_key": "string",
    "customer_id_raw": "string",
    "customer_name": "string",
    "customer_segment": "string",
    "city": "string",
    "state": "string",
    "region": "string",
    "country": "string",
    "postal_code": "string",
}
DIM_PRODUCTS = {
    "product_key": "string",
    "product_id_raw": "string",
    "product_name": "string",
    "product_category": "string",
    "product_sub_category": "string",
}
DIM_DATE = {
    "calendar_date": "date",
    "date_key": "bigint",
    "year": "int",
    "quarter": "int",
    "month_number": "int",
    "month_name": "string",
    "week_of_year": "int",
    "day_of_month": "int",
    "day_name": "string",
    "is_weekend": "boolean",
}

# Composite key, because sub-category names are not unique across categories.
SUB_CATEGORY_COLUMNS = ("product_category", "product_sub_category")
