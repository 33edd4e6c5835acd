"""DuckDB reference queries for the data quality checks, run over views of the input tables."""

from tillstar.functions.duckdb_sql import day, first_of_month, parse_number, total
from tillstar.plans.duckdb_sql import (
    CUSTOMER_DIMENSION,
    VALID_LINES,
    PRODUCT_DIMENSION,
    RAW_COLUMNS_SQL,
    typed_lines_sql,
)
from tillstar.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    RAW_COLUMNS,
    RAW_DATE_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    SILVER_NAMES,
)

VALIDATION_REPORT = """
    SELECT *, duplicate_row_ids + null_customer_keys + null_product_keys
        + null_city + null_postal_code = 0 AS passed
    FROM (
        SELECT count(*) AS fact_rows, (SELECT count(*) FROM dim_customers) AS customer_rows,
            (SELECT count(*) FROM dim_products) AS product_rows,
            (SELECT count(*) FROM dim_date) AS date_rows,
            count(*) - count(DISTINCT [row_id]) AS duplicate_row_ids,
            count(*) - count(customer_key) AS null_customer_keys,
            count(*) - count(product_key) AS null_product_keys,
            (SELECT count(*) - count(city) FROM dim_customers) AS null_city,
            (SELECT count(*) - count(postal_code) FROM dim_customers) AS null_postal_code
        FROM fact_orders)"""

QUARANTINED_LINES = f"""
    SELECT * EXCLUDE (units), CASE WHEN quantity IS NULL THEN 'missing'
        WHEN units IS NULL THEN 'unreadable' WHEN units = 0 THEN 'zero' ELSE 'return' END AS reason
    FROM (SELECT *, {parse_number("quantity")} AS units FROM raw_order_lines)
    WHERE units IS NULL OR units <= 0"""

_UNPARSEABLE_NUMBER_COUNT = " + ".join(
    f"count({name}) - count({parse_number(name)})" for name in RAW_NUMERIC_COLUMNS
)
_NON_FINITE_COUNT = " + ".join(
    f"count(*) FILTER (NOT isfinite({parse_number(name)}))"
    for name in RAW_NUMERIC_COLUMNS
)
TYPE_VALIDATION_RESULTS = f"""
    SELECT _source_file, count(*) AS row_count,
        count(order_date) - count({day("order_date")}) AS bad_order_dates,
        count(ship_date) - count({day("ship_date")}) AS bad_ship_dates,
        {_UNPARSEABLE_NUMBER_COUNT} AS bad_numbers, {_NON_FINITE_COUNT} AS non_finite_numbers,
        bad_order_dates = 0 AND bad_ship_dates = 0 AS passed,
        if(passed, count(*) FILTER ({parse_number("quantity")} > 0), 0) AS loaded_rows
    FROM raw_order_lines GROUP BY _source_file"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count,
        count(*) FILTER (regexp_full_match({name}, ' *')) AS blank_count,
        count(*) FILTER (NOT regexp_full_match({name}, ' *')
            AND ({name} LIKE ' %' OR {name} LIKE '% ')) AS padded_count,
        count(DISTINCT {name}) AS distinct_count,
        min(length({name}))::INT AS min_length, max(length({name}))::INT AS max_length
    FROM raw_order_lines""" for name in RAW_COLUMNS
)

_PARSE_EXPRESSIONS = {name: day(name) for name in RAW_DATE_COLUMNS} | {
    name: parse_number(name) for name in RAW_NUMERIC_COLUMNS
}
NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{SILVER_NAMES.get(name, name)}' AS column_name, count(*) AS line_count,
        count(*) - count({name}) AS missing_count,
        count({name}) - count({_PARSE_EXPRESSIONS.get(name, name)}) AS unreadable_count,
        if(column_name IN ('city', 'postal_code'), 0, missing_count + unreadable_count)
            AS null_count,
        if(column_name IN ('city', 'postal_code'), missing_count, 0) AS defaulted_count
    FROM raw_order_lines WHERE {parse_number("quantity")} > 0""" for name in RAW_COLUMNS
)

DUPLICATE_LINE_IDS = f"""
    SELECT row_id, count(*) AS row_count, count(DISTINCT [{RAW_COLUMNS_SQL}]) AS version_count,
        count(DISTINCT _ingest_timestamp) AS load_count,
        min(_ingest_timestamp) AS first_loaded, max(_ingest_timestamp) AS last_loaded
    FROM raw_order_lines WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1"""

MISSING_LINE_NUMBERS = """
    SELECT n + 1 AS gap_start, lead(n) OVER (ORDER BY n) - 1 AS gap_end,
        lead(n) OVER (ORDER BY n) - 1 - n AS missing_count
    FROM (SELECT DISTINCT row_id::BIGINT AS n FROM raw_order_lines
          WHERE regexp_full_match(row_id, '[0-9]{1,18}'))
    QUALIFY missing_count > 0"""

LOAD_LATENCY = f"""
    SELECT {first_of_month("order_date")} AS order_month, count(*) AS line_count,
        avg(days) AS average_lag_days, max(days)::INT AS max_lag_days,
        count(*) FILTER (days > 30) AS lines_over_30_days
    FROM (
        SELECT order_date,
            make_timestamp(min(epoch_us(_ingest_timestamp)))::DATE - order_date AS days
        FROM {VALID_LINES} WHERE row_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY row_id, order_date)
    GROUP BY order_month"""


def _key_conflicts_sql(dimension: str, table: str, key: str, *attributes: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{attr}]) > 1, '{attr}', NULL)" for attr in attributes
    )
    return f"""
        SELECT *, fact_rows * (dimension_rows - 1) AS extra_rows FROM (
            SELECT '{dimension}' AS dimension, {key} AS dimension_key, count(*) AS dimension_rows,
                concat_ws(',', {conflict_exprs}) AS differing_columns,
                (SELECT count(*) FROM fact_orders f WHERE f.{key} = d.{key}) AS fact_rows
            FROM {table} d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"""


KEY_CONFLICTS = f"""{_key_conflicts_sql("customer", "dim_customers", *DIM_CUSTOMERS)}
    UNION ALL {_key_conflicts_sql("product", "dim_products", *DIM_PRODUCTS)}"""

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{column}' AS key_column, count(*) - count(k) AS null_rows,
        count(*) FILTER (known) AS matched_rows, count(k) FILTER (NOT known) AS orphan_rows,
        count(DISTINCT k) FILTER (NOT known) AS orphan_keys,
        {total("sales_amount", "FILTER (k IS NOT NULL AND NOT known)")} AS orphan_sales,
        (SELECT count(DISTINCT d.{key}) FROM {table} d
         ANTI JOIN fact_orders f ON f.{column} = d.{key}) AS unused_keys
    FROM (SELECT {column} AS k, sales_amount,
              EXISTS (FROM {table} d WHERE d.{key} = f.{column}) AS known FROM fact_orders f)"""
    for column, table, key in (
        ("customer_key", "dim_customers", "customer_key"),
        ("product_key", "dim_products", "product_key"),
        ("order_date_key", "dim_date", "date_key"),
        ("ship_date_key", "dim_date", "date_key"),
    )
)

KEY_COLLISIONS = f"""
    SELECT customer_key, count(DISTINCT customer_id_raw) AS account_count,
        count(DISTINCT [customer_name, city, postal_code]) AS input_count, count(*) AS line_count,
        count(*) FILTER (customer_name IS NULL OR NOT has_address) AS incomplete_lines
    FROM {VALID_LINES} GROUP BY customer_key HAVING account_count > 1 OR input_count > 1"""

_STAGES = ("bronze", "removed", "silver", "gold")
_STAGE_ROWS = ", ".join(
    f"count(*) FILTER (stage = '{name}') AS {name}_rows" for name in _STAGES
)
_STAGE_SALES = ", ".join(
    total("sales_amount", f"FILTER (stage = '{name}')") + f" AS {name}_sales"
    for name in _STAGES
)
LAYER_RECONCILIATION = f"""
    WITH bronze AS {typed_lines_sql("raw_order_lines")}, stages AS (
        SELECT 'bronze' AS stage, order_date, sales_amount FROM bronze
        UNION ALL SELECT if(order_quantity > 0, 'silver', 'removed'), order_date, sales_amount
            FROM bronze
        UNION ALL SELECT 'gold', order_date, sales_amount FROM {VALID_LINES}
            LEFT JOIN ({CUSTOMER_DIMENSION}) USING (customer_key)
            LEFT JOIN ({PRODUCT_DIMENSION}) USING (product_key))
    SELECT year(order_date)::INT AS order_year, {_STAGE_ROWS}, {_STAGE_SALES}
    FROM stages GROUP BY order_year"""
