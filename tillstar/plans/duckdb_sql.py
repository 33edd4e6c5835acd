"""DuckDB queries that reproduce the output of the layer jobs from views of the input tables."""

from tillstar.functions.duckdb_sql import (
    day,
    first_of_month,
    parse_number,
    rounded,
    total,
)
from tillstar.schemas import (
    CLEAN_LINE_COLUMNS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    RAW_COLUMNS,
    RAW_DATE_COLUMNS,
    RAW_NUMERIC_COLUMNS,
)

RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
FACT_COLUMNS_SQL = ", ".join(FACT_ORDERS)
_CUSTOMER_COLUMNS_SQL = ", ".join(DIM_CUSTOMERS)
_PRODUCT_COLUMNS_SQL = ", ".join(DIM_PRODUCTS)
LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("_ingest_timestamp", "_source_file", *RAW_COLUMNS)
)


def typed_lines_sql(bronze: str) -> str:
    """Build a subquery that parses all bronze rows and adds their dimension keys."""
    return f"""(
        SELECT *,
            sha256(concat_ws('|', customer_name, city, postal_code)) AS customer_key,
            sha256(product_id_raw) AS product_key,
            strftime(order_date, '%Y%m%d')::INT AS order_date_key,
            strftime(ship_date, '%Y%m%d')::INT AS ship_date_key
        FROM (
            SELECT b.* REPLACE (
                    {day("b.order_date")} AS order_date, {day("b.ship_date")} AS ship_date,
                    coalesce(b.city, 'Unknown City') AS city,
                    coalesce(b.postal_code, '00000') AS postal_code),
                ship_mode AS shipping_mode, customer_id AS customer_id_raw,
                segment AS customer_segment, product_id AS product_id_raw,
                category AS product_category, sub_category AS product_sub_category,
                {parse_number("sales")} AS sales_amount, {parse_number("quantity")} AS order_quantity,
                {parse_number("discount")} AS discount_rate, {parse_number("profit")} AS profit_amount,
                b.city IS NOT NULL AND b.postal_code IS NOT NULL AS has_address
            FROM {bronze} AS b))"""


def valid_sales_lines_sql(bronze: str) -> str:
    """Build a subquery that selects the typed lines with a positive quantity."""
    return f"(SELECT * FROM {typed_lines_sql(bronze)} WHERE order_quantity > 0)"


def latest_lines_sql(bronze: str) -> str:
    """Build a subquery that selects the latest raw row for each non-null ``row_id``."""
    return f"""(SELECT * FROM {bronze} WHERE row_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY {LATEST_FIRST}) = 1)"""


def _date_dimension_sql(dates_query: str, key_type: str) -> str:
    return f"""
        SELECT d AS calendar_date, strftime(d, '%Y%m%d')::{key_type} AS date_key,
            year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month_number,
            monthname(d) AS month_name, week(d)::INT AS week_of_year, day(d)::INT AS day_of_month,
            dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
        FROM ({dates_query}) AS days(d) WHERE d IS NOT NULL"""


def _fact_sales_sql(customers: str, products: str) -> str:
    return f"""
        SELECT row_id, order_id, order_date, ship_date, year AS order_year,
            quarter AS order_quarter, month_number AS order_month_number,
            month_name AS order_month_name, customer_key, customer_name, customer_segment,
            city, state, region, country, product_key, product_name, product_category,
            product_sub_category, shipping_mode, order_quantity, sales_amount, discount_rate,
            {rounded("sales_amount * (1 - discount_rate)")} AS discounted_sales_amount,
            profit_amount,
            CASE WHEN sales_amount != 0 THEN {rounded("profit_amount / sales_amount * 100")}
                 ELSE 0 END AS profit_margin_pct,
            (ship_date - order_date)::INT AS delivery_days
        FROM fact_orders
        LEFT JOIN {customers} USING (customer_key)
        LEFT JOIN {products} USING (product_key)
        LEFT JOIN dim_date ON order_date_key = date_key"""


def _shipping_performance_sql(order_lines: str) -> str:
    return f"""
        SELECT region, shipping_mode,
            {rounded("avg(ship_date - order_date)", 1)} AS average_delivery_days,
            min(ship_date - order_date)::INT AS min_delivery_days,
            max(ship_date - order_date)::INT AS max_delivery_days, count(row_id) AS total_shipments
        FROM {order_lines} GROUP BY region, shipping_mode"""


def _top_customers_sql(sales_query: str, year_query: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY
            total_spend DESC, customer_key, customer_name, customer_segment, region)::INT AS rank
        FROM (
            SELECT customer_key, customer_name, customer_segment, region,
                {rounded("sum(sales_amount)")} AS total_spend,
                {rounded("sum(profit_amount)")} AS total_profit_generated,
                count(order_id) AS total_orders, count(DISTINCT order_id) AS distinct_orders
            FROM ({sales_query}) WHERE order_year = ({year_query})
            GROUP BY customer_key, customer_name, customer_segment, region)
        QUALIFY rank <= 10"""


VALID_LINES = valid_sales_lines_sql("raw_order_lines")
VALID_UPDATE_LINES = valid_sales_lines_sql("raw_order_updates")
DEDUPLICATED_CUSTOMERS = f"""(SELECT * FROM dim_customers
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY {_CUSTOMER_COLUMNS_SQL}) = 1)"""
DEDUPLICATED_PRODUCTS = f"""(SELECT * FROM dim_products
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY {_PRODUCT_COLUMNS_SQL}) = 1)"""

CLEAN_LINES = f"SELECT {', '.join(CLEAN_LINE_COLUMNS)} FROM {VALID_LINES}"
ORDER_FACT = f"SELECT {FACT_COLUMNS_SQL} FROM {VALID_LINES}"
CUSTOMER_DIMENSION = f"SELECT DISTINCT {_CUSTOMER_COLUMNS_SQL} FROM {VALID_LINES}"
PRODUCT_DIMENSION = f"SELECT DISTINCT {_PRODUCT_COLUMNS_SQL} FROM {VALID_LINES}"
DATE_DIMENSION = _date_dimension_sql(
    f"SELECT order_date FROM {VALID_LINES} UNION SELECT ship_date FROM {VALID_LINES}",
    "INT",
)

STAR_BUILD_REPORT = f"""
    SELECT (SELECT count(*) FROM raw_order_lines) AS rows_before, count(*) AS rows_after,
        (SELECT count(*) FROM raw_order_lines) - count(*) AS rows_removed,
        count(*) - count(city) AS null_city, count(*) - count(postal_code) AS null_postal_code,
        count(*) AS fact_rows,
        (SELECT count(*) FROM ({CUSTOMER_DIMENSION})) AS customer_rows,
        (SELECT count(*) FROM ({PRODUCT_DIMENSION})) AS product_rows,
        (SELECT count(*) FROM ({DATE_DIMENSION})) AS date_rows,
        count(*) - count(DISTINCT [row_id]) AS duplicate_row_ids,
        count(*) - count(customer_key) AS null_customer_keys,
        count(*) - count(product_key) AS null_product_keys
    FROM {VALID_LINES}"""

FACT_SALES = _fact_sales_sql("dim_customers", "dim_products")
FACT_SALES_ONE_PER_LINE = _fact_sales_sql(DEDUPLICATED_CUSTOMERS, DEDUPLICATED_PRODUCTS)

PROFITABILITY = f"""
    SELECT product_category, product_sub_category, sum(sales_amount) AS total_sales,
        sum(profit_amount) AS total_profit, count(row_id) AS total_orders,
        {rounded("sum(profit_amount) / nullif(sum(sales_amount), 0) * 100")} AS profit_margin_pct
    FROM ({FACT_SALES}) GROUP BY product_category, product_sub_category"""

LOWEST_MARGINS = f"""
    SELECT row_number() OVER (
        ORDER BY profit_margin_pct, product_category, product_sub_category)::INT AS rank, *
    FROM ({PROFITABILITY}) WHERE profit_margin_pct IS NOT NULL QUALIFY rank <= 5"""

SHIPPING_PERFORMANCE = _shipping_performance_sql(f"({FACT_SALES})")

SHIPPING_DAYS_BY_REGION = f"""
    SELECT region, {rounded("avg(delivery_days)", 1)} AS average_delivery_days,
        count(delivery_days) AS measured_shipments, count(row_id) AS total_shipments
    FROM ({FACT_SALES}) GROUP BY region"""

TOP_CUSTOMERS = _top_customers_sql(FACT_SALES, "SELECT max(year) FROM dim_date")
TOP_CUSTOMERS_ONE_PER_LINE = _top_customers_sql(
    FACT_SALES_ONE_PER_LINE, f"SELECT max(order_year) FROM ({FACT_SALES})"
)

KPI_SUMMARY = f"""
    SELECT {rounded("sum(sales_amount)")} AS total_revenue,
        {rounded("sum(profit_amount)")} AS total_profit,
        {rounded("avg(profit_margin_pct)")} AS avg_profit_margin_pct,
        count(DISTINCT order_id) AS total_orders,
        {rounded("avg(delivery_days)", 1)} AS avg_delivery_days
    FROM ({FACT_SALES})"""

GOLD_CONTROL_TOTALS = f"""
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, NULL::DOUBLE AS sales_total,
        NULL::BIGINT AS line_total FROM dim_customers
    UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_products
    UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM dim_date
    UNION ALL SELECT 'fact_sales', count(*), {rounded("sum(sales_amount)")}, NULL
        FROM ({FACT_SALES})
    UNION ALL SELECT 'agg_profitability_by_subcategory', count(*), {rounded("sum(total_sales)")},
        sum(total_orders)::BIGINT FROM ({PROFITABILITY})
    UNION ALL SELECT 'agg_shipping_performance_by_region', count(*), NULL,
        sum(total_shipments)::BIGINT FROM ({SHIPPING_PERFORMANCE})
    UNION ALL SELECT 'agg_top_customers_by_spend', count(*), {rounded("sum(total_spend)")},
        sum(total_orders)::BIGINT FROM ({TOP_CUSTOMERS})"""

MERGED_FACT = f"""
    SELECT {FACT_COLUMNS_SQL}, 'stored' AS origin FROM fact_orders ANTI JOIN raw_order_updates USING (row_id)
    UNION ALL
    SELECT {FACT_COLUMNS_SQL}, if(row_id IN (SELECT row_id FROM fact_orders), 'updated', 'inserted')
    FROM {valid_sales_lines_sql(latest_lines_sql("raw_order_updates"))}"""

MERGED_CUSTOMERS = f"""
    WITH newest AS (
        SELECT {_CUSTOMER_COLUMNS_SQL} FROM {VALID_UPDATE_LINES} QUALIFY row_number() OVER (
            PARTITION BY customer_key ORDER BY _ingest_timestamp DESC, {_CUSTOMER_COLUMNS_SQL}) = 1)
    SELECT *, if(customer_key IN (SELECT customer_key FROM dim_customers), 'updated', 'inserted')
        AS origin FROM newest
    UNION ALL SELECT *, 'stored' FROM {DEDUPLICATED_CUSTOMERS} ANTI JOIN newest USING (customer_key)"""

APPENDED_PRODUCTS = f"""
    SELECT *, false AS is_new FROM dim_products
    UNION ALL SELECT *, true FROM (SELECT {_PRODUCT_COLUMNS_SQL} FROM {VALID_UPDATE_LINES} EXCEPT FROM dim_products)"""

_ALL_DAYS = f"""
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE FROM (
        SELECT calendar_date AS d FROM dim_date
        UNION ALL SELECT unnest([order_date, ship_date]) FROM fact_orders
        UNION ALL SELECT unnest([order_date, ship_date]) FROM {VALID_UPDATE_LINES})"""
EXTENDED_CALENDAR = f"""
    SELECT *, false AS is_new FROM dim_date
    UNION ALL
    SELECT *, true FROM ({_date_dimension_sql(_ALL_DAYS, "BIGINT")})
    ANTI JOIN dim_date USING (calendar_date)"""

REFRESHED_SHIPPING = _shipping_performance_sql(
    f"""({MERGED_FACT}) LEFT JOIN ({MERGED_CUSTOMERS}) USING (customer_key)
        LEFT JOIN ({APPENDED_PRODUCTS}) USING (product_key)"""
)

MONTHLY_RESTATEMENT = f"""
    WITH merged AS (SELECT {FACT_COLUMNS_SQL} FROM ({MERGED_FACT})), sides AS (
        SELECT 'before' AS side, * FROM fact_orders
        UNION ALL SELECT 'after', * FROM merged
        UNION ALL SELECT 'removed', * FROM (FROM fact_orders EXCEPT ALL FROM merged)
        UNION ALL SELECT 'added', * FROM (FROM merged EXCEPT ALL FROM fact_orders))
    SELECT {first_of_month("order_date")} AS order_month,
        count(*) FILTER (side = 'before') AS rows_before,
        count(*) FILTER (side = 'after') AS rows_after,
        count(*) FILTER (side = 'removed') AS rows_removed,
        count(*) FILTER (side = 'added') AS rows_added,
        {total("sales_amount", "FILTER (side = 'before')")} AS sales_before,
        {total("sales_amount", "FILTER (side = 'after')")} AS sales_after,
        rows_removed + rows_added > 0 AS rewritten
    FROM sides GROUP BY order_month"""

PRODUCT_TOTALS = f"""
    SELECT product_key, count(*) AS line_count, {total("sales_amount")} AS total_sales,
        {total("profit_amount")} AS total_profit,
        100 * total_profit / nullif(total_sales, 0) AS profit_margin_pct
    FROM ({MERGED_FACT}) GROUP BY product_key"""

_KNOWN_AT_CLOSE = f"""(
    SELECT * FROM raw_order_lines
    JOIN (SELECT DISTINCT row_id, {first_of_month("order_date")} AS closing FROM {VALID_LINES})
        USING (row_id)
    WHERE epoch_us(_ingest_timestamp) < epoch_us(closing + INTERVAL 1 MONTH)
    QUALIFY row_number() OVER (PARTITION BY row_id, closing ORDER BY {LATEST_FIRST}) = 1)"""
CLOSE_VERSUS_FINAL = f"""
    SELECT {first_of_month("order_date")} AS order_month,
        count(*) FILTER (at_close) AS lines_at_close,
        {total("sales_amount", "FILTER (at_close)")} AS sales_at_close,
        count(*) FILTER (NOT at_close) AS lines_final,
        {total("sales_amount", "FILTER (NOT at_close)")} AS sales_final
    FROM (
        SELECT order_date, sales_amount, true AS at_close FROM {valid_sales_lines_sql(_KNOWN_AT_CLOSE)}
        WHERE closing = {first_of_month("order_date")}
        UNION ALL SELECT order_date, sales_amount, false FROM {valid_sales_lines_sql(latest_lines_sql("raw_order_lines"))})
    WHERE order_date IS NOT NULL GROUP BY order_month"""

EXPORT_TOTALS = f"""
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'undated') AS report_month,
        count(*) AS row_count, {total("sales_amount")} AS total_sales,
        {total("profit_amount")} AS total_profit,
        sum(length(concat(customer_name, city, product_name)))::BIGINT AS text_length
    FROM ({FACT_SALES_ONE_PER_LINE}) GROUP BY report_month"""


def _with_star_ctes(bronze_query: str, query: str) -> str:
    """Wrap ``query`` in CTEs that shadow the stored star schema with one built from ``bronze_query``."""
    return f"""
        WITH bronze AS ({bronze_query}) FROM (
            WITH raw_order_lines AS (FROM bronze), fact_orders AS ({ORDER_FACT}),
                dim_customers AS ({CUSTOMER_DIMENSION}), dim_products AS ({PRODUCT_DIMENSION}),
                dim_date AS ({DATE_DIMENSION})
            {query})"""


_DERIVED_TOTALS = f"""
    SELECT 'gold' AS layer, * FROM ({GOLD_CONTROL_TOTALS})
    UNION ALL SELECT 'silver', 'fact_orders', count(*), {rounded("sum(sales_amount)")}, NULL
        FROM fact_orders
    UNION ALL SELECT 'silver', 'dim_customers', count(*), NULL, NULL FROM dim_customers
    UNION ALL SELECT 'silver', 'dim_products', count(*), NULL, NULL FROM dim_products
    UNION ALL SELECT 'silver', 'dim_date', count(*), NULL, NULL FROM dim_date"""

CATALOG_INVENTORY = _with_star_ctes(
    "FROM main.raw_order_lines",
    f"""SELECT layer, table_name, 'parquet' AS table_format, row_count, row_count AS stored_rows,
        sales_total, line_total FROM ({_DERIVED_TOTALS})""",
)

_ERASED_BRONZE = """
    WITH seen AS (
        SELECT *, floor(epoch(_ingest_timestamp) / 86400) AS seen_on FROM main.raw_order_lines
    ), marked AS (
        SELECT * EXCLUDE seen_on, customer_id IS NOT NULL
            AND max(seen_on) OVER () - max(seen_on) OVER (PARTITION BY customer_id) > 730 AS idle
        FROM seen)
    FROM marked WHERE NOT idle UNION ALL BY NAME
    SELECT * EXCLUDE (customer_id, segment, country, city, state, postal_code, region)
        REPLACE ('Erased' AS customer_name) FROM marked WHERE idle"""
_TABLE_SIZES = f"""
    SELECT layer, table_name, row_count FROM ({_DERIVED_TOTALS})
    UNION ALL SELECT 'bronze', 'raw_orders', count(*) FROM raw_order_lines"""
_ERASED_ROWS = f"""
    SELECT table_name, count(*) AS erased FROM (
        SELECT 'raw_orders' AS table_name, customer_name FROM raw_order_lines
        UNION ALL SELECT 'fact_orders', customer_name FROM fact_orders
            JOIN (SELECT DISTINCT customer_key, customer_name FROM dim_customers)
                USING (customer_key)
        UNION ALL SELECT unnest(['dim_customers', 'dim_customer']), customer_name FROM dim_customers
        UNION ALL SELECT 'fact_sales', customer_name FROM ({FACT_SALES})
        UNION ALL SELECT 'agg_top_customers_by_spend', customer_name FROM ({TOP_CUSTOMERS}))
    WHERE customer_name = 'Erased' GROUP BY table_name"""
_AFTER_ERASURE = f"FROM ({_TABLE_SIZES}) LEFT JOIN ({_ERASED_ROWS}) USING (table_name)"
ERASURE_REPORT = f"""
    SELECT layer, table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
        coalesce(erased, 0) AS erased_rows
    FROM ({_with_star_ctes("FROM main.raw_order_lines", _TABLE_SIZES)}) earlier
    JOIN ({_with_star_ctes(_ERASED_BRONZE, _AFTER_ERASURE)}) later USING (layer, table_name)"""


def _repaired_value_sql(name: str) -> str:
    """Build an expression that normalizes known alternate formats and yields null for other values."""
    unsigned_pattern = r"\d+(\.\d+)?"
    if name.endswith("date"):
        normalized_date = rf"""CASE WHEN {name} ~ '\d{{4}}-\d\d-\d\d'
                THEN {name}[6:7] || '/' || {name}[9:] || '/' || {name}[:4]
            WHEN {name} ~ '\d\d?/\d\d?/\d\d' THEN {name}[:-3] || '20' || {name}[-2:] END"""
        return (
            f"CASE WHEN {day(normalized_date)} IS NOT NULL THEN {normalized_date} END"
        )
    if name == "quantity":
        return f"CASE WHEN quantity ~ '-?{unsigned_pattern} pcs' THEN quantity[:-5] END"
    if name == "discount":
        return f"CASE WHEN discount ~ '-?{unsigned_pattern}%' THEN (discount[:-2]::DOUBLE / 100)::TEXT END"
    return rf"""CASE WHEN {name}[1] = '$' AND replace({name}[2:], ',', '') ~ '-?{unsigned_pattern}'
            THEN replace({name}[2:], ',', '')
        WHEN {name} ~ '-?\d+,\d\d' THEN replace({name}, ',', '.')
        WHEN {name} ~ '\({unsigned_pattern}\)' THEN '-' || {name}[2:-2] END"""


_REPAIRS = {
    name: _repaired_value_sql(name)
    for name in (*RAW_DATE_COLUMNS, *RAW_NUMERIC_COLUMNS)
}
_REPAIRED_NAMES = ", ".join(
    f"if({expr} IS NULL, NULL, '{name}')" for name, expr in _REPAIRS.items()
)
_REPAIRED_VALUES = ", ".join(
    f"coalesce({expr}, {name}) AS {name}" for name, expr in _REPAIRS.items()
)
_REPAIRED_BRONZE = f"""(
    SELECT * REPLACE ({_REPAIRED_VALUES}), concat_ws('|', {_REPAIRED_NAMES}) AS repaired_columns,
        ({parse_number("quantity")} > 0) IS NOT TRUE AS readmitted
    FROM raw_order_lines)"""
REPAIRED_LINES = f"""
    SELECT {FACT_COLUMNS_SQL}, repaired_columns, readmitted FROM {valid_sales_lines_sql(_REPAIRED_BRONZE)}
    WHERE repaired_columns != ''"""
