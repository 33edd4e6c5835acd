"""DuckDB queries for the expected output of each streaming job once all input is processed."""

from tillstar.analytics.duckdb_sql import ENRICHED_LINES
from tillstar.functions.duckdb_sql import total
from tillstar.plans.duckdb_sql import (
    FACT_COLUMNS_SQL,
    VALID_LINES,
    VALID_UPDATE_LINES,
    RAW_COLUMNS_SQL,
    valid_sales_lines_sql,
    typed_lines_sql,
    latest_lines_sql,
)

DEDUPLICATED_FACT_SQL = f"SELECT {FACT_COLUMNS_SQL} FROM {valid_sales_lines_sql(f'(SELECT DISTINCT {RAW_COLUMNS_SQL} FROM raw_order_lines)')}"

LATEST_VERSION_FACT_SQL = f"""
    SELECT {FACT_COLUMNS_SQL}, _ingest_timestamp AS loaded_at FROM {valid_sales_lines_sql(latest_lines_sql("raw_order_lines"))}"""

WEEKLY_SALES_SQL = f"""
    SELECT date_trunc('week', order_date)::DATE AS week_start, region, count(*) AS line_count,
        {total("sales_amount")} AS total_sales, {total("profit_amount")} AS total_profit,
        avg(ship_date - order_date) AS average_delivery_days
    FROM {VALID_LINES} WHERE order_date IS NOT NULL GROUP BY week_start, region"""

LIVE_TOP_CUSTOMERS_SQL = f"""
    WITH spend AS (
        SELECT year(order_date)::INT AS order_year, customer_key, count(*) AS line_count,
            {total("sales_amount")} AS total_spend, {total("profit_amount")} AS total_profit
        FROM {VALID_LINES} GROUP BY order_year, customer_key)
    SELECT row_number() OVER (ORDER BY total_spend DESC, customer_key)::INT AS rank, *
    FROM spend WHERE order_year = (SELECT max(order_year) FROM spend) QUALIFY rank <= 10"""

DELAY_ALERTS_SQL = f"""
    SELECT row_id, order_id, region, shipping_mode, order_date,
        (ship_date - order_date)::INT AS delivery_days, usual_days
    FROM {VALID_UPDATE_LINES} JOIN (
        SELECT region, shipping_mode, avg(days) AS usual_days
        FROM {ENRICHED_LINES} WHERE days >= 0 GROUP BY ALL) USING (region, shipping_mode)
    WHERE ship_date - order_date > usual_days + 2"""

MATCHED_RETURNS_SQL = f"""
    WITH lines AS (FROM {typed_lines_sql("raw_order_lines")} WHERE isfinite(order_quantity))
    SELECT order_id, product_id, s.row_id AS sale_row_id, r.row_id AS return_row_id,
        s._ingest_timestamp AS sale_loaded_at, r._ingest_timestamp AS return_loaded_at,
        s.order_quantity AS sold_units, -r.order_quantity AS returned_units
    FROM lines s JOIN lines r USING (order_id, product_id)
    WHERE s.order_quantity > 0 AND r.order_quantity < 0
        AND epoch_us(r._ingest_timestamp) - epoch_us(s._ingest_timestamp)
            BETWEEN 0 AND 720 * 3600000000"""
