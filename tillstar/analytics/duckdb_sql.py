"""DuckDB reference queries for the reports, run against views of the input tables."""

from tillstar.functions.duckdb_sql import first_of_month, parse_number, rounded, total
from tillstar.plans.duckdb_sql import (
    VALID_LINES,
    DEDUPLICATED_CUSTOMERS,
    DEDUPLICATED_PRODUCTS,
    RAW_COLUMNS_SQL,
)

ENRICHED_LINES = f"""(
    SELECT *, year(order_date)::INT AS order_year, {first_of_month("order_date")} AS order_month,
        (ship_date - order_date)::INT AS days
    FROM fact_orders
    LEFT JOIN {DEDUPLICATED_CUSTOMERS} USING (customer_key) LEFT JOIN {DEDUPLICATED_PRODUCTS} USING (product_key))"""
_TOTALS = (
    f"{total('sales_amount')} AS total_sales, {total('profit_amount')} AS total_profit"
)
_MARGIN = "100 * total_profit / nullif(total_sales, 0) AS profit_margin_pct"

PROFITABILITY_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(order_year, product_category, product_sub_category)))::INT
            AS depth,
        order_year, product_category, product_sub_category, count(*) AS line_count,
        {_TOTALS}, {_MARGIN}
    FROM {ENRICHED_LINES} GROUP BY ROLLUP (order_year, product_category, product_sub_category)
    HAVING count(*) > 0"""

_LINE_MARGIN = (
    f"if(sales_amount != 0, {rounded('profit_amount / sales_amount * 100')}, 0)"
)
KPI_CUBE = f"""
    SELECT grouping(order_year) = 1 AS all_years, grouping(region) = 1 AS all_regions,
        grouping(product_category) = 1 AS all_categories, order_year, region, product_category,
        {total("sales_amount")} AS total_revenue, {total("profit_amount")} AS total_profit,
        avg({_LINE_MARGIN}) AS avg_profit_margin_pct, count(DISTINCT order_id) AS total_orders,
        avg(days) AS avg_delivery_days
    FROM {ENRICHED_LINES} GROUP BY CUBE (order_year, region, product_category) HAVING count(*) > 0"""

DISCOUNT_BANDS = f"""
    SELECT product_category, product_sub_category,
        CASE WHEN discount_rate = 0 THEN 'none'
             WHEN discount_rate > 0 AND discount_rate <= 0.2 THEN 'low'
             WHEN discount_rate > 0.2 AND discount_rate <= 0.4 THEN 'medium'
             WHEN discount_rate > 0.4 AND discount_rate <= 1 THEN 'high'
             ELSE 'unknown' END AS discount_band,
        count(*) AS line_count, count(*) FILTER (profit_amount < 0) AS loss_lines,
        {_TOTALS}, {_MARGIN}
    FROM {ENRICHED_LINES} GROUP BY product_category, product_sub_category, discount_band"""

LOSS_MAKING_PRODUCTS = f"""
    SELECT product_category, product_sub_category, row_number() OVER (
            PARTITION BY product_category, product_sub_category
            ORDER BY total_profit, product_key)::INT AS rank,
        product_key, product_name, line_count, total_sales, total_profit
    FROM (
        SELECT product_key, product_name, product_category, product_sub_category,
            count(*) AS line_count, {_TOTALS}
        FROM {ENRICHED_LINES} WHERE product_key IS NOT NULL GROUP BY ALL)
    WHERE total_profit < 0 QUALIFY rank <= 5"""

MARGIN_OUTLIERS = f"""
    WITH margins AS (
        SELECT row_id, order_id, product_category, product_sub_category, sales_amount,
            profit_amount, profit_amount / sales_amount * 100 AS margin_pct
        FROM {ENRICHED_LINES}
        WHERE sales_amount > 0 AND isfinite(sales_amount) AND isfinite(profit_amount)
    ), sorted AS (
        SELECT [product_category, product_sub_category] AS kind, count(*) AS n,
            list(margin_pct ORDER BY margin_pct) AS ascending
        FROM margins GROUP BY kind
    ), quartiles AS (
        SELECT kind, ascending[(n + 3) // 4] AS lower_quartile,
            ascending[(3 * n + 3) // 4] AS upper_quartile FROM sorted)
    SELECT margins.*, lower_quartile, upper_quartile
    FROM margins JOIN quartiles
        ON kind IS NOT DISTINCT FROM [product_category, product_sub_category]
    WHERE margin_pct < lower_quartile - 3 * (upper_quartile - lower_quartile)
        OR margin_pct > upper_quartile + 3 * (upper_quartile - lower_quartile)"""

RETURN_RATES = f"""
    SELECT category, sub_category, coalesce(sum(units) FILTER (units > 0), 0) AS sold_units,
        coalesce(sum(-units) FILTER (units < 0), 0) AS returned_units,
        returned_units / nullif(sold_units, 0) AS return_rate,
        {total("amount", "FILTER (units > 0)")} AS gross_sales, {total("amount")} AS net_sales
    FROM (SELECT DISTINCT {RAW_COLUMNS_SQL}, {parse_number("quantity")} AS units, {parse_number("sales")} AS amount
          FROM raw_order_lines)
    WHERE isfinite(units) AND units != 0 GROUP BY category, sub_category"""


def _gap_filled_series(group: str, period: str, unit: str) -> str:
    return f"""(
        WITH dated AS (FROM {ENRICHED_LINES} WHERE order_date IS NOT NULL), grid AS (
            SELECT {group}, unnest((SELECT generate_series(min({period}), max({period}),
                INTERVAL 1 {unit}) FROM dated))::DATE AS period
            FROM (SELECT DISTINCT {group} FROM dated))
        SELECT grid.{group}, period, count(order_date) AS lines, sum(sales_amount) AS sales
        FROM grid LEFT JOIN dated
            ON grid.{group} IS NOT DISTINCT FROM dated.{group} AND period = {period}
        GROUP BY ALL)"""


MONTHLY_TREND = f"""
    SELECT *, 100 * (total_sales - previous_year_sales) / nullif(previous_year_sales, 0)
        AS year_over_year_pct
    FROM (
        SELECT product_category, period AS order_month, total_sales,
            {total("sales", "OVER in_year")} AS year_to_date_sales,
            lag(total_sales, 1) OVER months AS previous_month_sales,
            lag(total_sales, 12) OVER months AS previous_year_sales
        FROM (SELECT *, {rounded("coalesce(sales, 0)")} AS total_sales
              FROM {_gap_filled_series("product_category", "order_month", "MONTH")})
        WINDOW months AS (PARTITION BY product_category ORDER BY period),
            in_year AS (PARTITION BY product_category, year(period) ORDER BY period))"""

DAILY_TREND = f"""
    SELECT region, period AS calendar_date, lines AS line_count,
        {rounded("coalesce(sales, 0)")} AS total_sales,
        {total("sales", "OVER short_run")} / count(*) OVER short_run AS average_7_days,
        {total("sales", "OVER long_run")} / count(*) OVER long_run AS average_28_days
    FROM {_gap_filled_series("region", "order_date", "DAY")}
    WINDOW short_run AS (PARTITION BY region ORDER BY period ROWS 6 PRECEDING),
        long_run AS (PARTITION BY region ORDER BY period ROWS 27 PRECEDING)"""

ORDERED_VERSUS_SHIPPED = f"""
    WITH sides AS (
        SELECT o.year, o.month_number, sales_amount, true AS ordered,
            s.year * 12 + s.month_number > o.year * 12 + o.month_number AS flagged
        FROM fact_orders JOIN dim_date o ON o.date_key = order_date_key
        LEFT JOIN dim_date s ON s.date_key = ship_date_key
        UNION ALL
        SELECT year, month_number, sales_amount, false, is_weekend
        FROM fact_orders JOIN dim_date ON date_key = ship_date_key)
    SELECT year, month_number, count(*) FILTER (ordered) AS ordered_lines,
        count(*) FILTER (NOT ordered) AS shipped_lines,
        {total("sales_amount", "FILTER (ordered)")} AS ordered_sales,
        {total("sales_amount", "FILTER (NOT ordered)")} AS shipped_sales,
        count(*) FILTER (flagged AND NOT ordered) AS weekend_shipped_lines,
        count(*) FILTER (flagged AND ordered) AS carried_over_lines
    FROM sides GROUP BY year, month_number"""

DELIVERY_PERCENTILES = f"""
    SELECT order_year, region, shipping_mode, n AS line_count,
        ascending[(50 * n + 99) // 100] AS p50_days, ascending[(90 * n + 99) // 100] AS p90_days,
        ascending[(99 * n + 99) // 100] AS p99_days, ascending[n] AS max_days
    FROM (SELECT order_year, region, shipping_mode, count(*) AS n,
              list(days ORDER BY days) AS ascending
          FROM {ENRICHED_LINES} WHERE days >= 0 GROUP BY ALL)"""

SLOW_STATES = f"""
    SELECT *, rank() OVER (ORDER BY {rounded("average_days - expected_days", 4)} DESC)::INT AS rank
    FROM (
        SELECT region, state, count(*) AS line_count, avg(days) AS average_days,
            avg(expected) AS expected_days, count(*) FILTER (days > expected + 2) AS late_lines
        FROM (SELECT *, avg(days) OVER (PARTITION BY shipping_mode) AS expected
              FROM {ENRICHED_LINES} WHERE days >= 0)
        GROUP BY region, state)"""

BACKLOG = f"""
    SELECT region, order_date + age::INT AS calendar_date, count(*) AS open_lines,
        {total("sales_amount")} AS open_sales, max(age)::INT AS oldest_age_days
    FROM (SELECT *, unnest(range(days)) AS age FROM {ENRICHED_LINES} WHERE days > 0)
    GROUP BY region, calendar_date"""

ORDER_HEADERS = f"""
    SELECT order_id, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
        min(order_date) AS order_date, max(ship_date) AS last_ship_date,
        (max(ship_date) - min(order_date))::INT AS fulfilment_days, {_TOTALS},
        count(DISTINCT ship_date) > 1 AS is_split,
        greatest(count(DISTINCT customer_key), count(DISTINCT order_date),
            count(DISTINCT shipping_mode)) > 1 AS is_inconsistent
    FROM fact_orders WHERE order_id IS NOT NULL GROUP BY order_id"""

ORDER_SEQUENCE = f"""
    SELECT customer_key, order_id, order_date, row_number() OVER ever AS order_number,
        (order_date - lag(order_date) OVER ever)::INT AS days_since_previous,
        {rounded("coalesce(sales, 0)")} AS order_sales,
        {total("order_sales", "OVER ever")} AS lifetime_spend,
        {total("order_sales", "OVER in_year")} AS year_to_date_spend
    FROM (SELECT customer_key, order_id, min(order_date) AS order_date, sum(sales_amount) AS sales
          FROM fact_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL
          GROUP BY customer_key, order_id)
    WINDOW ever AS (PARTITION BY customer_key ORDER BY order_date, order_id),
        in_year AS (PARTITION BY customer_key, year(order_date) ORDER BY order_date, order_id)"""

AUDIT_SAMPLE = f"""
    SELECT region, order_year, order_id, row_id, sales_amount, profit_amount,
        count(DISTINCT order_id) OVER (PARTITION BY region, order_year) AS stratum_orders,
        stratum_orders / least(stratum_orders, 20) AS weight
    FROM {ENRICHED_LINES} WHERE order_id IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY region, order_year ORDER BY sha256(order_id)) <= 20"""

_ACCOUNT_LINES = f"(FROM {ENRICHED_LINES} WHERE order_date IS NOT NULL AND customer_id_raw IS NOT NULL)"

TOP_ACCOUNTS = f"""
    SELECT order_year, region, row_number() OVER (
            PARTITION BY order_year, region ORDER BY total_spend DESC, customer_id_raw
        )::INT AS rank,
        customer_id_raw, total_spend, total_profit, distinct_orders
    FROM (SELECT order_year, region, customer_id_raw, {total("sales_amount")} AS total_spend,
              {total("profit_amount")} AS total_profit, count(DISTINCT order_id) AS distinct_orders
          FROM {_ACCOUNT_LINES} GROUP BY ALL)
    QUALIFY rank <= 10"""

SPEND_RANKING = f"""
    SELECT customer_key, total_spend, row_number() OVER best AS rank,
        {total("total_spend", "OVER best")} AS cumulative_spend,
        cumulative_spend / nullif({total("total_spend", "OVER ()")}, 0) AS cumulative_share,
        (1 + 10 * (rank - 1) // count(*) OVER ())::INT AS decile
    FROM (SELECT customer_key, {total("sales_amount")} AS total_spend
          FROM fact_orders GROUP BY customer_key)
    WINDOW best AS (ORDER BY total_spend DESC, customer_key)"""

RFM_METRICS = f"""
    SELECT customer_key,
        ((SELECT max(order_date) FROM fact_orders) - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count, {total("sales_amount")} AS total_spend
    FROM fact_orders WHERE order_date IS NOT NULL GROUP BY customer_key"""

RFM_SCORES = f"""
    SELECT * EXCLUDE (n),
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // n)::INT AS monetary_score
    FROM (SELECT *, count(*) OVER () AS n FROM ({RFM_METRICS}))"""

COHORT_RETENTION = f"""
    WITH lines AS (
        SELECT *, min(order_month) OVER (PARTITION BY customer_id_raw) AS cohort_month
        FROM {_ACCOUNT_LINES}
    ), cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_id_raw) AS cohort_size FROM lines GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
        cohort_size, count(DISTINCT customer_id_raw) AS active_accounts,
        active_accounts / cohort_size AS retention, {total("sales_amount")} AS total_sales
    FROM lines JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

ADDRESS_HISTORY = f"""
    WITH daily AS (
        SELECT customer_id_raw, order_date, min([city, postal_code]) AS address FROM {VALID_LINES}
        WHERE customer_id_raw IS NOT NULL AND order_date IS NOT NULL AND has_address GROUP BY ALL
    ), moves AS (
        FROM daily QUALIFY address IS DISTINCT FROM
            lag(address) OVER (PARTITION BY customer_id_raw ORDER BY order_date))
    SELECT customer_id_raw, (row_number() OVER in_turn)::INT AS version, address[1] AS city,
        address[2] AS postal_code, order_date AS valid_from,
        lead(order_date) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
    FROM moves WINDOW in_turn AS (PARTITION BY customer_id_raw ORDER BY order_date)"""

LINES_AT_ADDRESS = f"""
    SELECT row_id, order_id, l.customer_id_raw, order_date, sales_amount, l.city AS line_city,
        l.postal_code AS line_postal_code, h.* EXCLUDE customer_id_raw
    FROM {VALID_LINES} l LEFT JOIN ({ADDRESS_HISTORY}) h ON l.customer_id_raw = h.customer_id_raw
        AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE lines AS (FROM {VALID_LINES} WHERE customer_id_raw IS NOT NULL), sightings AS (
        SELECT DISTINCT customer_id_raw AS id, customer_key FROM lines
        WHERE has_address AND customer_name IS NOT NULL
    ), links AS (
        SELECT a.id AS here, b.id AS there FROM sightings a JOIN sightings b USING (customer_key)
    ), reach(customer_id_raw, reached) AS (
        SELECT DISTINCT customer_id_raw, customer_id_raw FROM lines
        UNION SELECT customer_id_raw, there FROM reach JOIN links ON reached = here
    ), members AS (
        SELECT customer_id_raw, min(reached) AS cluster_id FROM reach GROUP BY customer_id_raw
    ), clusters AS (
        SELECT cluster_id, count(DISTINCT customer_id_raw) AS cluster_size,
            {total("sales_amount")} AS cluster_spend
        FROM lines JOIN members USING (customer_id_raw) GROUP BY cluster_id)
    SELECT customer_id_raw, cluster_id, cluster_size, cluster_spend
    FROM members JOIN clusters USING (cluster_id)"""

PRODUCT_PAIRS = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
        FROM (SELECT DISTINCT order_id, product_key FROM fact_orders
              WHERE order_id IS NOT NULL AND product_key IS NOT NULL))
    SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_key < b.product_key
    GROUP BY a.product_key, b.product_key, a.orders, b.orders HAVING count(*) >= 3"""

FREQUENT_SUB_CATEGORY_SETS = f"""
    WITH RECURSIVE items AS (
        SELECT DISTINCT order_id, product_sub_category AS name FROM {ENRICHED_LINES}
        WHERE order_id IS NOT NULL AND product_sub_category IS NOT NULL
    ), baskets AS (SELECT count(DISTINCT order_id) AS n FROM items
    ), contained(order_id, members) AS (
        SELECT order_id, [name] FROM items
        UNION ALL
        SELECT order_id, list_append(members, name) FROM contained JOIN items USING (order_id)
        WHERE name > members[-1]
        QUALIFY count(*) OVER (PARTITION BY members, name) >= greatest(5, (FROM baskets) / 200))
    SELECT array_to_string(members, '|') AS sub_categories, len(members)::INT AS set_size,
        count(*) AS basket_count, count(*) / (FROM baskets) AS support
    FROM contained WHERE len(members) > 1 GROUP BY members"""
