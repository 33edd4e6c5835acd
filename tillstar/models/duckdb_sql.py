"""DuckDB reference query for break-even discounts, the only model with an exact SQL equivalent."""

from tillstar.analytics.duckdb_sql import ENRICHED_LINES

BREAK_EVEN_DISCOUNTS = f"""
    SELECT product_category, product_sub_category, count(*) AS line_count,
        if(count(DISTINCT discount_rate) > 1, regr_intercept(margin, discount_rate), NULL)
            AS intercept,
        if(count(DISTINCT discount_rate) > 1, regr_slope(margin, discount_rate), NULL) AS slope,
        if(slope < -0.001, -intercept / slope, NULL) AS break_even_discount
    FROM (SELECT *, profit_amount / sales_amount * 100 AS margin FROM {ENRICHED_LINES}
          WHERE sales_amount > 0 AND isfinite(sales_amount) AND isfinite(profit_amount)
              AND discount_rate BETWEEN 0 AND 1)
    GROUP BY product_category, product_sub_category"""
