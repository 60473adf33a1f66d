WITH yearly AS (
    SELECT product_key, CAST(year(order_date) AS INTEGER) AS sales_year, sum(quantity) AS units, sum(line_profit) AS profit
    FROM {{product_lines}}
    WHERE quantity > 0 AND order_date IS NOT NULL AND line_profit IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT product_key, sales_year + 1 AS sales_year, units AS prev_units, profit AS prev_profit FROM yearly
), paired AS (
    SELECT *,
        (units - prev_units) * CAST(100 * prev_profit AS HUGEINT) AS scaled,
        CAST(sign(scaled) * ((2 * abs(scaled) + prev_units) // (2 * prev_units)) AS DECIMAL(36, 0)) * 0.01 AS volume
    FROM yearly FULL JOIN earlier USING (product_key, sales_year)
)
SELECT category, sales_year,
    coalesce(sum(prev_profit), 0) AS prev_profit,
    coalesce(sum(profit), 0) AS profit,
    coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(profit - prev_profit - volume), 0) AS price_effect,
    coalesce(sum(coalesce(profit, -prev_profit)) FILTER (volume IS NULL), 0) AS range_effect
FROM paired JOIN dim_products USING (product_key)
WHERE sales_year <= (SELECT max(sales_year) FROM yearly)
GROUP BY category, sales_year
