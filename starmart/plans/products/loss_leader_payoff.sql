WITH leaders AS (
    SELECT product_key, product_name, category, total_profit, order_count AS orders
    FROM {{product_base_metrics}}
    WHERE total_profit < 0
), companions AS (
    SELECT bought.product_key, sum(other.line_profit) AS profit
    FROM (SELECT DISTINCT order_number, product_key FROM fact_sales SEMI JOIN leaders USING (product_key)) AS bought
    JOIN {{product_lines}} AS other USING (order_number)
    WHERE other.product_key NOT IN (SELECT product_key FROM leaders)
    GROUP BY bought.product_key
)
SELECT leaders.*, coalesce(profit, 0) AS companion_profit, companion_profit + total_profit > 0 AS pays_off
FROM leaders LEFT JOIN companions USING (product_key)
