WITH curves AS (
    SELECT product_key, CAST(year(order_date) AS INTEGER) AS sales_year,
        sum(sales_amount) - sum(CAST(cost AS DECIMAL(28, 2)) * quantity) AS total_profit,
        row_number() OVER best_first AS profit_rank,
        sum(total_profit) OVER best_first AS running_profit,
        nullif(100 * sum(total_profit) OVER (PARTITION BY sales_year), 0) AS all_cents
    FROM {{product_lines}}
    WHERE order_date IS NOT NULL
    GROUP BY product_key, sales_year
    WINDOW best_first AS (PARTITION BY sales_year ORDER BY total_profit DESC NULLS LAST, product_key)
), years AS (
    SELECT product_key, sales_year, total_profit AS year_profit, profit_rank, {{tier_of_row}} AS pareto_tier FROM curves
)
SELECT years.*, earlier.pareto_tier AS previous_tier
FROM years
LEFT JOIN years AS earlier ON earlier.product_key = years.product_key AND earlier.sales_year = years.sales_year - 1
