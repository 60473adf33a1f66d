SELECT product_key, product_name, category, total_profit, profit_rank, cumulative_profit_pct,
    count(*) AS line_count,
    count(*) FILTER (shipping_date - order_date > 7) AS late_lines,
    count(*) FILTER (shipping_date IS NULL) AS unshipped_lines
FROM {{ranked_products}} JOIN fact_sales USING (product_key)
WHERE pareto_tier = 'Top Tier'
GROUP BY ALL
