SELECT product_key, product_name, category, total_units, total_profit, last_order_date,
    row_number() OVER (ORDER BY total_profit NULLS FIRST, product_key) AS cut_rank
FROM {{ranked_products}}
JOIN (SELECT product_key, max(order_date) AS last_order_date FROM fact_sales GROUP BY ALL) USING (product_key)
WHERE pareto_tier = 'Long Tail'
