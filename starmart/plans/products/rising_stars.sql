SELECT product_key, product_name, category, total_profit, roi_pct, product_status
FROM {{product_360}}
WHERE pareto_tier = 'Mid Tier' AND product_status IN ('Excellent Efficiency', 'High Efficiency')
