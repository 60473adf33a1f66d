SELECT metrics.*, profit_margin_pct, roi_pct, profit_contribution_pct, cumulative_profit_pct,
    product_status, pareto_tier
FROM {{product_base_metrics}} AS metrics
JOIN {{product_efficiency}} USING (product_key)
JOIN {{ranked_products}} USING (product_key)
