SELECT product_key,
    round(1000000 * total_profit / nullif(100 * total_revenue, 0)) / 100 AS profit_margin_pct,
    round(1000000 * total_profit / nullif(100 * total_cost, 0)) / 100 AS roi_pct,
    CASE
        WHEN total_profit < 0 THEN 'LOSS LEADER'
        WHEN roi >= 0.8 THEN 'Excellent Efficiency'
        WHEN roi >= 0.5 THEN 'High Efficiency'
        WHEN roi >= 0.2 THEN 'Moderate Efficiency'
        ELSE 'Low Efficiency'
    END AS product_status
FROM (SELECT *, 100 * total_profit / nullif(100 * total_cost, 0) AS roi FROM {{product_base_metrics}})
