SELECT customer_key, country,
    sum(total_profit) OVER (PARTITION BY country) AS country_total_profit,
    round(1000000 * total_profit / nullif(100 * country_total_profit, 0)) / 100 AS profit_contribution_pct
FROM {{customer_base_metrics}}
