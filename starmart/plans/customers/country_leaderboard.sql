SELECT customer_key, metrics.country,
    CAST(row_number() OVER (PARTITION BY metrics.country ORDER BY total_profit DESC, customer_key) AS INTEGER)
        AS country_rank,
    customer_name, total_profit, country_total_profit, profit_contribution_pct
FROM {{customer_base_metrics}} AS metrics JOIN {{country_profit_share}} USING (customer_key)
WHERE total_profit IS NOT NULL
QUALIFY country_rank <= 10
