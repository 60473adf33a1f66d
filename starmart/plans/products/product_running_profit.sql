SELECT product_key, total_profit, grand_profit, running_profit, profit_contribution_pct, cumulative_profit_pct
FROM {{ranked_products}}
