SELECT product_key, total_units, total_revenue, total_cost, total_profit, pareto_tier FROM {{ranked_products}}
