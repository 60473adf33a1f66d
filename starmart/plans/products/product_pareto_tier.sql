SELECT product_key, pareto_tier FROM {{ranked_products}}
