WITH merged_sales AS {{upsert_fact_sales}},
    merged_products AS {{upsert_dim_products}},
    rebuilt AS (WITH fact_sales AS (FROM merged_sales), dim_products AS (FROM merged_products) FROM {{product_360}})
SELECT product_key,
    original.total_profit AS old_profit, rebuilt.total_profit AS new_profit,
    original.pareto_tier AS old_tier, rebuilt.pareto_tier AS new_tier,
    old_tier IS DISTINCT FROM new_tier AS tier_changed
FROM {{product_360}} AS original FULL JOIN rebuilt USING (product_key)
