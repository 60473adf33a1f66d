WITH merged_sales AS {{upsert_fact_sales}},
    merged_customers AS {{upsert_dim_customers}},
    merged_products AS {{upsert_dim_products}},
    rebuilt AS (
        WITH fact_sales AS (FROM merged_sales),
            dim_customers AS (FROM merged_customers),
            dim_products AS (FROM merged_products)
        FROM {{customer_360}}
    )
SELECT customer_key,
    original.customer_persona AS old_persona, rebuilt.customer_persona AS new_persona,
    original.rfm_code AS old_rfm_code, rebuilt.rfm_code AS new_rfm_code,
    original.total_profit AS old_profit, rebuilt.total_profit AS new_profit
FROM {{customer_360}} AS original FULL JOIN rebuilt USING (customer_key)
WHERE old_persona IS DISTINCT FROM new_persona
