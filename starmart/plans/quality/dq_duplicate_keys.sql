WITH keys (table_name, key_column, key_value, whole_row) AS (
    SELECT 'fact_sales', 'order_number', CAST(order_number AS VARCHAR), CAST(fact_sales AS VARCHAR) FROM fact_sales
    UNION ALL
    SELECT 'dim_customers', 'customer_key', CAST(customer_key AS VARCHAR), CAST(dim_customers AS VARCHAR) FROM dim_customers
    UNION ALL
    SELECT 'dim_customers', 'customer_id', CAST(customer_id AS VARCHAR), CAST(dim_customers AS VARCHAR) FROM dim_customers
    UNION ALL
    SELECT 'dim_customers', 'customer_number', CAST(customer_number AS VARCHAR), CAST(dim_customers AS VARCHAR) FROM dim_customers
    UNION ALL
    SELECT 'dim_products', 'product_key', CAST(product_key AS VARCHAR), CAST(dim_products AS VARCHAR) FROM dim_products
    UNION ALL
    SELECT 'dim_products', 'product_id', CAST(product_id AS VARCHAR), CAST(dim_products AS VARCHAR) FROM dim_products
    UNION ALL
    SELECT 'dim_products', 'product_number', CAST(product_number AS VARCHAR), CAST(dim_products AS VARCHAR) FROM dim_products
)
SELECT table_name, key_column, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
