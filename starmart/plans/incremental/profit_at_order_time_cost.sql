WITH costs AS (
    SELECT product_key, changed_at AS since, change_id AS sequence, if(op = 'delete', NULL, cost) AS cost FROM product_feed
    UNION ALL
    SELECT product_key, NULL, NULL, cost FROM dim_products
)
SELECT change_id, product_key, changed_at,
    last(cost ORDER BY since NULLS FIRST, sequence) FILTER (since IS NULL OR since <= changed_at) AS cost_then,
    last(cost ORDER BY since NULLS FIRST, sequence) AS cost_now,
    sales_amount - CAST(cost_then AS DECIMAL(28, 2)) * quantity AS profit_then,
    sales_amount - CAST(cost_now AS DECIMAL(28, 2)) * quantity AS profit_now
FROM sales_feed LEFT JOIN costs USING (product_key)
WHERE op = 'insert'
GROUP BY change_id, product_key, changed_at, sales_amount, quantity
