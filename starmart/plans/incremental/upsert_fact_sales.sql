WITH winners AS (
    SELECT * FROM sales_feed
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, product_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS change_id FROM fact_sales ANTI JOIN winners USING (order_number, product_key)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, published_at) FROM winners WHERE op <> 'delete'
