WITH winners AS (
    SELECT * FROM product_feed
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS change_id FROM dim_products ANTI JOIN winners USING (product_key)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, published_at) FROM winners WHERE op <> 'delete'
