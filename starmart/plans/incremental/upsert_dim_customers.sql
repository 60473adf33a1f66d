WITH winners AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS change_id FROM dim_customers ANTI JOIN winners USING (customer_key)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, published_at) FROM winners WHERE op <> 'delete'
