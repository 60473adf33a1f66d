WITH lines AS (
    SELECT *, coalesce(shipping_date, DATE '2026-02-28') - order_date AS days
    FROM sales_feed
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number, product_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_number, country,
    count(*) AS breaching_lines,
    CAST(max(days) AS INTEGER) AS max_days,
    if(count(shipping_date) < count(*), 'overdue', 'shipped_late') AS status
FROM lines LEFT JOIN dim_customers USING (customer_key)
WHERE op <> 'delete' AND days > 7
GROUP BY order_number, country
