SELECT *, row_number() OVER in_time AS order_sequence, sum(order_value) OVER in_time AS running_revenue
FROM (
    SELECT order_number, min(order_date) AS order_date, sum(sales_amount) AS order_value
    FROM fact_sales
    WHERE order_number IS NOT NULL
    GROUP BY order_number
)
WINDOW in_time AS (ORDER BY order_date NULLS LAST, order_number)
