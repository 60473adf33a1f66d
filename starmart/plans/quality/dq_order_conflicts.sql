SELECT order_number,
    count(*) AS line_count,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT country) AS countries,
    count(DISTINCT order_date) AS order_dates,
    count(DISTINCT shipping_date) AS shipping_dates
FROM fact_sales LEFT JOIN dim_customers USING (customer_key)
WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING greatest(customers, order_dates, shipping_dates) > 1
