SELECT order_number, product_key, customer_key, order_date, shipping_date,
    CAST(order_date - shipping_date AS INTEGER) AS days_early
FROM fact_sales
WHERE shipping_date < order_date
