SELECT * FROM (
    SELECT order_number, product_key, customer_key, order_date, sales_amount, quantity,
        NOT EXISTS (FROM dim_customers WHERE customer_key = fact_sales.customer_key) AS unknown_customer,
        NOT EXISTS (FROM dim_products WHERE product_key = fact_sales.product_key) AS unknown_product
    FROM fact_sales
)
WHERE unknown_customer OR unknown_product
