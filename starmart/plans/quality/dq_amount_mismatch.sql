SELECT order_number, product_key, customer_key, order_date, quantity, price, sales_amount,
    CAST(sales_amount - CAST(price AS DECIMAL(28, 2)) * quantity AS DECIMAL(38, 2)) AS difference
FROM fact_sales
WHERE difference <> 0
