SELECT customers.customer_key IS NOT NULL AS known_customer,
    country IS NOT NULL AS has_country,
    products.product_key IS NOT NULL AS known_product,
    order_date IS NOT NULL AS has_order_date,
    cost IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL AS has_profit,
    count(*) AS line_count,
    CAST(sum(quantity) AS BIGINT) AS units,
    sum(sales_amount) AS revenue,
    sum(sales_amount - CAST(cost AS DECIMAL(28, 2)) * quantity) AS profit
FROM fact_sales AS sales
LEFT JOIN dim_customers AS customers ON customers.customer_key = sales.customer_key
LEFT JOIN dim_products AS products ON products.product_key = sales.product_key
GROUP BY ALL
