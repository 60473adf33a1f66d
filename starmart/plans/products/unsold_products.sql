SELECT products.product_key, product_name, category, start_date,
    if(count(sales.product_key) = 0, 'never_sold', 'dormant') AS sales_state,
    count(sales.product_key) AS line_count,
    max(order_date) AS last_order_date
FROM dim_products AS products LEFT JOIN fact_sales AS sales ON sales.product_key = products.product_key
GROUP BY ALL
HAVING count(*) FILTER (order_date >= DATE '2025-03-01') = 0
