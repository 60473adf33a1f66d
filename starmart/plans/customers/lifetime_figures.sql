SELECT customer_key,
    count(DISTINCT order_number) AS total_orders,
    CAST(sum(quantity) AS BIGINT) AS total_items,
    sum(sales_amount) AS total_revenue,
    sum(line_profit) AS total_profit,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    CAST(date_diff('month', first_order_date, last_order_date) AS INTEGER) AS lifespan_months,
    total_revenue / nullif(total_orders, 0) AS avg_order_value
FROM {{star_lines}}
GROUP BY customer_key
