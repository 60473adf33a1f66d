SELECT order_number, customer_key, product_key, order_date,
    CAST(date_trunc('month', order_date) AS DATE) AS month_start,
    country, category, subcategory, quantity, sales_amount,
    CAST(cost AS DECIMAL(28, 2)) * quantity AS line_cost,
    line_profit,
    CAST(shipping_date - order_date AS INTEGER) AS days_to_ship
FROM {{star_lines}}
