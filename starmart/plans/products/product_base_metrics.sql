SELECT product_key, category, product_name, maintenance,
    count(DISTINCT order_number) AS order_count,
    CAST(sum(quantity) AS BIGINT) AS total_units,
    sum(sales_amount) AS total_revenue,
    sum(CAST(cost AS DECIMAL(28, 2)) * quantity) AS total_cost,
    total_revenue - total_cost AS total_profit,
    total_revenue / nullif(total_units, 0) AS avg_selling_price,
    total_cost / nullif(total_units, 0) AS avg_unit_cost
FROM {{product_lines}}
GROUP BY product_key, category, product_name, maintenance
