SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
    CAST(year(month_start) AS INTEGER) AS sales_year,
    CAST(month(month_start) AS INTEGER) AS sales_month,
    sum(line_profit) AS monthly_profit
FROM {{product_lines}}
WHERE order_date IS NOT NULL
GROUP BY month_start
