SELECT CAST(2 - grouping(category) - grouping(subcategory) AS INTEGER) AS product_level,
    CAST(2 - grouping(sales_year) - grouping(sales_month) AS INTEGER) AS time_level,
    category, subcategory, sales_year, sales_month,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers,
    CAST(sum(quantity) AS BIGINT) AS units,
    sum(sales_amount) AS revenue,
    sum(line_profit) AS profit
FROM (
    SELECT *, CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month
    FROM {{product_lines}}
    WHERE order_date IS NOT NULL
)
GROUP BY ROLLUP (category, subcategory), ROLLUP (sales_year, sales_month)
HAVING count(*) > 0
