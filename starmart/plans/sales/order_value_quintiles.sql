SELECT order_number,
    sum(sales_amount) AS order_value,
    row_number() OVER cheapest_first AS value_rank,
    CAST(ntile(5) OVER cheapest_first AS INTEGER) AS quintile,
    sum(order_value) OVER cheapest_first AS running_revenue
FROM fact_sales
WHERE order_number IS NOT NULL
GROUP BY order_number
WINDOW cheapest_first AS (ORDER BY order_value NULLS FIRST, order_number)
