WITH lines AS (
    SELECT *, pareto_tier = 'Long Tail' AS in_tail,
        CASE avg(CAST(in_tail AS INTEGER)) OVER (PARTITION BY order_number)
            WHEN 1 THEN 'all' WHEN 0 THEN 'none' ELSE 'some'
        END AS exposure
    FROM fact_sales JOIN {{product_pareto_tier}} USING (product_key)
    WHERE order_number IS NOT NULL
)
SELECT exposure,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers,
    coalesce(sum(sales_amount) FILTER (in_tail), 0) AS long_tail_revenue,
    coalesce(sum(sales_amount) FILTER (NOT in_tail), 0) AS other_revenue
FROM lines
GROUP BY exposure
