WITH gaps AS (
    SELECT customer_key, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM fact_sales JOIN dim_customers USING (customer_key)
    WHERE order_date IS NOT NULL
    GROUP BY customer_key, order_date
)
SELECT customer_key,
    count(*) AS order_days,
    avg(gap) AS mean_gap_days,
    median(CAST(gap AS DOUBLE)) AS median_gap_days,
    CAST(max(gap) AS INTEGER) AS max_gap_days,
    CAST(DATE '2026-02-28' - max(order_date) AS INTEGER) AS days_since_last,
    days_since_last > max_gap_days AS overdue
FROM gaps
GROUP BY customer_key
HAVING count(*) >= 2
