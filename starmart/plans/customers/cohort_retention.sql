WITH lines AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_key)) AS DATE) AS cohort_month
    FROM fact_sales JOIN dim_customers USING (customer_key)
    WHERE order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY cohort_month
)
SELECT cohort_month,
    CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
    count(DISTINCT customer_key) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention_rate,
    sum(sales_amount) AS revenue
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
