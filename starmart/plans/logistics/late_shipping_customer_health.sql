WITH lines AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_key) AS first_day FROM {{country_lines}}
), buyers AS (
    SELECT country, customer_key,
        bool_or(days > 7) FILTER (order_date = first_day) AS first_order_late,
        bool_or(order_date - first_day BETWEEN 1 AND 365) AS returned
    FROM lines
    WHERE first_day <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT country, first_order_late,
    count(*) AS customers,
    count(*) FILTER (returned) AS returned_customers,
    returned_customers / customers AS return_rate
FROM buyers
WHERE first_order_late IS NOT NULL
GROUP BY country, first_order_late
