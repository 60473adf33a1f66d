WITH lines AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_key) AS first_day
    FROM {{star_lines}}
), later AS (
    SELECT customer_key, sum(line_profit) AS profit
    FROM lines
    WHERE order_date - first_day BETWEEN 1 AND 365
    GROUP BY customer_key
), entries AS (
    SELECT customer_key, category, sum(line_profit) AS profit
    FROM lines
    WHERE order_date = first_day AND first_day <= DATE '2024-12-31'
    GROUP BY customer_key, category
)
SELECT category, count(*) AS customers, count(later.customer_key) AS returned_customers,
    coalesce(sum(entries.profit), 0) AS entry_profit,
    coalesce(sum(later.profit), 0) AS later_profit,
    (entry_profit + later_profit) / customers AS profit_per_customer
FROM entries LEFT JOIN later USING (customer_key)
GROUP BY category
