WITH people AS (
    SELECT cluster_key, cluster_size,
        max(order_date) AS last_order_date,
        count(DISTINCT order_number) AS total_orders,
        sum(line_profit) AS total_profit
    FROM {{star_lines}} JOIN {{customer_identity_clusters}} USING (customer_key)
    GROUP BY cluster_key, cluster_size
), coded AS (
    SELECT *, concat(
        ntile(5) OVER (ORDER BY date_trunc('month', last_order_date) NULLS LAST, cluster_key),
        ntile(5) OVER (ORDER BY total_orders, cluster_key),
        ntile(5) OVER (ORDER BY total_profit NULLS FIRST, cluster_key)
    ) AS rfm_code
    FROM people
)
SELECT coded.*, customer_persona FROM coded JOIN {{persona_of_code}} USING (rfm_code)
