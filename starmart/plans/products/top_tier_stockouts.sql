WITH shop_days AS (
    SELECT order_date AS day, count(*) AS lines FROM fact_sales GROUP BY day
), top_lines AS (
    SELECT * FROM {{product_lines}} JOIN {{product_pareto_tier}} USING (product_key)
    WHERE pareto_tier = 'Top Tier' AND order_date IS NOT NULL
), lives AS (
    SELECT product_key, count(*) AS own_lines, min(order_date) AS first_day, max(order_date) AS last_day
    FROM top_lines
    GROUP BY product_key
), shares AS (
    SELECT product_key,
        own_lines / (SELECT sum(lines) FROM shop_days WHERE day BETWEEN first_day AND last_day) AS share
    FROM lives
), pauses AS (
    SELECT product_key, order_date AS last_sold,
        lead(order_date) OVER (PARTITION BY product_key ORDER BY order_date) AS sold_again,
        coalesce(sold_again, (SELECT max(day) + 1 FROM shop_days)) AS ended
    FROM top_lines
    GROUP BY product_key, order_date
), expected AS (
    SELECT product_key, last_sold, sold_again, CAST(ended - last_sold - 1 AS INTEGER) AS silent_days,
        share * (SELECT sum(lines) FROM shop_days WHERE day > last_sold AND day < ended) AS missed_lines
    FROM pauses JOIN shares USING (product_key)
)
SELECT * FROM expected WHERE missed_lines >= 10
