-- Every customer's persona at each month end from December 2024 to December 2025.
WITH month_ends AS (
    SELECT last_day(DATE '2024-12-01' + to_months(CAST(range AS INTEGER))) AS snapshot_date FROM range(13)
), scored AS (
    SELECT snapshot_date, customer_key, sum(line_profit) AS total_profit,
        concat(
            ntile(5) OVER (PARTITION BY snapshot_date ORDER BY last_day(max(order_date)), customer_key),
            ntile(5) OVER (PARTITION BY snapshot_date ORDER BY count(DISTINCT order_number), customer_key),
            ntile(5) OVER (PARTITION BY snapshot_date ORDER BY sum(line_profit) NULLS FIRST, customer_key)
        ) AS rfm_code
    FROM {{star_lines}} JOIN month_ends ON order_date <= snapshot_date
    GROUP BY snapshot_date, customer_key
)
SELECT * FROM scored JOIN {{persona_of_code}} USING (rfm_code)
