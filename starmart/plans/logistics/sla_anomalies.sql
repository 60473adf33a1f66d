WITH months AS (
    SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
        count(*) AS orders, count(*) FILTER (days_to_ship > 7) AS late_orders
    FROM {{timed_orders}}
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT sum(late_orders) / sum(orders) FROM months
        WHERE country = present.country AND month_start <> present.month_start
    ) AS baseline_rate
    FROM months AS present
)
SELECT *,
    round((late_orders - orders * baseline_rate) / nullif(sqrt(orders * baseline_rate * (1 - baseline_rate)), 0), 4)
        AS z_score,
    coalesce(orders >= 30 AND z_score > 3, false) AS is_anomaly
FROM compared
