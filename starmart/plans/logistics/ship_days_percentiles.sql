SELECT country, sales_year, orders,
    days[(50 * orders + 99) // 100] AS p50_days,
    days[(90 * orders + 99) // 100] AS p90_days,
    days[(99 * orders + 99) // 100] AS p99_days,
    days[orders] AS max_days
FROM (
    SELECT country, CAST(year(order_date) AS INTEGER) AS sales_year, count(*) AS orders,
        list(days_to_ship ORDER BY days_to_ship) AS days
    FROM {{timed_orders}}
    GROUP BY ALL
)
