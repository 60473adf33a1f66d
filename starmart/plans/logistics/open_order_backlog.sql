WITH spans AS (
    SELECT country, min(order_date) AS opened, max(coalesce(shipping_date, DATE 'infinity')) AS closed
    FROM {{country_lines}}
    WHERE order_number IS NOT NULL
    GROUP BY order_number, country
    HAVING opened IS NOT NULL
), days AS (
    SELECT country, DATE '2021-01-01' + CAST(unnest(range(1826)) AS INTEGER) AS backlog_date
    FROM (SELECT DISTINCT country FROM spans)
)
SELECT days.country, backlog_date,
    count(opened) AS open_orders,
    count(*) FILTER (backlog_date - opened > 7) AS overdue_orders
FROM days LEFT JOIN spans ON spans.country = days.country AND opened <= backlog_date AND closed > backlog_date
GROUP BY ALL
