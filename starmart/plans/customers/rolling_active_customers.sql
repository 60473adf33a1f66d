WITH buyers AS (
    SELECT country, customer_key, list(DISTINCT year(order_date) * 12 + month(order_date) - 1) AS months
    FROM {{country_lines}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), each_month AS (
    SELECT *, unnest((SELECT generate_series(min(list_min(months)), max(list_max(months))) FROM buyers)) AS present
    FROM buyers
), silences AS (
    SELECT *, present - list_max([earlier FOR earlier IN months IF earlier <= present]) AS silent FROM each_month
)
SELECT country,
    make_date(present // 12, present % 12 + 1, 1) AS month_start,
    count(*) FILTER (silent < 12) AS active_customers,
    count(*) FILTER (list_min(months) = present) AS new_customers,
    count(*) FILTER (silent = 12) AS lapsed_customers
FROM silences
GROUP BY ALL
