-- The numbered orders whose shipping time is known.
SELECT order_number, country, min(order_date) AS order_date, max(days) AS days_to_ship
FROM {{country_lines}}
WHERE order_number IS NOT NULL
GROUP BY order_number, country
HAVING max(days) IS NOT NULL
