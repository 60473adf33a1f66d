WITH countries AS {{country_logistics}}
SELECT country, avg_days_to_ship, late_orders, total_orders, late_shipment_rate,
    late_orders / (SELECT sum(late_orders) FROM countries) AS share_of_late_orders,
    CAST(row_number() OVER (ORDER BY late_shipment_rate DESC NULLS LAST, country) AS INTEGER) AS breach_rank
FROM countries
WHERE avg_days_to_ship > 7
