SELECT order_number, country,
    max(days) AS days_to_ship,
    CAST(coalesce(days_to_ship > 7, false) AS INTEGER) AS is_late,
    CAST(sum(quantity) AS BIGINT) AS units
FROM {{country_lines}}
GROUP BY order_number, country
