SELECT customer_key, age,
    CASE
        WHEN age < 20 THEN 'Under 20'
        WHEN age < 70 THEN format('{}0-{}9', age // 10, age // 10)
        ELSE '70 and above'
    END AS age_group
FROM (
    -- On 28 February 2026, everyone born in January or February has had their birthday.
    SELECT customer_key, CAST(2026 - year(birthdate) - CAST(month(birthdate) > 2 AS INTEGER) AS INTEGER) AS age
    FROM dim_customers
)
