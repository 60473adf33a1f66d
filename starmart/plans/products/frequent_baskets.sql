WITH RECURSIVE members AS (
    SELECT DISTINCT order_number, subcategory
    FROM {{product_lines}}
    WHERE order_number IS NOT NULL AND subcategory IS NOT NULL
), held (order_number, subcategories, baskets) AS (
    SELECT order_number, CAST([] AS VARCHAR[]), count(*) OVER () FROM members GROUP BY order_number
    UNION ALL
    SELECT order_number, list_append(subcategories, subcategory), baskets
    FROM held JOIN members USING (order_number)
    WHERE len(subcategories) = 0 OR subcategory > subcategories[-1]
    QUALIFY count(*) OVER (PARTITION BY subcategories, subcategory) * 1000 >= greatest(baskets, 5000)
)
SELECT subcategories, CAST(len(subcategories) AS INTEGER) AS set_size, count(*) AS orders, orders / baskets AS support
FROM held
WHERE len(subcategories) > 0
GROUP BY subcategories, baskets
