WITH centred AS (
    SELECT subcategory, product_key,
        ln(price) - avg(ln(price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM {{product_lines}}
    WHERE price > 0 AND quantity > 0
    WINDOW product AS (PARTITION BY product_key)
    QUALIFY count(DISTINCT price) OVER product > 1
)
SELECT subcategory,
    count(DISTINCT product_key) AS product_count,
    count(*) AS line_count,
    round(sum(x * y) / sum(x * x), 6) AS elasticity
FROM centred
GROUP BY subcategory
