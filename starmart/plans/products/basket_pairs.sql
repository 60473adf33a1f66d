WITH baskets AS (
    SELECT order_number, product_key, count(*) OVER (PARTITION BY product_key) AS orders
    FROM {{product_lines}}
    WHERE order_number IS NOT NULL
    GROUP BY order_number, product_key
)
SELECT a.product_key AS product_a, b.product_key AS product_b,
    count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / orders_a AS confidence_ab,
    pair_orders / orders_b AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_number) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
