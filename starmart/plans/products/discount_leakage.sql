WITH lines AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS sales_year
    FROM {{product_lines}}
    WHERE order_date IS NOT NULL AND price > 0 AND quantity > 0
), list_prices AS (
    SELECT product_key, sales_year, CAST(price AS DECIMAL(28, 2)) AS list_price
    FROM lines
    GROUP BY product_key, sales_year, price
    QUALIFY row_number() OVER (PARTITION BY product_key, sales_year ORDER BY count(*) DESC, price DESC) = 1
)
SELECT category, sales_year,
    CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(if(price < list_price, quantity, 0)) AS BIGINT) AS discounted_units,
    sum(list_price * quantity) AS list_revenue,
    sum(greatest(list_price - price, 0) * quantity) AS discount,
    round(1000000 * discount / (100 * list_revenue)) / 100 AS discount_pct
FROM lines JOIN list_prices USING (product_key, sales_year)
GROUP BY category, sales_year
