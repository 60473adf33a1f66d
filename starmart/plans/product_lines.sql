-- Order lines of known products.
SELECT *, sales_amount - CAST(cost AS DECIMAL(28, 2)) * quantity AS line_profit
FROM fact_sales JOIN dim_products USING (product_key)
