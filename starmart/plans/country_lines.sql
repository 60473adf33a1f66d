-- Order lines of customers with a country.
SELECT fact_sales.*, country, CAST(shipping_date - order_date AS INTEGER) AS days
FROM fact_sales JOIN dim_customers USING (customer_key)
WHERE country IS NOT NULL
