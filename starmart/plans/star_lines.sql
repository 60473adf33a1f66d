-- Order lines whose product and customer are both known.
SELECT * FROM {{product_lines}} JOIN dim_customers USING (customer_key)
