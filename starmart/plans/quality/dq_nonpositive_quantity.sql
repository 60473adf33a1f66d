SELECT * FROM fact_sales WHERE quantity <= 0
