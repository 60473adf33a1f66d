WITH fact_sales AS {{ingest_sales_csv}},
    dim_customers AS {{ingest_customers_csv}},
    dim_products AS {{ingest_products_csv}}
SELECT * FROM {{publish_wide_tables}}
