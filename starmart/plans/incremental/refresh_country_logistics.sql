WITH merged_sales AS {{upsert_fact_sales}},
    merged_customers AS {{upsert_dim_customers}},
    rebuilt AS (
        WITH fact_sales AS (FROM merged_sales), dim_customers AS (FROM merged_customers) FROM {{country_logistics}}
    )
SELECT rebuilt.*, original.late_shipment_rate AS old_late_rate
FROM rebuilt LEFT JOIN {{country_logistics}} AS original USING (country)
