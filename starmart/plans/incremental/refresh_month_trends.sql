WITH merged_sales AS {{upsert_fact_sales}},
    rebuilt AS (WITH fact_sales AS (FROM merged_sales) FROM {{month_trends}})
SELECT rebuilt.*,
    original.monthly_profit AS old_profit,
    original.month_start IS NULL OR old_profit IS DISTINCT FROM rebuilt.monthly_profit AS restated
FROM rebuilt LEFT JOIN {{monthly_profit}} AS original ON original.month_start = rebuilt.month_start
