SELECT 'customer_360' AS table_name, count(DISTINCT customer_key) AS row_count, sum(line_profit) AS control_total
FROM {{star_lines}}
UNION ALL
SELECT 'product_360', count(*), sum(total_profit) FROM {{product_base_metrics}}
UNION ALL
SELECT 'month_trends', count(*), sum(monthly_profit) FROM {{monthly_profit}}
UNION ALL
SELECT 'country_logistics', count(DISTINCT country), CAST(sum(quantity) AS DECIMAL(38, 2)) FROM {{country_lines}}
