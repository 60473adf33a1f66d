-- Every raw line with 'skipped', 'accepted' or the reason for rejecting it.
SELECT 'sales_csv' AS table_name, line_id, file_name, line, outcome FROM {{parsed_sales}}
UNION ALL
SELECT 'customers_csv', line_id, file_name, line, outcome FROM {{parsed_customers}}
UNION ALL
SELECT 'products_csv', line_id, file_name, line, outcome FROM {{parsed_products}}
