SELECT product_key, product_id, product_number, product_name, category_id, category, subcategory,
    maintenance, cost, product_line, start_date, line_id
FROM {{parsed_products}}
WHERE outcome = 'accepted'
QUALIFY line_id = max(line_id) OVER (PARTITION BY product_key)
