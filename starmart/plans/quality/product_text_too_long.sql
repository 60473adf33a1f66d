-- An expression: whether a product row breaks a text limit.
length(product_number) > 30 OR length(product_name) > 100 OR length(category_id) > 10 OR length(category) > 50
    OR length(subcategory) > 50 OR length(maintenance) > 5 OR length(product_line) > 20
