SELECT line_id, order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price
FROM {{parsed_sales}}
WHERE outcome = 'accepted'
