SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status,
    gender, birthdate, create_date, line_id
FROM {{parsed_customers}}
WHERE outcome = 'accepted'
QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_key)
